import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelscope.llm.queries import TOKENIZER_FILE
from reelscope.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenize(tokenizer_path):
    """Return a function that encodes a whole text to token ids using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
