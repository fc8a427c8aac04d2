import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from reelscope.llm import byte_pairs, queries, tokens
from reelscope.llm.byte_pairs import (
    WORD_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    read_ranks,
)
from reelscope.llm.tokens import load_tokenizer, vocabulary_path
from reelscope.storage.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_edge_case_rows,
    input_columns_preserved,
    random_prose,
    table,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"aZé漢😀19.!'\n\t\r\x00\x1c\x7f\x85\xa0   　﻿€ぁ²",
    " ",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "́",
]


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    return make_tiktoken_encoder(read_ranks(ranks_path))


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def as_list(ids):
    return np.frombuffer(ids, "<u4").tolist()


def random_texts(seed, count=3000):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ] + EDGE_CASE_TEXTS[1:]


def test_encoding_matches_tiktoken_and_round_trips(ranks_path, library):
    rng = random.Random(1)
    long_words = ["a" * 200_001, "abc" * 5000, " " * 3000 + "x", "漢字の" * 900]
    long_words.append("".join(rng.choices("etaoinsh", k=20_000)))
    texts = random_texts(1) + long_words
    codec = BytePairCodec(read_ranks(ranks_path))
    ids = codec.encoder()(pa.array(texts))
    assert list(map(as_list, ids.to_pylist())) == list(map(library, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(3))
def test_arbitrary_merge_ranks_are_respected_across_chunks(monkeypatch, seed):
    for name, value in {"LONG_WORD": 20, "CHUNK": 4, "OVERLAP": 1}.items():
        monkeypatch.setattr(byte_pairs, name, value)
    rng = random.Random(seed)
    merged = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *merged])
    }
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 45)] + [
        token.decode() for token in merged
    ]
    ids = BytePairCodec(ranks).encoder()(pa.array(texts))
    assert list(map(as_list, ids.to_pylist())) == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer_when_cache_is_full(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 1)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    encode = load_tokenizer(spark, vocabulary_path(name))()
    for texts in ([""], random_texts(2), random_texts(3), random_texts(2), [" "]):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert list(map(as_list, encode(pa.array(texts)).to_pylist())) == expected


def test_edge_case_rows_round_trip(spark, ranks_path, library):
    rows = make_edge_case_rows(random_prose(random.Random(4), 300) * 1300)
    docs = with_clashing_columns(
        create_local_df(spark, rows, SCHEMA).coalesce(2), "ids", "decoded"
    )
    encoded_df = encode_texts(docs, ranks_path)
    result = decode_ids(encoded_df, ranks_path).collect()
    assert [(row.doc_id, as_list(row.ids)) for row in result] == [
        (i, library(text or "")) for i, text in rows
    ]
    assert all(
        row.decoded == (row.text or "").encode() for row in result
    ) and input_columns_preserved(result)


def test_handles_empty_table_null_ids_and_invalid_utf8(spark, ranks_path):
    assert encode_texts(table(spark, []), ranks_path).collect() == []
    assert (
        decode_ids(create_local_df(spark, [(None,)], "ids binary"), ranks_path)
        .first()
        .decoded
        == b""
    )
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        encode_texts(invalid_utf8_df, ranks_path, verify=True).first().decoded
        == "a�".encode()
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(ranks_path, tmp_path):
    with pytest.raises(Exception, match="Unknown token id 99999"):
        BytePairCodec(read_ranks(ranks_path)).decode(
            pa.array([np.array([5, 99_999], "<u4").tobytes()])
        )
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_ranks(tmp_path / "ranks")


def test_sample_documents_have_the_expected_digests(
    spark, sample_dir, sample_documents, library
):
    expected = []
    for doc_id, document in sample_documents.items():
        text = document["text"] or ""
        ids = np.array(library(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert sorted(queries.byte_pair_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
