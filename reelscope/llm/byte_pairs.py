"""Byte-level BPE in SQL. Each task tokenizes its texts with recursive queries in an embedded DuckDB database."""

import base64
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import as_column
from reelscope.llm.batches import (
    Kernel,
    apply_kernel,
    to_arrow_text,
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    slice_by_size,
    to_struct_array,
)
from reelscope.llm.rows import unwrap_row, wrap_row
from reelscope.llm.tokens import (
    ID_TYPE,
    concat_groups,
    token_sizes_by_id,
    make_wordwise_encoder,
)

# Byte-level BPE pre-tokenization pattern: English contractions, letters, numbers, other symbols, whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ROWS_PER_QUERY = 2**18
# Words longer than LONG_WORD bytes are encoded in chunks that overlap by a few tokens.
LONG_WORD, CHUNK, OVERLAP = 512, 32, 4

# All token pairs whose concatenation is also a token. A token's id is also its merge rank.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.token AS token, tail.token AS follower, whole.token AS merged
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary head ON head.hex = whole.hex[:cut]
JOIN vocabulary tail ON tail.hex = whole.hex[cut + 1:]
"""

# Each row holds one token of a word, its byte range [start, stop) and the next token (`follower`). Each iteration
# merges the leftmost lowest-ranked pair per word: the left row is dropped, the right row becomes the merged
# token, and the preceding row's `follower` is updated. A word is done when it has no mergeable pairs.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, follower, false AS done FROM positions
    UNION ALL
    SELECT
        state.word,
        CASE WHEN state.start = pair.stop THEN pair.start ELSE state.start END,
        state.stop,
        CASE WHEN state.start = pair.stop THEN pair.merged ELSE state.token END,
        CASE WHEN state.stop = pair.start THEN pair.merged ELSE state.follower END,
        pair.word IS NULL
    FROM state LEFT JOIN (
        SELECT
            word,
            min(merged) AS merged,
            (min(merged::BIGINT * 4294967296 + start) & 4294967295)::INTEGER AS start,
            (min(merged::BIGINT * 4294967296 + stop) & 4294967295)::INTEGER AS stop
        FROM state JOIN merges USING (token, follower)
        WHERE NOT done
        GROUP BY word
    ) pair USING (word)
    WHERE NOT state.done AND state.start IS DISTINCT FROM pair.start
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

JOIN_TOKENS_SQL = """
SELECT sequence, unhex(array_to_string(list(coalesce(hex, error('Unknown token id ' || token)) ORDER BY position), ''))
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY sequence
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def encode_texts(
    docs: DataFrame, ranks_path: str, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Add an `ids` column of token ids. With `verify`, also add `decoded`, the round-tripped bytes.

    The ids match tiktoken's output without special tokens. Null or empty texts produce no tokens, and long
    texts and words are never truncated. Rows are encoded independently without a shuffle, and empty input
    gives empty output. Input columns are preserved unless an output column of the same name replaces them.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    output_cols = ["ids", "decoded"] if verify else ["ids"]

    def make_kernel() -> Kernel:
        codec = BytePairCodec(broadcast_ranks.value)
        encode = codec.encoder()

        def kernel(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return (
                to_struct_array(ids=ids, decoded=codec.decode(ids))
                if verify
                else to_struct_array(ids=ids)
            )

        return kernel

    result_type = f"struct<{', '.join(f'{name}: binary' for name in output_cols)}>"
    encoded_df = wrap_row(
        docs, coded=apply_kernel(make_kernel, to_arrow_text(text_col), result_type)
    )
    return unwrap_row(
        encoded_df, **{name: F.col("coded")[name] for name in output_cols}
    )


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace `decoded` with the decoded bytes. Null ids decode to empty bytes; unknown ids raise an error."""
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    ids = F.coalesce(as_column(ids_col), F.lit(b""))
    return df.withColumn(
        "decoded",
        apply_kernel(
            lambda: BytePairCodec(broadcast_ranks.value).decode, ids, "binary"
        ),
    )


class BytePairCodec:
    """A per-task BPE codec backed by an in-memory database holding the vocabulary and merge table."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._sizes = token_sizes_by_id(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tokens = {
            "token": pa.array(ranks.values(), pa.int32()),
            "hex": [token.hex() for token in ranks],
        }
        self._database.from_arrow(pa.table(tokens)).create("vocabulary")
        self._database.execute(MERGE_TABLE_SQL)

    def encoder(self) -> Kernel:
        """Return a kernel that encodes texts to token ids, querying the database only for uncached words."""
        return make_wordwise_encoder(self._encode_passages, self._sizes)

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to bytes, processing long sequences in chunks."""
        data, offsets = flatten_bytes(sequences)
        max_bytes = ROWS_PER_QUERY * ID_TYPE.itemsize
        chunk_offsets = np.union1d(offsets, np.arange(0, len(data), max_bytes))
        chunks = _apply_in_batches(
            self._join_tokens, to_binary_array(data, chunk_offsets), max_bytes
        )
        return concat_groups(chunks, np.searchsorted(chunk_offsets, offsets))

    def _encode_passages(self, passages: pa.Array) -> pa.Array:
        """Encode passages. As in tiktoken, in-vocabulary words map to one token; the rest go through BPE merging."""
        words = list(map(regex.compile(WORD_PATTERN).findall, passages.to_pylist()))
        dict_encoded = pa.array(
            list(chain.from_iterable(words)), pa.large_binary()
        ).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = {
            word: _as_bytes([self._ranks[word]])
            for word in unique_words
            if word in self._ranks
        }
        ids |= {
            word: self._contract_long(word)
            for word in unique_words
            if len(word) > LONG_WORD and word not in ids
        }
        ids |= self._contract_all([word for word in unique_words if word not in ids])
        ordered_ids = pa.array(
            [ids[word] for word in unique_words], pa.large_binary()
        ).take(dict_encoded.indices)
        return concat_groups(
            ordered_ids,
            sizes_to_offsets([len(passage_words) for passage_words in words]),
        )

    def _contract_all(self, words: list[bytes]) -> dict[bytes, bytes]:
        ids = _apply_in_batches(
            self._contract, pa.array(words, pa.large_binary()), ROWS_PER_QUERY
        )
        return dict(zip(words, ids.to_numpy(zero_copy_only=False), strict=True))

    def _contract(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        word_indices = _parent_indices(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = pa.table(
            {
                "word": word_indices,
                "start": _int32_range(len(data)),
                "token": tokens,
                "follower": next_tokens,
            }
        )
        result = (
            self._database.register("positions", positions)
            .execute(CONTRACT_PAIRS_SQL)
            .fetchnumpy()
        )
        return to_binary_array(
            result["token"].astype(ID_TYPE),
            sizes_to_offsets(np.bincount(result["word"])),
        )

    def _contract_long(self, word: bytes) -> bytes:
        """Encode a long word to the same ids as `_contract`, in linear rather than quadratic time.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
        bytes. Each chunk is therefore re-encoded with the last few tokens, and the splice is valid if the first
        of those tokens is unchanged. Likely splices are precomputed in one batch.
        """

        def get_chunk_with_overlap(start: int, prev_tokens: list[int]) -> bytes:
            return word[start - int(self._sizes[prev_tokens].sum()) : start + CHUNK]

        def encode_chunk(chunk: bytes) -> list[int]:
            if chunk not in cache:
                cache.update(self._contract_all([chunk]))
            return np.frombuffer(cache[chunk], ID_TYPE).tolist()

        starts = range(0, len(word), CHUNK)
        cache = self._contract_all(
            list({word[start : start + CHUNK] for start in starts})
        )
        likely_splices = {
            get_chunk_with_overlap(
                start, encode_chunk(word[start - CHUNK : start])[-OVERLAP:]
            )
            for start in starts[1:]
        }
        cache |= self._contract_all(list(likely_splices))

        tokens = []
        for start in starts:
            overlap = OVERLAP
            reencoded = encode_chunk(get_chunk_with_overlap(start, tokens[-overlap:]))
            while overlap < len(tokens) and reencoded[0] != tokens[-overlap]:
                overlap *= 2
                reencoded = encode_chunk(
                    get_chunk_with_overlap(start, tokens[-overlap:])
                )
            tokens[-overlap:] = reencoded
        return _as_bytes(tokens)

    def _join_tokens(self, sequences: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(sequences)
        ids = data.view("<i4")
        sequence_indices = _parent_indices(offsets // ID_TYPE.itemsize)
        tokens = pa.table(
            {
                "sequence": sequence_indices,
                "position": _int32_range(len(ids)),
                "token": ids,
            }
        )
        decoded = dict(
            self._database.register("tokens", tokens)
            .execute(JOIN_TOKENS_SQL)
            .fetchall()
        )
        return pa.array([decoded[i] for i in range(len(sequences))], pa.large_binary())


def _apply_in_batches(kernel: Kernel, values: pa.Array, max_bytes: int) -> pa.Array:
    results = [
        kernel(values[row_slice])
        for row_slice in slice_by_size(np.diff(flatten_bytes(values)[1]), max_bytes)
    ]
    return pa.concat_arrays(results or [values])


def _parent_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(_int32_range(len(offsets) - 1), np.diff(offsets))


def _int32_range(count: int) -> np.ndarray:
    return np.arange(count, dtype=np.int32)


def _as_bytes(tokens: list[int]) -> bytes:
    return np.array(tokens, ID_TYPE).tobytes()
