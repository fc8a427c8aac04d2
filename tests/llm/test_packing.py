import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelscope.llm import queries
from reelscope.llm.packing import (
    Piece,
    pack_sequences,
    find_best_fill,
    pack_documents,
    unpack_pieces,
)
from reelscope.storage.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    random_prose,
    table,
    with_clashing_columns,
)


def packed_lengths(lengths, capacity, max_slack):
    documents = [Piece(i, b"", 0, length) for i, length in enumerate(lengths)]
    return [
        [piece.length for piece in pieces]
        for pieces in pack_sequences(documents, capacity, max_slack)
    ]


def assert_contiguous(pieces, group_col, offset_col):
    """Assert that each group's pieces are contiguous from offset 0 and return the total length per group."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


def test_best_fill_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        counts, capacity = Counter(
            rng.choices(range(1, 25), k=rng.randint(0, 9))
        ), rng.randint(0, 60)
        choices = itertools.product(
            *[range(0, length * n + 1, length) for length, n in counts.items()]
        )
        chosen = find_best_fill(sorted(counts), counts, capacity)
        assert Counter(chosen) <= counts and sum(chosen) == max(
            total for total in map(sum, choices) if total <= capacity
        )


def test_finds_exact_fits_missed_by_greedy_packing():
    assert packed_lengths([3, 3, 2, 2, 2, 2, 14], capacity=7, max_slack=7) == [
        [7],
        [7],
        [3, 2, 2],
        [3, 2, 2],
    ]


def test_splits_remainders_only_if_allowed_and_sequence_count_drops():
    assert packed_lengths([6] * 5, capacity=10, max_slack=10) == [[6]] * 5
    assert packed_lengths([6] * 5, capacity=10, max_slack=1) == [
        [6, 4],
        [2, 6, 2],
        [4, 6],
    ]
    assert packed_lengths([6] * 2, capacity=10, max_slack=1) == [[6]] * 2


def test_each_token_is_packed_once_regardless_of_partitioning(
    spark, tokenizer_path, tokenize
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 30_000),
        *[random_prose(rng, rng.randint(1, 60)) for _ in range(300)],
    ]
    texts += ["a copy " * 20] * 150
    docs = with_clashing_columns(table(spark, texts), "pool", "lot", "ids", "pieces")
    packed_dfs = [
        pack_documents(df, tokenizer_path, 64, end_id=9, pool_bytes=50_000)
        for df in (docs, docs.repartition(3))
    ]
    pieces, repartitioned_pieces = (
        sorted(unpack_pieces(sequences).collect()) for sequences in packed_dfs
    )
    assert pieces == repartitioned_pieces

    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: tokenize(text) + [9] for doc_id, text in enumerate(texts)
    }
    assert assert_contiguous(pieces, "doc_id", "start") == {
        piece.doc_id: piece.doc_tokens for piece in pieces
    }
    sequence_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert max(
        sequence_lengths.values()
    ) <= 64 and sequence_lengths.total() >= 0.99 * 64 * len(sequence_lengths)


def test_packs_null_ids_and_duplicate_rows_exceeding_pool_size(spark, tokenizer_path):
    docs = create_local_df(spark, [(1, "the")] * 500 + [(None, None)] * 2, SCHEMA)
    pieces = unpack_pieces(
        pack_documents(docs, tokenizer_path, capacity=8, pool_bytes=2000)
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 2): 500,
        (None, 1): 2,
    }
    assert max(assert_contiguous(pieces, "sequence_id", "offset").values()) == 8


def test_empty_table_and_invalid_capacity(spark, tokenizer_path):
    assert pack_documents(table(spark, []), tokenizer_path).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(table(spark, []), tokenizer_path, capacity=0)


def test_sample_documents_are_packed_with_minimal_padding(
    spark, sample_dir, sample_documents, tokenize
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: np.array(tokenize(document["text"]) + [0], "<u4")
        for doc_id, document in sample_documents.items()
    }
    assert assert_contiguous(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    sequence_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert max(sequence_lengths.values()) <= 1024 and len(
        sequence_lengths
    ) <= 1.005 * math.ceil(sequence_lengths.total() / 1024)
