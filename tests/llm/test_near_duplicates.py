import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelscope.llm import near_duplicates, queries, rows
from reelscope.llm.batches import mix64
from reelscope.llm.near_duplicates import (
    band_width,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelscope.llm.shingles import EMPTY_BIN, ShingleSets, similarity_sketches
from reelscope.storage.frames import create_local_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_edge_case_rows,
    input_columns_preserved,
    random_prose,
    table,
    with_clashing_columns,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_near_duplicates(texts, width, threshold_pct):
    """Find near-duplicate components using the exact Jaccard similarity of all pairs that share a shingle."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in sets}
    for (a, b), n_shared in Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    ).items():
        if (
            100 * n_shared >= threshold_pct * (len(sets[a]) + len(sets[b]) - n_shared)
            and b not in components[a]
        ):
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return sorted(
        (i, len(sets[i]), min(components[i]), i == min(components[i])) for i in sets
    )


def numbered(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_sketches_match_exhaustive_reference_and_have_no_empty_bins():
    sets = ShingleSets.hashed(
        pa.array([numbered("w", 0, n) for n in (1, 2, 9, 0, 200, 70_000)]), 1
    )
    n_bins = 32
    for shingle_hashes, sketch in zip(sets.each(), similarity_sketches(sets, n_bins)):
        expected = np.full(n_bins, EMPTY_BIN)
        for round_index in range(2 * n_bins):
            hashes = mix64(
                shingle_hashes ^ mix64(np.array([round_index + 1], np.uint64))
            )
            bins = (
                hashes >> 59
                if round_index < n_bins
                else np.full(len(hashes), round_index - n_bins)
            )
            np.minimum.at(expected, bins, (round_index << 48) + (hashes % 2**32 << 16))
        assert (sketch == expected).all() and (EMPTY_BIN in sketch) == (
            len(shingle_hashes) == 0
        )


@pytest.mark.parametrize("size", [10, 300, 5000])
def test_matching_bin_fraction_estimates_jaccard_similarity(size):
    texts = pa.array(
        [numbered("w", 0, size * 9 // 10), numbered("w", size // 10, size)]
    )
    first, second = similarity_sketches(ShingleSets.hashed(texts, 1), 1024)
    assert np.mean(first == second) == pytest.approx(0.8, abs=0.04)


@pytest.mark.parametrize(
    "block_bytes", [2**22, 20_000], ids=["whole neighbourhoods", "small blocks"]
)
def test_components_match_brute_force(spark, block_bytes):
    rng = random.Random(block_bytes)
    base = numbered("b", 0, 60).split()

    def make_variant(n_edits):
        changed = set(rng.sample(range(len(base)), n_edits))
        return " ".join(
            f"x{rng.random()}" if i in changed else word for i, word in enumerate(base)
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["TWO\twords", "Éa", "éa"],
        *[make_variant(rng.randint(1, 3)) for _ in range(120)],
        *[numbered("chain", i, i + 50) for i in range(0, 120, 3)],
        *[
            numbered("footer", 0, 40) + " " + random_prose(rng, rng.randint(1, 12))
            for _ in range(60)
        ],
        *[
            numbered("at", 0, 22),
            numbered("at", 0, 19),
            numbered("below", 0, 102),
            numbered("below", 0, 86),
        ],
        *[numbered("hot", 0, 30)] * 130,
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(table(spark, texts), 3, 0.85, block_bytes=block_bytes)
    assert sorted(collect_tuples(result)) == brute_force_near_duplicates(
        dict(enumerate(texts)), 3, 85
    )


def test_skips_cross_block_comparison_for_shared_footer_and_large_groups(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates._CandidateVerifier, "_cross_tiles")
    footer = numbered("footer", 0, 80)
    unrelated = [f"{numbered(f'own{i}-', 0, 18)} {footer}" for i in range(300)]
    variants = [
        f"copy{i} {numbered(f'group{i % 2}-', 0, 18)} {footer}" for i in range(600)
    ]
    result = find_near_duplicates(
        table(spark, unrelated + variants), 3, 0.85, block_bytes=100_000
    )
    assert [row.component_id for row in sorted(result.collect())] == [
        *range(300),
        *[300, 301] * 300,
    ]


def test_variants_link_through_original_without_cross_block_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates._CandidateVerifier, "_cross_tiles")
    original = numbered("w", 0, 200)
    variants = [
        original.replace(numbered("w", i, i + 10), numbered("own", i, i + 10))
        for i in range(0, 190, 12)
    ]
    result = find_near_duplicates(
        table(spark, [*variants[:8], original, *variants[8:]]),
        3,
        0.85,
        block_bytes=10_000,
    )
    assert {row.component_id for row in result.collect()} == {0}


def test_keeps_one_row_per_component_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    long_text = numbered("w", 0, 100_000)
    same_prefix = numbered("w", 0, 60_000) + " " + numbered("v", 0, 40_000)
    texts = [long_text, same_prefix, long_text + " more", "a b c d e f"]
    *distinct, near_duplicate, last, duplicate, same_id, null_id = make_edge_case_rows(
        *texts
    )
    docs = create_local_df(
        spark, [*distinct, near_duplicate, last, duplicate, same_id, null_id], SCHEMA
    )
    result = drop_near_duplicates(
        with_clashing_columns(docs, "kept", "id_hash")
    ).collect()
    assert_same_rows([row[:2] for row in result], [*distinct, last, same_id])
    assert input_columns_preserved(result)


def test_empty_table_and_invalid_thresholds(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
    assert (band_width(0.8), band_width(0.85)) == (6, 8)
    for threshold in (0.1, 1.5):
        with pytest.raises(ValueError, match="threshold"):
            band_width(threshold)


def test_sample_components_match_brute_force(spark, sample_dir, sample_documents):
    texts = {doc_id: document["text"] for doc_id, document in sample_documents.items()}
    assert sorted(
        collect_tuples(queries.near_duplicate_components(spark, sample_dir))
    ) == brute_force_near_duplicates(texts, 3, 85)
