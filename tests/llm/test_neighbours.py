import math
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelscope.llm import queries
from reelscope.llm.neighbours import build_index, recall, search_index
from reelscope.llm.vantage_tree import TreeSearch, build_tree
from reelscope.storage.frames import create_local_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.sqrt((matrix**2).sum(axis=1))
    result = []
    for query_id in query_ids:
        cosines = (matrix * vectors[query_id]).sum(axis=1) / (
            norms * np.linalg.norm(vectors[query_id])
        )
        nearest = [
            i for i in np.lexsort((ids, -cosines))[: k + 1] if ids[i] != query_id
        ][:k]
        result += [
            (query_id, rank, int(ids[i]), float(cosines[i]))
            for rank, i in enumerate(nearest, 1)
        ]
    return result


def test_relaxation_reduces_comparisons_with_bounded_error():
    points = np.random.default_rng(1).normal(size=(20_000, 6))
    order, radii = build_tree(points)
    searches = [
        TreeSearch(points[order], order, radii, 5, relaxation) for relaxation in (1, 3)
    ]
    exact, relaxed = (search.run(points[:100], np.arange(100)) for search in searches)
    assert exact.ids.ravel().tolist() == [
        row[2] for row in brute_force_neighbours(dict(enumerate(points)), range(100), 5)
    ]
    assert relaxed.comparisons < 0.5 * exact.comparisons < 0.1 * 100 * len(points)
    assert (np.sqrt(1 - relaxed.scores) <= 3 * np.sqrt(1 - exact.scores[:, -1:])).all()


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_skew(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1800, 5)) * rng.uniform(0.1, 9, size=(1800, 1))
    points[::3] = points[0]
    vectors = {i - 900: point.tolist() for i, point in enumerate(points)}
    vectors_df = create_local_df(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df, shard_values=3000)
    result = search_index(
        index, vectors_df.filter("vec_id % 20 = 0"), relaxation=1, block_values=200
    )
    assert_same_rows(
        collect_tuples(result), brute_force_neighbours(vectors, range(-900, 900, 20), 5)
    )
    assert index.select("shard").distinct().count() == 3


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        *[(3, [-1e-200, 0.0])] * 2,
        (3, [5.0, 5.0]),
        (4, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = create_local_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        SCHEMA,
    )
    vectors_df = with_clashing_columns(vectors_df, "shard", "vector", "score", "rank")
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(
        collect_tuples(search_index(build_index(vectors_df), vectors_df)), expected
    )


def test_empty_tables_and_invalid_relaxation(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    single_row_df = create_local_df(spark, [(1, [1.0])], SCHEMA)
    assert (
        search_index(build_index(empty_df), single_row_df).collect()
        == search_index(build_index(single_row_df), empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="relaxation"):
        search_index(empty_df, single_row_df, relaxation=0.5)


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    }
    result = queries.nearest_neighbours(spark, sample_dir)
    exact = create_local_df(
        spark,
        brute_force_neighbours(vectors, [i for i in vectors if i % 50 == 0], 5),
        result.schema.toNullable(),
    )
    assert recall(result, exact) >= 0.9 and recall(
        exact.filter("rank < 3"), exact
    ) == pytest.approx(0.4)


@pytest.mark.parametrize("noise", [0, 1e-15], ids=["equal", "equal but for rounding"])
def test_search_memory_is_bounded_with_many_duplicate_vectors(noise):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 256))
    query_vectors = rng.normal(size=(1500, 256))
    query_vectors[::3] = vectors[0]
    vectors[::3] = vectors[0] + noise * rng.normal(size=(200, 256))
    order, radii = build_tree(vectors)
    tracemalloc.start()
    search = TreeSearch(vectors[order], order, radii, 5, 1).run(
        query_vectors, np.arange(len(query_vectors))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 64 * 2**20 and not (search.ids[::3] % 3).any()
    if not noise:
        assert search.ids[::3].tolist() == [
            [i for i in range(0, 18, 3) if i != query_id][:5]
            for query_id in range(0, 1500, 3)
        ]
