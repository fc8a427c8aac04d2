"""Test tag set similarity search against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.operators import similar_sets
from reelscope.operators.similar_sets import most_similar
from reelscope.queries.associations import similar_movies
from reelscope.storage.frames import create_local_df
from tests.helpers import EXCLUDED_DIRECTORS, EXCLUDED_GENRES, clean_rows, parse_tags

EXCLUDED_TAGS_BY_FIELD = {
    "genres": EXCLUDED_GENRES,
    "countries": ("未知国家",),
    "directors": EXCLUDED_DIRECTORS,
}


def check_and_score_matches(tags_by_id, result_df):
    """Validate each row's matches and return the ratio of actual to optimal total Jaccard similarity per matched row."""
    matches_by_id, inverted_index, score_ratios = (
        defaultdict(list),
        defaultdict(list),
        [],
    )
    for row_id, *match in sorted(result_df.collect()):
        matches_by_id[row_id].append(match)
    for i, tags in enumerate(tags_by_id.values()):
        for tag in tags:
            inverted_index[tag].append(i)
    inverted_index, sizes = {
        tag: np.array(indices) for tag, indices in inverted_index.items()
    }, np.array([len(tags) for tags in tags_by_id.values()])

    for i, (row_id, tags) in enumerate(tags_by_id.items()):
        overlaps = np.zeros(len(tags_by_id))
        for tag in tags:
            overlaps[inverted_index[tag]] += 1
        overlaps[i] = 0
        top_scores = np.sort(
            (overlaps / np.maximum(sizes + len(tags) - overlaps, 1))[overlaps > 0]
        )[-5:]
        matched_ids = {other_id for _, other_id, _ in matches_by_id[row_id]} - {row_id}
        rescored = sorted(
            (
                -len(tags & tags_by_id[other_id]) / len(tags | tags_by_id[other_id]),
                other_id,
            )
            for other_id in matched_ids
        )
        assert matches_by_id[row_id] == [
            [rank, other_id, -neg_score]
            for rank, (neg_score, other_id) in enumerate(rescored, 1)
        ]
        assert len(rescored) == len(top_scores) and all(
            neg_score < 0 for neg_score, _ in rescored
        )
        score_ratios += (
            [-sum(neg_score for neg_score, _ in rescored) / top_scores.sum()]
            if rescored
            else []
        )
    return score_ratios


@pytest.mark.parametrize("most_tags", [7, 14])
def test_matches_are_exact_for_small_and_large_sets(spark, most_tags):
    rng = random.Random(most_tags)
    tag_sets = [
        set(rng.sample(range(25), rng.randint(0, most_tags))) for _ in range(300)
    ]
    tag_sets += [{1, 2}] * 150 + [{77}, {88}, {88, 99}]
    df = create_local_df(
        spark, enumerate(map(list, tag_sets)), "id int, tags array<int>"
    )
    score_ratios = check_and_score_matches(
        dict(enumerate(tag_sets)), most_similar(df, "id", F.col("tags"))
    )
    assert fmean(ratio >= 0.9 for ratio in score_ratios) >= 0.9
    assert min(score_ratios) == pytest.approx(1)


def test_finds_large_sets_when_smaller_sets_share_each_tag(spark):
    tag_sets = [set(range(60)), set(range(50, 110)), set(range(8))]
    tag_sets += [{i % 60, 1000 + i, 2000 + i, 3000 + i} for i in range(360)]
    df = create_local_df(
        spark, enumerate(map(list, tag_sets)), "id int, tags array<int>"
    )
    assert min(
        check_and_score_matches(
            dict(enumerate(tag_sets)), most_similar(df, "id", F.col("tags"))
        )
    ) == pytest.approx(1)


def capture_step_inputs(monkeypatch, step_name):
    """Spy on a search step and return a list that collects the input DataFrame of each subsequent call."""
    input_dfs = []
    original = getattr(similar_sets, step_name)
    monkeypatch.setattr(
        similar_sets,
        step_name,
        lambda df, *args: input_dfs.append(df) or original(df, *args),
    )
    return input_dfs


def test_large_sets_of_frequent_tags_do_not_materialize_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    ranking_inputs = capture_step_inputs(monkeypatch, "top_n_per_group")
    tag_sets = [set(rng.sample(range(40), 12)) for _ in range(600)]
    df = create_local_df(
        spark, enumerate(map(list, tag_sets)), "id int, tags array<int>"
    )
    assert min(
        check_and_score_matches(
            dict(enumerate(tag_sets)), most_similar(df, "id", F.col("tags"))
        )
    ) == pytest.approx(1)
    assert sum(input_df.count() for input_df in ranking_inputs) <= sum(
        map(len, tag_sets)
    )


def test_tag_shared_by_all_rows_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_inputs = capture_step_inputs(monkeypatch, "_compare")
    tags = F.array(
        F.lit(-1),
        F.col("id") % 7,
        F.col("id") % 11 + 10,
        F.floor(F.col("id") / 4) + 100,
    )
    assert most_similar(spark.range(20_000), "id", tags).count() == 5 * 20_000
    group_sizes = [
        row["count"]
        for input_df in comparison_inputs
        for row in input_df.groupBy("group").count().collect()
    ]
    assert sum(size**2 for size in group_sizes) < 20 * 20_000


@pytest.mark.parametrize(
    ("branch_cost", "tile_rows"), [(15, 40), (1000, 100)], ids=["branches", "tiles"]
)
def test_branching_and_tiling_preserve_matches_and_tie_breaking(
    spark, branch_cost, tile_rows
):
    rng = random.Random(3)
    tag_sets = [
        {
            *rng.choices(range(30), range(1, 31), k=rng.choice([1, 2, 3, 4, 12])),
            100 + i // 3,
        }
        for i in range(700)
    ]
    tag_sets += [{28, 29}] * 20 + [
        {77},
        set(),
        set(range(1000, 2500)),
        set(range(1100, 2700)),
    ]
    tags_by_id = {f"m{i}": tags for i, tags in enumerate(tag_sets)}
    expected = []
    for row_id, tags in tags_by_id.items():
        candidates = [
            (-len(tags & other_tags) / len(tags | other_tags), other_id)
            for other_id, other_tags in tags_by_id.items()
            if tags & other_tags
        ]
        top_matches = [match for match in sorted(candidates) if match[1] != row_id][:5]
        expected += [
            (row_id, rank, other_id, -neg_score)
            for rank, (neg_score, other_id) in enumerate(top_matches, 1)
        ]
    df = create_local_df(
        spark, zip(tags_by_id, map(list, tag_sets)), "id string, tags array<int>"
    )
    result_df = most_similar(
        df, "id", F.col("tags"), branch_cost=branch_cost, tile_rows=tile_rows
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_similar_movies_returns_top_five_per_movie(spark, catalog):
    tags_by_id = {
        movie["movie_id"]: {
            (field, tag)
            for field, excluded in EXCLUDED_TAGS_BY_FIELD.items()
            for tag in parse_tags(movie[field], excluded)
        }
        for movie in clean_rows(catalog.raw)
    }
    assert min(
        check_and_score_matches(tags_by_id, similar_movies(spark, catalog.folder))
    ) == pytest.approx(1)
