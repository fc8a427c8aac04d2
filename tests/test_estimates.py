"""Check that sketches and samples stay within their error bounds of exact results computed in Python."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from reelscope.operators.sampling import stratified_sample, uniform_points
from reelscope.queries import exports, people, profiles, rankings, scores
from tests.helpers import (
    EXCLUDED_DIRECTORS,
    clean_rows,
    is_present,
    parse_tags,
    collect_tuples,
)


def assert_within_rank_error(value, values, p, relative_error):
    values = sorted(values)
    min_rank = bisect_left(values, value) + 1
    max_rank = bisect_right(values, value)
    tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= p * len(values) <= max_rank + tolerance


def group_by_decade(movies):
    decades = defaultdict(list)
    for movie in movies:
        if movie["year"] is not None:
            decades[movie["year"] // 10 * 10].append(movie)
    return decades


def with_all_decades(decades):
    return {**decades, None: [movie for movies in decades.values() for movie in movies]}


def test_quantiles_are_observed_values_within_rank_error(spark, catalog):
    result = profiles.approx_quantiles(spark, catalog.folder).collect()
    assert len(result) == 20
    for column, percent, value_count, quantile in result:
        values = [row[column] for row in catalog.raw if is_present(row[column])]
        assert value_count == len(values)
        assert_within_rank_error(quantile, values, percent / 100, 0.002)


def test_cardinality_is_within_five_percent(spark, catalog):
    result = profiles.approx_column_cardinality(spark, catalog.folder).collect()
    assert len(result) == 10
    for column, value_count, estimate in result:
        values = [
            row[column]
            for row in catalog.raw
            if isinstance(row[column], str) or is_present(row[column])
        ]
        assert estimate <= value_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_distinct_director_counts_are_within_five_percent(spark, catalog):
    directors_by_group = defaultdict(list)
    for decade, movies in with_all_decades(
        group_by_decade(clean_rows(catalog.raw))
    ).items():
        for movie in movies:
            directors = parse_tags(movie["directors"], EXCLUDED_DIRECTORS)
            for country in (
                parse_tags(
                    "未知国家" if movie["countries"] is None else movie["countries"]
                )
                if directors
                else []
            ):
                directors_by_group[country, decade].append(directors)

    result = people.approx_distinct_directors(spark, catalog.folder).collect()
    assert {row[:2]: row.movie_count for row in result} == {
        key: len(value) for key, value in directors_by_group.items()
    }
    for row in result:
        assert row.director_estimate == pytest.approx(
            len(set().union(*directors_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_rating_prior_per_decade_matches_reference(spark, catalog):
    movies_with_votes = [
        movie
        for movie in clean_rows(catalog.raw, keep_null_id=True)
        if (movie["rating_count"] or 0) > 0
    ]
    decades = with_all_decades(group_by_decade(movies_with_votes))
    result = rankings.rating_prior(spark, catalog.folder).collect()
    assert {row.decade: row.movie_count for row in result} == {
        key: len(value) for key, value in decades.items()
    }
    for row in result:
        assert row.c == pytest.approx(
            fmean(movie["rating_score"] for movie in decades[row.decade])
        )
        assert_within_rank_error(
            row.m,
            [movie["rating_count"] for movie in decades[row.decade]],
            0.75,
            0.0001,
        )


def test_stratified_sample_is_unbiased_ten_percent_per_decade(spark, catalog):
    sample = scores.sample_by_decade(spark, catalog.folder).collect()
    for decade, movies in group_by_decade(clean_rows(catalog.raw)).items():
        ids = [
            row.movie_id
            for row in sample
            if (row.decade, row.decade_size) == (decade, len(movies))
        ]
        sampled = [movie for movie in movies if movie["movie_id"] in ids]
        assert len(ids) == len(sampled) == math.ceil(len(movies) / 10)
        for column in ("movie_id", "row_no") if len(sampled) >= 30 else ():
            median_value = median(movie[column] for movie in movies)
            assert abs(
                fmean(movie[column] <= median_value for movie in sampled) - 0.5
            ) <= 2.5 / math.sqrt(len(sampled))


def test_sampling_depends_on_seed_not_partitioning(spark):
    def draw_samples(n_partitions, seed):
        df = spark.range(600, numPartitions=n_partitions).selectExpr(
            "id", "id % 3 AS stratum"
        )
        sample = stratified_sample(df, "stratum", "id", seed=seed)
        return sorted(collect_tuples(sample)), sorted(
            collect_tuples(uniform_points(df, "id", seed=seed))
        )

    sample, points = draw_samples(n_partitions=1, seed=4)
    assert draw_samples(n_partitions=7, seed=4) == (sample, points)
    other_sample, other_points = draw_samples(n_partitions=1, seed=5)
    assert other_sample != sample and other_points != points


def test_each_data_request_gets_five_uniform_points(spark, catalog):
    visit_ids = {
        v["visit_id"]
        for v in catalog.visits
        if (v["route"], v["status_code"]) == ("/api/data", 200)
    }
    result = exports.uniform_sample_job(spark, catalog.folder).collect()
    assert sorted(row[:2] for row in result) == [
        (visit_id, n) for visit_id in sorted(visit_ids) for n in range(1, 6)
    ]

    points = np.array([(row.x, row.y) for row in result]).T
    error_scale = 1 / math.sqrt(len(result))
    assert abs(np.corrcoef(points)[0, 1]) < 5 * error_scale
    for values in points:
        assert (
            0 <= values.min() and values.max() < 1 and len(set(values)) == len(values)
        )
        assert abs(values.mean() - 0.5) < 1.5 * error_scale
        assert (
            np.abs(np.histogram(values, 10, (0, 1))[0] / len(values) - 0.1).max()
            < 1.5 * error_scale
        )
