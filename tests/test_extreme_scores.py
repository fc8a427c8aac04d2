"""Check that means include every finite score, regardless of magnitude."""

import math
from fractions import Fraction

import pytest

from reelscope.plans import distributions, lift, trends, weighted
from reelscope.plans.recipes import clean_by_dropping
from reelscope.streaming.aggregates import YearTotals
from tests.helpers import raw_movies

EXACT_CASES = [
    (8.0, 1e15),
    (5e14, 5e14),
    (8.01, 1e12),
    (-1234.56789, 0.1 + 0.2, 99_999.5),
    (1e18, -1e18, 0.015),
    (8.0, 3e16),
]
DECIMAL_OVERFLOW_CASES = [
    (8.0, 1e30),
    (1.5e308, 1.7e308),
    (9e18, 9e18),
    (1e25, -1e25, 3.0),
]


def round_half_up(value, places):
    return math.copysign(
        Fraction(math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places),
        value,
    )


def total(scores):
    return sum(Fraction(repr(score)) for score in scores)


@pytest.fixture(
    params=[EXACT_CASES, DECIMAL_OVERFLOW_CASES], ids=["exact", "beyond decimals"]
)
def groups(request):
    return request.param


@pytest.fixture
def raw(spark, groups):
    """Build raw movies with a distinct year, genre, director and country pair per score group."""
    movies = [
        {
            "year": i,
            "genres": f"{i}",
            "directors": f"{i}",
            "countries": f"{i}/x",
            "rating_score": s,
            "rating_count": 1,
        }
        for i, scores in enumerate(groups)
        for s in scores
    ]
    return raw_movies(spark, *movies)


def column(df, name):
    return [row[name] for row in sorted(df.collect())]


def exact_or_approx(values, groups):
    return values if groups is EXACT_CASES else pytest.approx(values, rel=1e-15)


def test_means_include_extreme_scores(spark, tmp_path, raw, groups):
    year_totals = YearTotals(spark, tmp_path)
    year_totals.load_export(raw)
    expected_means = exact_or_approx(
        [round_half_up(total(scores) / len(scores), 2) for scores in groups], groups
    )
    for report in (
        trends.year_trend(raw),
        lift.coproduction_pairs(raw),
        year_totals.read(),
    ):
        assert column(report, "avg_rating") == expected_means


def test_weighted_rankings_include_extreme_scores(raw, groups):
    global_mean = sum(map(total, groups)) / sum(map(len, groups))
    director_scores = [
        round_half_up((total(scores) + 5 * global_mean) / (len(scores) + 5), 3)
        for scores in groups
    ]
    assert column(
        weighted.weighted_director_ranking(raw), "weighted_score"
    ) == exact_or_approx(director_scores, groups)

    top_scores = [
        round_half_up((total([max(scores)]) + total(scores) / len(scores)) / 2, 3)
        for scores in groups
    ]
    assert column(
        weighted.weighted_top_per_genre(raw, min_count=1, n=1), "weighted_score"
    ) == exact_or_approx(top_scores, groups)


def test_outlier_counts_handle_extreme_scores(spark):
    scores_by_genre = {
        "a": [8.0, 1e15],
        "b": [5e14, 5e14],
        "c": [7.0, 8.0, 8.0, 9.0, 1e300],
    }
    raw = raw_movies(
        spark,
        *[
            {"genres": genre, "rating_score": s}
            for genre, scores in scores_by_genre.items()
            for s in scores
        ],
    )
    assert column(
        distributions.genre_score_boxplots(clean_by_dropping(raw)), "outlier_count"
    ) == [0, 0, 1]
