"""Test analyses on small synthetic datasets against hand-calculated results."""

from datetime import datetime

import pytest

from reelscope.plans import lift, traffic, trends
from reelscope.plans.changes import vote_growth
from reelscope.plans.recipes import clean_by_dropping
from reelscope.plans.spelling import standardize_tags
from reelscope.sources.tables import VISIT_SCHEMA
from reelscope.storage.frames import create_local_df
from tests.helpers import assert_same_rows, raw_movies, collect_tuples


def movies(spark, column_names, *rows):
    return clean_by_dropping(
        raw_movies(spark, *[dict(zip(column_names.split(), row)) for row in rows])
    )


@pytest.fixture
def two_by_two(spark):
    """Return 15 war movies and 5 comedies for country A, and the reverse for B. Each cell's expected count is 10."""
    counts = {("A", "War"): 15, ("A", "Fun"): 5, ("B", "War"): 5, ("B", "Fun"): 15}
    return movies(
        spark,
        "countries genres",
        *[cell for cell, n in counts.items() for _ in range(n)]
    )


def test_signature_genre_totals_include_rare_pairs(spark):
    """Ann's top two genres tie, none of Bob's pairs reach min_pair, and invalid or duplicate rows are ignored."""
    credits = [
        ("Ann", "War/Fun"),
        ("Ann/Ann", " War / Fun/Noir"),
        ("Bob", "War/Fun"),
        ("Cy", "Sea"),
        ("Cy/Bob", "Sea"),
    ]
    credits += [(None, "War"), ("Ann", None), (" ", "War"), ("Ann", "????/")] * 2
    rows = [(movie_id, *credit) for movie_id, credit in enumerate(credits)] + [
        (0, "Ann", "War"),
        (None, "Ann", "War"),
    ]
    result_df = lift.director_signature_genres(
        movies(spark, "movie_id directors genres", *rows), min_pair=2
    )
    assert_same_rows(
        collect_tuples(result_df),
        [("Ann", "Fun", 2, 5, 3, 4 / 3), ("Cy", "Sea", 2, 2, 3, 10 / 3)],
    )


def test_year_trend_accepts_custom_column_names(spark):
    books_df = create_local_df(
        spark, [(1990, 4.0), (1990, 3.5)], "published int, stars double"
    )
    assert collect_tuples(
        trends.year_trend(books_df, year="published", rating_score="stars")
    ) == [(1990, 2, 3.75)]


def test_cube_counts_each_movie_once_per_subtotal(spark):
    rows = [(1994.0, "A/B", "War", 8.0, 10), (2005.0, "A", "War/War", 5.0, None)]
    cube_df = trends.catalog_cube(
        movies(spark, "year countries genres rating_score rating_count", *rows)
    )
    stats_1990s = (1, 8.0, 10)
    stats_2000s = (1, 5.0, None)
    stats_total = (2, 6.5, 10)
    cells = {
        (1990, "A"): stats_1990s,
        (1990, "B"): stats_1990s,
        (1990, None): stats_1990s,
        (2000, "A"): stats_2000s,
        (2000, None): stats_2000s,
    }
    cells |= {
        (None, "A"): stats_total,
        (None, "B"): stats_1990s,
        (None, None): stats_total,
    }
    assert_same_rows(
        collect_tuples(cube_df),
        [
            (*key, genre, *stats)
            for key, stats in cells.items()
            for genre in ("War", None)
        ],
    )


def test_genre_share_lookback_uses_calendar_years(spark):
    rows = [
        (2000.0, "War", 4.0),
        (2001.0, "War/Fun", 6.0),
        (2001.0, "Fun", 9.0),
        (2005.0, "War", 8.0),
    ]
    assert sorted(
        collect_tuples(
            trends.genre_share_trend(movies(spark, "year genres rating_score", *rows))
        )
    ) == [
        ("Fun", 2001, 2, 1.0, 0.0, 7.5),
        ("War", 2000, 1, 1.0, None, 4.0),
        ("War", 2001, 1, 0.5, 1.0, 5.0),
        ("War", 2005, 1, 1.0, None, 7.0),
    ]


def test_country_genre_independence(two_by_two):
    # Chi-square is 4 * 5^2 / 10, and Cramer's V is sqrt(10 / 40).
    assert_same_rows(
        collect_tuples(lift.country_genre_independence(two_by_two)),
        [(2000, 2, 2, 40, 10.0, 0.5)],
    )


def test_significant_lift(two_by_two):
    # Each cell's standard error is sqrt(10 * 0.5 * 0.5).
    high_lift = (15, 10.0, 1.5, 10**0.5)
    low_lift = (5, 10.0, 0.5, -(10**0.5))
    expected = [
        ("A", "War", *high_lift),
        ("A", "Fun", *low_lift),
        ("B", "War", *low_lift),
        ("B", "Fun", *high_lift),
    ]
    assert_same_rows(collect_tuples(lift.significant_lift(two_by_two)), expected)
    assert lift.significant_lift(two_by_two, min_z=3.2).isEmpty()


def test_association_rules(two_by_two):
    expected = [
        ("country:A", "genre:War", 15, 0.75, 1.5),
        ("country:B", "genre:Fun", 15, 0.75, 1.5),
    ]
    assert_same_rows(
        collect_tuples(lift.tag_association_rules(two_by_two, min_confidence=0.3)),
        expected,
    )


def test_standardize_tags_uses_most_frequent_spelling(spark):
    raw_genres = ["Drama", "Drama/War", "drama / Drama//\tWar", "War", None]
    standardized_df = standardize_tags(
        raw_movies(spark, *[{"genres": genres} for genres in raw_genres])
    )
    assert [row.genres for row in sorted(standardized_df.collect())] == [
        "Drama",
        "Drama/War",
        "Drama/War",
        "War",
        None,
    ]


def test_vote_growth_uses_first_and_last_non_null_vote_counts(spark):
    fetches = [
        (1, 1, 5, 130),
        (2, 1, 1, 100),
        (3, 1, 3, 999),
        (4, 1, 9, None),
        (5, 2, 1, 7),
    ]
    rows = [
        (update_id, movie_id, datetime(2025, 1, day), votes)
        for update_id, movie_id, day, votes in fetches
    ]
    schema = (
        "update_id long, movie_id long, fetched_at timestamp_ntz, rating_count long"
    )
    growth_df = vote_growth(create_local_df(spark, rows, schema))
    assert collect_tuples(growth_df) == [
        (1, datetime(2025, 1, 1), datetime(2025, 1, 5), 30, 7.5)
    ]


@pytest.fixture
def visits(spark):
    """Return one client's requests: 3, 2, 1 and 2 in consecutive minutes. The first fails, and every row is duplicated."""
    rows = [
        (
            i,
            datetime(2025, 1, 1, 9, minute, i),
            7,
            "/",
            "big" if i < 6 else "small",
            200 if i else 500,
        )
        for i, minute in enumerate([0, 0, 0, 1, 1, 2, 3, 3])
    ]
    return create_local_df(spark, rows * 2, VISIT_SCHEMA)


def test_minute_below_threshold_ends_request_burst(visits):
    assert sorted(collect_tuples(traffic.request_bursts(visits, min_per_minute=2))) == [
        (7, datetime(2025, 1, 1, 9, 0), 2, 5, 3, 1),
        (7, datetime(2025, 1, 1, 9, 3), 1, 2, 2, 0),
    ]


def test_host_load_balance_compares_busiest_host_to_mean_load(visits):
    assert collect_tuples(traffic.host_load_balance(visits)) == [
        (datetime(2025, 1, 1, 9), 2, 8, "big", 1.5)
    ]
