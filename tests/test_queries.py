"""Test the built-in queries against their reference SQL on sample, edge-case and empty tables."""

import pytest

from reelscope.queries import all_queries
from tests.helpers import (
    assert_matches_sql,
    run_duckdb,
    get_reference_sql,
    collect_tuples,
)

QUERIES = all_queries()
WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
TIME_BASED_QUERIES = [
    "rating_history",
    "vote_growth",
    "request_bursts",
    "stream_hourly_visits",
    "stream_missing_profile",
]
ORDERED_QUERIES = [
    "tag_leaderboard",
    "creator_leaderboard",
    "recent_year_trend",
    "top_tags_per_period",
    "tag_pair_lift",
    "tag_distribution",
    "top_rated",
    "year_trend",
    "top_items_per_tag",
]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_row_order_matches_reference_sql(spark, odd_dir, name):
    assert (
        collect_tuples(QUERIES[name](spark, odd_dir))
        == run_duckdb(get_reference_sql(name), odd_dir)[1]
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "approx_quantiles": 20,
        "approx_column_cardinality": 10,
        "rating_prior": 1,
        "fit_rating_prior": 1,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )


@pytest.mark.parametrize(
    "name",
    ["read_csv_lines", "clean_by_imputing", "tag_pair_lift", *TIME_BASED_QUERIES],
)
def test_session_settings_do_not_change_results(spark, configure, odd_dir, name):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)
