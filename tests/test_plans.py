"""Test the physical plan properties that queries need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from reelscope.jobs.sql import DIRECTORS_BY_GENRE_SQL, register_views
from reelscope.models import imputation
from reelscope.models.tag_regression import TagRegression
from reelscope.operators.centrality import team_influence
from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import number_rows
from reelscope.plans.quality import relisted_movies
from reelscope.plans.spelling import standardize_tags
from reelscope.plans.traffic import data_request_points
from reelscope.queries import all_queries
from reelscope.queries.inputs import cleaned_movies
from reelscope.sources.tables import read_table
from reelscope.storage.frames import create_local_df
from tests.helpers import final_plan, plan_metric, raw_movies, measure_shuffle_rows

QUERIES = all_queries()


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    assert "skew=true" in final_plan(
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("tag_pair_lift", {"genres", "countries"}),
        ("lift_by_decade", {"genres", "countries"}),
        ("country_genre_independence", {"genres", "countries"}),
        ("director_signature_genres", {"genres", "directors"}),
        ("tag_leaderboard", {"genres", "rating_count"}),
        ("catalog_cube", {"genres", "countries", "rating_count"}),
        ("rating_prior", {"rating_count"}),
        ("cleaning_audit", {"genres"}),
    ],
)
def test_query_scans_source_once_with_column_pruning(spark, sample_dir, name, columns):
    plan = final_plan(QUERIES[name](spark, sample_dir))
    assert scanned_columns(plan) == [
        {"row_no", "movie_id", "year", "rating_score"} | columns
    ]


def test_signature_genres_reuse_shuffled_counts_without_broadcast(
    spark, configure, sample_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(QUERIES["director_signature_genres"](spark, sample_dir))
    assert (
        len(
            re.findall(
                r"keys=\[director#\d+, genre#\d+\], functions=\[count\(1\)\]", plan
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    ["missing_profile", "missing_patterns", "approx_quantiles", "rating_history"],
)
def test_query_uses_single_scan(spark, sample_dir, name):
    assert len(scanned_columns(final_plan(QUERIES[name](spark, sample_dir)))) == 1


@pytest.mark.parametrize(
    "name", ["clean_by_dropping", "top_items_per_tag", "catalog_changes"]
)
def test_window_group_limits_apply_before_shuffle(spark, sample_dir, name):
    plan = final_plan(QUERIES[name](spark, sample_dir))
    assert (
        len(re.findall("WindowGroupLimit .* Partial", plan))
        == plan.count("Window [row_number()")
        > 0
    )


@pytest.mark.parametrize(
    "name", ["top_rated", "weighted_rating_top", "tag_pair_lift_unrounded"]
)
def test_top_n_queries_avoid_global_sort_and_cross_join(spark, sample_dir, name):
    plan = final_plan(QUERIES[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("rangepartitioning|CartesianProduct|NestedLoopJoin", plan)


def test_filters_are_pushed_down_to_scan(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(data_request_points(read_table(spark, sample_dir, "visits")))
    assert re.search(r"PushedFilters: \[.*route,/api/data.*status_code,200", plan)


def test_sql_views_do_not_recompute_cleaning(spark, odd_dir):
    register_views(cleaned_movies(spark, odd_dir))
    assert not re.search(
        "row_no|WindowGroupLimit", final_plan(spark.sql(DIRECTORS_BY_GENRE_SQL))
    )


def test_rows_without_a_misspelling_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    standardized_df = standardize_tags(
        raw_movies(spark, *[{"genres": "Drama"}] * 500, *[{"genres": "drama"}] * 3)
    )
    assert max(plan_metric(standardized_df, "Exchange", "shuffleRecordsWritten")) == 3


def make_unrelated_movies(spark, num_rows, directors_expr):
    """Build synthetic movies whose titles share a first word but are not near-duplicates."""
    title_expr = F.concat(F.lit("The "), F.md5(F.col("id").cast("string")))
    columns = {
        "row_no": F.col("id"),
        "movie_id": F.col("id") + 1,
        "year": F.lit(2000.0),
        "title": title_expr,
    }
    return spark.range(num_rows, numPartitions=2).withColumns(
        {**columns, "directors": directors_expr.cast("string")}
    )


def test_small_blocks_are_shuffled_once_by_id_and_once_by_block(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    movies_df = make_unrelated_movies(spark, 3000, F.col("id") % 1000)
    assert (
        sum(
            measure_shuffle_rows(spark, lambda: relisted_movies(movies_df), monkeypatch)
        )
        == 2 * 3000
    )


def test_large_block_is_not_collected_and_unrelated_titles_skip_pattern_expansion(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    movies_df = make_unrelated_movies(spark, 3000, F.lit("Studio"))
    id_shuffle_rows, block_shuffle_rows, *downstream_shuffle_rows = (
        measure_shuffle_rows(spark, lambda: relisted_movies(movies_df), monkeypatch)
    )
    assert id_shuffle_rows == 3000 and block_shuffle_rows < 600
    # Each title is shuffled under four half-title keys and joined once. Wildcard patterns would take about 70 rows each.
    assert sum(downstream_shuffle_rows) <= 5 * 3000


def test_partner_counts_for_two_large_teams_avoid_exploding_pairs(spark):
    teams_df = create_local_df(
        spark, [(list(range(3000)),), (list(range(1, 3002)),)], "members array<int>"
    )
    influence_df = team_influence(teams_df, "members")
    assert dict(influence_df.groupBy("partner_count").count().collect()) == {
        2999: 1,
        3000: 2,
        3001: 2999,
    }
    assert max(plan_metric(influence_df, "Generate", "numOutputRows")) < 10


def test_tokens_are_encoded_once_for_fit_and_predict(spark, tmp_path, monkeypatch):
    calls, original_encode = [], TagRegression._encode
    monkeypatch.setattr(
        TagRegression,
        "_encode",
        lambda *args: calls.append(args) or original_encode(*args),
    )
    imputation.predict_missing_years(
        raw_movies(spark, {"summary": "sea"}, {"year": 2010.0}), tmp_path
    )
    assert len(calls) == 1


def test_small_table_is_numbered_in_one_partition_regardless_of_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "200"})
    numbered_df = number_rows(spark.range(1000, numPartitions=2), [F.desc("id")])
    assert set(
        numbered_df.select(
            F.col("id") + F.col("position"), F.spark_partition_id()
        ).collect()
    ) == {(1000, 0)}
