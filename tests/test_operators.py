"""Test the generic operators against pure-Python reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reelscope.operators.cleaning import exclude_values, impute_median, truncated_median
from reelscope.operators.column_types import apply_schema
from reelscope.operators.correlation import correlations
from reelscope.operators.distribution import (
    exact_quantile,
    quantile_from_counts,
    value_counts,
    with_cumulative_counts,
)
from reelscope.operators.duplicates import dedup_by_key
from reelscope.operators.history import value_periods
from reelscope.operators.joins import join_lookup, attach_global_stats
from reelscope.operators.ordering import number_rows, rank_rows
from reelscope.operators.profiling import (
    describe_schema,
    frequent_values,
    missing_profile,
)
from reelscope.storage.frames import create_local_df
from tests.helpers import NAN, assert_same_rows, collect_tuples


def test_dedup_treats_null_keys_as_equal(spark):
    df = create_local_df(
        spark, [(None, 2), (None, 1), (7, 4), (7, 3), (8, 5)], "key int, n int"
    )
    assert_same_rows(
        collect_tuples(dedup_by_key(df, ["key"], ["n"])), [(None, 1), (7, 3), (8, 5)]
    )
    assert dedup_by_key(df, ["key"]).count() == 3


def test_join_lookup_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = create_local_df(spark, [(None,), ("",), ("b",)], "key string")
    lookup_df = create_local_df(spark, [(None, 1), ("", 2)], "key string, n int")
    assert_same_rows(
        collect_tuples(join_lookup(df, lookup_df, ["key"])),
        [(None, 1), ("", 2), ("b", None)],
    )


def test_empty_global_stats_are_attached_as_null(spark):
    assert collect_tuples(
        attach_global_stats(spark.range(1), create_local_df(spark, [], "m int"))
    ) == [(0, None)]


def test_exclude_values_also_drops_nulls(spark):
    df = create_local_df(spark, [("a",), ("junk",), (None,)], "tag string")
    assert collect_tuples(exclude_values(df, "tag", ["junk"])) == [("a",)]


@pytest.mark.parametrize(
    "values",
    [
        [random.Random(i).uniform(2000, 2000.001) for i in range(500)],
        [2**62 + i * i % 97 for i in range(200)],
        [-math.inf, -1e300, -5e-324, 0.0, 5e-324, 3.0, 3.0, math.inf],
    ],
    ids=["dense", "beyond double precision", "extreme"],
)
def test_exact_quantile_uses_nearest_rank(spark, values):
    data_type = "double" if isinstance(values[0], float) else "bigint"
    df = create_local_df(
        spark, [(value,) for value in [*values, None]], f"x {data_type}"
    )
    for p in (0, 0.5, 0.75, 1):
        assert (
            exact_quantile(df, "x", p)
            == sorted(values)[max(math.ceil(p * len(values)), 1) - 1]
        )


def test_cumulative_counts_and_quartiles_by_group(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["a", "a", None]),
            rng.choice([1, -1]) * rng.randint(10**6, 10**6 + 600),
        )
        for _ in range(900)
    ]
    groups = {key: sorted(x for k, x in rows if k == key) for key in ("a", None)}
    counts_df = with_cumulative_counts(
        value_counts(create_local_df(spark, rows, "k string, x int"), ["k"], "x"),
        ["k"],
        "x",
    )

    expected = [
        (k, x, n, groups[k].index(x), len(groups[k]))
        for (k, x), n in Counter(rows).items()
    ]
    assert_same_rows(collect_tuples(counts_df), expected)
    quartiles = dict(
        counts_df.groupBy("k").agg(quantile_from_counts("x", 0.25)).collect()
    )
    assert quartiles == {
        key: values[math.ceil(len(values) / 4) - 1] for key, values in groups.items()
    }


@pytest.mark.parametrize("relative_error", [0, 0.01])
def test_impute_median_fills_null_and_nan(spark, relative_error):
    years_df = create_local_df(
        spark,
        [(1990.0,), (1994.75,), (2000.0,), (2001.0,), (None,), (NAN,)],
        "year double",
    )
    assert collect_tuples(impute_median(years_df, "year", relative_error))[-3:] == [
        (2001, False),
        (1994, True),
        (1994, True),
    ]
    assert (
        truncated_median(years_df.filter("isnan(year)"), "year", relative_error) is None
    )


def test_number_rows_distributes_ties_across_partitions(spark, configure):
    # The number of range partitions depends on data size, so lower the target size to force several.
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    df = spark.range(3000).withColumn(
        "score", F.when(F.col("id") % 10 > 0, 5).otherwise(F.col("id"))
    )
    numbered_df = number_rows(df, [F.desc("score"), "id"])
    expected = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    assert collect_tuples(numbered_df) == [
        (*row, position) for position, row in enumerate(expected, 1)
    ]
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_ties_share_a_rank_and_leave_a_gap(spark):
    df = create_local_df(
        spark,
        [("a", 1.0), ("b", 9.0), ("c", 9.0), ("d", 5.0)],
        "name string, score double",
    )
    assert dict(rank_rows(df, "score", "name").drop("score").collect()) == {
        "b": 1,
        "c": 1,
        "d": 3,
        "a": 4,
    }


def test_value_periods_span_day_boundaries(spark):
    rng = random.Random(2)
    timestamps = sorted(
        datetime(2025, 1, 1) + timedelta(hours=h) for h in rng.sample(range(2000), 300)
    )
    values = rng.choices([1, 2], weights=[9, 1], k=len(timestamps))
    runs = [
        (value, [ts for ts, _ in run])
        for value, run in groupby(zip(timestamps, values), lambda row: row[1])
    ]
    end_times = [run[0] for _, run in runs[1:]] + [None]
    expected = [
        (1, i + 1, value, run[0], end_times[i], len(run))
        for i, (value, run) in enumerate(runs)
    ]

    df = create_local_df(
        spark,
        [(1, *row) for row in zip(timestamps, values)],
        "k int, at timestamp_ntz, v int",
    )
    assert_same_rows(collect_tuples(value_periods(df, "k", "at", "v")), expected)


def test_correlation_requires_two_distinct_values_per_column(spark):
    rows = [(1.0, 1.0, 0.1, None), (2.0, 8.0, 0.1, None), (3.0, 27.0, 0.1, 5.0)]
    df = create_local_df(spark, rows, "x double, cube double, flat double, rare double")
    result = {
        row.column_b: row
        for row in correlations(df, df.columns).filter("column_a = 'x'").collect()
    }
    assert result["cube"].pearson < result["cube"].spearman == pytest.approx(1)
    assert result["flat"][2:] == (3, None, None)
    assert result["rare"][2:] == (1, None, None)


def test_frequent_values_handles_long_tail_distribution(spark):
    value_expr = (
        F.when(F.col("id") % 100 == 99, -1)
        .when(F.col("id") < 199, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(20_000, numPartitions=7).select(value_expr.alias("v"))
    assert collect_tuples(frequent_values(df, "v", 0.01)) == [(-1, 200, 20_000)]


def test_types_are_inferred_from_all_values(spark):
    rows = [
        ("1", "1", "1", "1", "1", None),
        (" -7 ", str(2**31), str(2**63), "2.5", "N/A", None),
    ]
    df = create_local_df(
        spark, rows, "a string, b string, c string, d string, e string, f string"
    )
    inferred_types = [
        row.data_type for row in describe_schema(apply_schema(df)).collect()
    ]
    assert inferred_types == ["int", "bigint", "double", "double", "string", "string"]


def test_missing_profile_handles_special_characters_in_column_names(spark):
    df = create_local_df(
        spark, [(" ", NAN), ("\t", None)], "`a.b` string, `c d` double"
    )
    assert collect_tuples(missing_profile(df)) == [
        ("a.b", 2, 1, 0.5, 0, "0.00%"),
        ("c d", 2, 1, 0.5, 1, "50.00%"),
    ]
