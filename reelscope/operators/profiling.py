"""Table profiling. Each profile takes one scan, regardless of the number of columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reelscope.functions.columns import ColumnOrName, as_column, join_matching_names
from reelscope.functions.exact import format_percent
from reelscope.functions.missing import is_missing, nan_to_null
from reelscope.functions.numbers import ratio
from reelscope.operators.distribution import approx_quantile
from reelscope.operators.joins import attach_global_stats
from reelscope.operators.ordering import top_k, top_n_per_group
from reelscope.storage.frames import create_local_df

STATISTICS = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's name, type and nullability."""
    rows = [
        (field.name, field.dataType.simpleString(), field.nullable)
        for field in df.schema
    ]
    return create_local_df(
        df.sparkSession, rows, "column_name string, data_type string, nullable boolean"
    )


def preview(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    n: int = 5,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the first `n` rows by `order_by`. If omitted, return any `n` rows and stop the scan early."""
    preview_df = top_k(df, order_by, n) if order_by else df.limit(n)
    return preview_df.select(*map(as_column, columns or df.columns))


def profile_columns(
    df: DataFrame,
    build_metrics: Callable[[StructField], dict[str, Column]],
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the aggregates defined by `build_metrics`, returning one row per column and `by` group."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[
                expr.alias(metric_name)
                for metric_name, expr in build_metrics(df.schema[name]).items()
            ],
        )
        for name in columns or df.columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*metric_structs).alias("_profile"))
        .select(*by, F.inline("_profile"))
    )


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the missing values in each column, out of `row_count` rows.

    `missing_count` includes strings containing only spaces; `strict_count` includes only nulls and empty strings.
    """

    def build_metrics(field: StructField) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "missing_count": F.count_if(is_missing(field)),
            "strict_count": F.count_if(is_missing(field, trim=False)),
        }

    return profile_columns(df, build_metrics, columns).select(
        "column_name",
        "row_count",
        "missing_count",
        ratio("missing_count", "row_count").alias("missing_ratio"),
        "strict_count",
        format_percent("strict_count", "row_count").alias("strict_percent"),
    )


def missing_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each observed combination of missing columns with its row count and share of all rows."""
    missing_flags = {
        name: is_missing(df.schema[name]) for name in columns or df.columns
    }
    column_count = sum(flag.cast("int") for flag in missing_flags.values())
    patterns = df.groupBy(
        join_matching_names(missing_flags).alias("pattern"),
        column_count.alias("column_count"),
    ).agg(F.count("*").alias("row_count"))
    total_df = patterns.agg(F.sum("row_count").alias("all_rows"))
    shares = attach_global_stats(patterns, total_df).withColumn(
        "share", ratio("row_count", "all_rows")
    )
    return shares.drop("all_rows")


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its mean, sample stddev, min and max, ignoring null and NaN."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        return {name: _statistic(name, field) for name in STATISTICS}

    return profile_columns(df, build_metrics, columns)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `column_statistics` metrics with one row per `statistic`."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("statistic"),
            *[_statistic(name, df.schema[c]).alias(c) for c in columns],
        )
        for name in STATISTICS
    ]
    return df.agg(F.array(*metric_structs).alias("_summary")).select(
        F.inline("_summary")
    )


def numeric_summary_wide(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `column_statistics` metrics in one row: every `<column>_mean`, then `_std`, `_min`, `_max`."""
    suffixes = {"mean": "mean", "stddev": "std", "min": "min", "max": "max"}
    return df.agg(
        *[
            _statistic(name, df.schema[column]).alias(f"{column}_{suffix}")
            for name, suffix in suffixes.items()
            for column in columns
        ]
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the `k` most frequent values per column, breaking ties by smaller value. Columns must share a type."""
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    top_counts = top_n_per_group(counts, ["column_name"], [F.desc("count"), "value"], k)
    return top_k(top_counts, ["column_name", "rank"], k * len(columns)).drop("rank")


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    relative_error: float = 0.002,
) -> DataFrame:
    """Estimate quantiles with a mergeable sketch, returning one row per column and percentile."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = nan_to_null(field).cast("double")
        quantiles = approx_quantile(
            value, [percentile / 100 for percentile in percentiles], relative_error
        )
        return {"value_count": F.count(value), "quantiles": quantiles}

    return (
        profile_columns(df, build_metrics, columns)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent"))
        .select(
            "column_name",
            "percent",
            "value_count",
            F.get("quantiles", "index").alias("quantile"),
        )
    )


def approx_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each column's value count and a HyperLogLog estimate of its distinct count."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = nan_to_null(field)
        # Hash values first because the sketch does not support doubles and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        estimate = F.least(F.hll_sketch_estimate(sketch), F.count(value))
        return {"value_count": F.count(value), "distinct_estimate": estimate}

    return profile_columns(df, build_metrics, columns)


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values whose relative frequency (`count` / `total`) is at least `min_support` (0.0002 or more).

    A fixed-size sketch finds candidates with no false negatives. A second scan counts them exactly and
    aggregates all other values into one group, so the long tail of rare values is never shuffled.
    """
    values = df.select(column).filter(F.col(column).isNotNull())
    sketch = values.freqItems([column], min_support / 2).first()[0]
    candidates = create_local_df(
        df.sparkSession, [(value,) for value in sketch], values.schema
    )
    # Safe to broadcast: the sketch holds at most 2 / min_support values.
    lookup = F.broadcast(candidates.withColumn("_candidate", F.col(column)))
    counts = (
        values.join(lookup, column, "left")
        .groupBy(F.col("_candidate").alias(column))
        .count()
    )
    with_total = attach_global_stats(counts, counts.agg(F.sum("count").alias("total")))
    support = F.when(F.col(column).isNotNull(), ratio("count", "total"))
    return with_total.filter(support >= min_support)


def _statistic(name: str, field: StructField) -> Column:
    return STATISTICS[name](nan_to_null(field).cast("double"))
