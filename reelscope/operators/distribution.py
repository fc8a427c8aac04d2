"""Exact quantiles and cumulative counts, computed from value frequencies.

Aggregating by value first collapses ties, which would skew a sort. The distinct values are then
split into narrow, ordered buckets, so that even a high-cardinality group is spread across many tasks.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName
from reelscope.functions.missing import nan_to_null
from reelscope.operators.joins import join_lookup

# Log-scale buckets per factor of e. Integers below this value get their own bucket, and the full range
# of 64-bit counts needs fewer than 180,000 buckets.
BAND_RESOLUTION = 4096


def approx_quantile(
    value: ColumnOrName, p: float | list[float], relative_error: float
) -> Column:
    """Build an aggregate for the approximate quantile: an observed value within `relative_error` of the target rank."""
    # Merging sketches from many tasks can exhaust the error budget, so reserve half of it.
    return F.percentile_approx(value, p, math.ceil(2 / relative_error))


def exact_quantile(df: DataFrame, column: str, p: float) -> float | None:
    """Return the value at ascending rank ceil(p × n), ignoring null and NaN, or None if there are no values.

    Each pass collects per-bucket counts and narrows the search to the bucket containing the target rank.
    Years and most vote counts take one pass, and input rows are never sorted or shuffled.
    """
    value = F.col("value")
    values = df.select(nan_to_null(df.schema[column]).alias("value")).filter(
        value.isNotNull()
    )
    buckets = _collect_bands(values, _band(value))
    if not buckets:
        return None
    target_rank = max(1, math.ceil(_fraction(p) * sum(size for _, _, size in buckets)))
    while True:
        for low, high, size in buckets:
            if target_rank <= size:
                break
            target_rank -= size
        if low == high:
            return low
        sub_bucket = F.floor((value - low) / (high - low) * BAND_RESOLUTION)
        buckets = _collect_bands(values.filter(value.between(low, high)), sub_bucket)


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences (`n`) of each value of `column` per group."""
    return df.groupBy(*keys, column).agg(F.count("*").alias("n"))


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add per-group counts of rows with a smaller value (`below`) and of all rows (`total`) to `value_counts` output."""
    bucketed = counts.withColumn("_band", _band(F.col(column)))
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("n").alias("n"))
        .select(
            *keys,
            "_band",
            _sum_before(group_window.orderBy("_band")).alias("_below_band"),
            F.sum("n").over(group_window).alias("total"),
        )
    )
    running_counts = bucketed.withColumn(
        "below", _sum_before(Window.partitionBy(*keys, "_band").orderBy(column))
    )
    return (
        join_lookup(running_counts, bucket_offsets, [*keys, "_band"])
        .withColumn("below", F.col("below") + F.col("_below_band"))
        .drop("_band", "_below_band")
    )


def quantile_from_counts(column: str, p: float) -> Column:
    """Build an aggregate over cumulative counts for the group's value at ascending rank ceil(p × total)."""
    fraction = _fraction(p)
    reaches_quantile = (F.col("below") + F.col("n")) * fraction.denominator >= F.col(
        "total"
    ) * fraction.numerator
    return F.min(F.when(reaches_quantile, F.col(column)))


def _band(value: Column) -> Column:
    value = value.cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BAND_RESOLUTION)


def _collect_bands(values: DataFrame, bucket: Column) -> list[tuple]:
    bucket_stats = values.groupBy(bucket.alias("band")).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    return sorted(bucket_stats.drop("band").collect())


def _sum_before(window: WindowSpec) -> Column:
    return F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("n")


def _fraction(p: float) -> Fraction:
    if not 0 <= p <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not {p}")
    return Fraction(p).limit_denominator(100_000)
