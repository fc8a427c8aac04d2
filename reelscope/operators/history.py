"""Validity periods (SCD Type 2 history) derived from repeated observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.joins import join_lookup


def value_periods(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive equal values per key into one row with `version`, `valid_from`, `valid_to` and `count`.

    The input must have no nulls and be unique by key and time. Each period ends when the next one starts,
    and the last is open-ended.

    Keys can be heavily skewed, so a key's rows are never sorted in a single window partition. Changes are
    counted within each day, then combined across days by a second window over the daily aggregates.
    """
    day_window = Window.partitionBy(key, "_day").orderBy(time_col)
    with_changes = (
        observations.select(
            key, time_col, value_col, F.col(time_col).cast("date").alias("_day")
        )
        .withColumns(
            {
                "_previous": F.lag(value_col).over(day_window),
                "_next_at": F.lead(time_col).over(day_window),
            }
        )
        .withColumn(
            "_changes",
            F.count_if(F.col("_previous") != F.col(value_col)).over(day_window),
        )
    )

    key_window = Window.partitionBy(key).orderBy("_day")
    is_new_period = ~F.col("opening").eqNullSafe(F.lag("closing").over(key_window))
    daily_versions = (
        with_changes.groupBy(key, "_day")
        .agg(
            F.min(time_col).alias("first_at"),
            F.min_by(value_col, time_col).alias("opening"),
            F.max_by(value_col, time_col).alias("closing"),
            F.max("_changes").alias("changes"),
        )
        .withColumn("new_periods", is_new_period.cast("int") + F.col("changes"))
        .select(
            key,
            "_day",
            (F.sum("new_periods").over(key_window) - F.col("changes")).alias(
                "_opening_version"
            ),
            F.lead("first_at").over(key_window).alias("_next_day_at"),
        )
    )

    version = (F.col("_opening_version") + F.col("_changes")).cast("int")
    return (
        join_lookup(with_changes, daily_versions, [key, "_day"])
        .groupBy(key, version.alias("version"), value_col)
        .agg(
            F.min(time_col).alias("valid_from"),
            F.max_by(F.coalesce("_next_at", "_next_day_at"), time_col).alias(
                "valid_to"
            ),
            F.count("*").alias("count"),
        )
    )
