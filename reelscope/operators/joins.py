"""Helpers for joining detail rows to group-level or global aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per join key, using null-safe equality.

    There is no broadcast hint, since the lookup can grow with the data. Spark broadcasts it if it is
    below the session's broadcast threshold, and otherwise splits the skewed partitions of `df`. Skew join
    optimisation requires both sides to come directly from a shuffle. The null-safe comparison guarantees
    this because its join keys never match the existing partitioning of an aggregated lookup.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def attach_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row, as a scalar subquery rather than a join."""
    stats_subquery = stats.select(F.struct(*stats.columns)).scalar()
    return df.withColumn("_stats", stats_subquery).select(*df.columns, "_stats.*")
