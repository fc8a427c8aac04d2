"""Deduplication, merging and conflict detection for rows with duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName, join_matching_names
from reelscope.functions.missing import is_missing, nan_to_null
from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import top_n_per_group


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep the first row per key by `order_by`, or an arbitrary row if omitted. Null keys compare equal.

    Duplicates are dropped map-side, so a hot key shuffles only one row per task. Columns that are
    unused downstream are neither read nor shuffled.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    return top_n_per_group(df, keys, order_by, 1, "_copy").drop("_copy")


def merge_copies(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Merge duplicates into one row per key, taking each column's first value that is not null, NaN or blank."""

    def get_first_valid_value(name: str) -> Column:
        field = df.schema[name]
        is_valid = ~is_missing(field) & nan_to_null(field).isNotNull()
        return F.min_by(name, F.when(is_valid, F.col(order_col))).alias(name)

    return df.groupBy(key).agg(
        *map(get_first_valid_value, columns), F.count("*").alias("row_count")
    )


def distinct_versions(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct versions of each duplicate key, with their row count (`copies`) and minimum `order_col`.

    Duplicate keys are found using only the key column, so the wide aggregation processes only their rows.
    """
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    return (
        join_lookup(df, duplicate_keys, [key], "left_semi")
        .groupBy(key, *columns)
        .agg(F.count("*").alias("copies"), F.min(order_col).alias(order_col))
    )


def conflicting_columns(columns: Sequence[str]) -> Column:
    """Build an aggregate listing the columns with more than one distinct value. Null counts as a value."""

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    return join_matching_names({name: has_conflict(name) for name in columns})
