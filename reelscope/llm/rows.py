"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName, as_column
from reelscope.storage.scratch import materialize_to_scratch

MAX_BROADCAST_ROWS = 2_000_000


def text_or_empty(column: ColumnOrName) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def wrap_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct so they cannot collide with the added `temp_cols`."""
    row = F.struct(*map(as_column, df.columns))
    return df.select(
        row.alias("row"), *[column.alias(name) for name, column in temp_cols.items()]
    )


def unwrap_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo `wrap_row` and add `result_cols`, replacing any existing columns with the same names."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {name: F.col("row")[name] for name in passthrough_cols} | result_cols
    return df.select(*[column.alias(name) for name, column in columns.items()])


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row id, `serial`, and materialize the result so the ids stay stable across retries."""
    return materialize_to_scratch(
        df.withColumn("serial", F.monotonically_increasing_id())
    )


def range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort by `order_by`, salting with the source partition id to spread skewed keys."""
    sort_keys = [*order_by, F.col("origin")]
    salted = df.withColumn("origin", F.spark_partition_id())
    return (
        salted.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small, materialized DataFrame of fixed-width rows; larger ones are left to shuffle."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys
