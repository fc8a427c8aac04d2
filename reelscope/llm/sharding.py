"""Split rows into contiguous, size-balanced shards using global prefix sums and only built-in Spark functions."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName, as_column
from reelscope.llm.rows import (
    range_partition_and_sort,
    text_or_empty,
    unwrap_row,
    with_row_id,
    wrap_row,
)
from reelscope.storage.frames import create_local_df
from reelscope.storage.versions import VersionedFolder


def line_size(text: ColumnOrName) -> Column:
    """Return the text's length in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return F.octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: ColumnOrName,
    order_by: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard) columns, both 0-based and assigned in `order_by` order.

    The cumulative size is split into equal ranges, and each row goes to the range containing its midpoint.
    Shard sizes therefore deviate from the mean by at most the size of the largest row, and a very large row
    can leave shards empty. Full rows are shuffled once, and only a few aggregates per partition and shard
    are collected to the driver.

    Null keys sort last, and a null or negative size counts as 0. Ties are broken by size; duplicate rows get
    separate slots and may span shards. Empty input produces empty output. All columns are preserved, except
    that an existing `shard` or `slot` is overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sort_keys = {f"key{i}": as_column(key) for i, key in enumerate(order_by)}
    wrapped = wrap_row(
        df, size=F.greatest(as_column(size).cast("long"), F.lit(0)), **sort_keys
    )
    ordered = range_partition_and_sort(
        wrapped, [F.asc_nulls_last(name) for name in [*sort_keys, "size"]]
    )
    indexed = with_row_id(
        ordered.select("row", "size", F.spark_partition_id().alias("part"))
    )

    in_range = F.col("serial").between(F.col("first"), F.col("last"))
    assigned = indexed.join(
        F.broadcast(_compute_shard_ranges(indexed, n_shards)), "part"
    ).filter(in_range)
    return unwrap_row(
        assigned,
        shard=F.col("shard"),
        slot=F.col("first_slot") + F.col("serial") - F.col("first"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> str:
    """Write documents as Parquet partitioned by shard to a new version under `path`, and return its path."""
    with VersionedFolder(docs.sparkSession, path).new_version() as folder:
        assigned = assign_shards(docs, n_shards, line_size(text_col), [id_col])
        assigned.sortWithinPartitions("shard", "slot").write.mode("append").parquet(
            folder, partitionBy="shard"
        )
    return folder


def _compute_shard_ranges(df: DataFrame, n_shards: int) -> DataFrame:
    """Return the row id range of each (partition, shard) pair. The result has fewer rows than partitions + shards."""
    spark = df.sparkSession
    partition_sizes = dict(sorted(df.groupBy("part").agg(F.sum("size")).collect()))
    *starts, total = accumulate(partition_sizes.values(), initial=0)
    offsets = create_local_df(
        spark, zip(partition_sizes, starts, strict=True), "part int, offset long"
    )

    window = (
        Window.partitionBy("part")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    twice_midpoint = (
        2 * (F.col("offset") + F.sum("size").over(window)) - F.col("size")
    ).cast("decimal(20, 0)")
    shard = F.least(
        F.call_function("div", twice_midpoint * n_shards, F.lit(max(2 * total, 1))),
        F.lit(n_shards - 1),
    )
    assigned = (
        df.select("part", "serial", "size")
        .join(F.broadcast(offsets), "part")
        .withColumn("shard", shard)
    )

    shard_ranges, rows_per_shard = [], Counter()
    id_bounds = (
        assigned.groupBy("part", "shard")
        .agg(F.min("serial"), F.max("serial"))
        .collect()
    )
    for partition_id, shard_id, first, last in sorted(id_bounds):
        shard_ranges.append(
            (partition_id, shard_id, first, last, rows_per_shard[shard_id])
        )
        rows_per_shard[shard_id] += last - first + 1
    return create_local_df(
        spark,
        shard_ranges,
        "part int, shard int, first long, last long, first_slot long",
    )
