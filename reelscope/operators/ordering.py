"""Top-k selection, row numbering and ranking without moving a table or large group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName
from reelscope.functions.numbers import number_array
from reelscope.operators.joins import join_lookup
from reelscope.storage.scratch import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_BITS = 33
# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_RANGES = 100_000


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int | None) -> DataFrame:
    """Return the first `k` rows in order using a per-task heap, or all rows sorted if `k` is None."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if k is None else sorted_df.limit(k)


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int = 3,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle (a partial WindowGroupLimit, for `n` up to 1,000),
    so each task shuffles at most `n` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Sort the table and assign consecutive row numbers from 1. Partitions remain in sort order.

    Range partitions are sorted in parallel, and each row number is the position within the partition plus
    the sizes of all preceding partitions. Range bounds are sampled, so a checkpoint keeps them stable between
    counting and numbering. `order_by` should end in a unique key, which also lets ties span several partitions.
    """
    # Without an explicit partition count, AQE coalesces the partitions of a small table.
    exceeds_limit = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_RANGES
    )
    partitioned_df = (
        df.repartitionByRange(MAX_RANGES, *order_by)
        if exceeds_limit
        else df.repartitionByRange(*order_by)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", ROW_BITS).cast("int")

    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    )
    offset = F.get(number_array(offsets, "bigint"), partition_id)
    return indexed_df.withColumn(
        output_col, offset + F.col("_place").bitwiseAND(2**ROW_BITS - 1)
    ).drop("_place")


def rank_rows(
    df: DataFrame, score_col: str, key: str, rank_col: str = "rank"
) -> DataFrame:
    """Rank rows by descending score, leaving gaps after ties as SQL RANK does. `key` must be unique."""
    numbered_df = number_rows(df, [F.desc(score_col), key], rank_col)
    ranks_by_score = numbered_df.groupBy(score_col).agg(F.min(rank_col).alias(rank_col))
    return join_lookup(numbered_df.drop(rank_col), ranks_by_score, [score_col])
