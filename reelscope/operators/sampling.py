"""Deterministic sampling and random point generation, based only on a seed and each row's key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.random import random_bits, random_uniform
from reelscope.operators.joins import join_lookup
from reelscope.storage.scratch import checkpoint, materialize_to_scratch

# Each stratum is split into 2^12 buckets by the leading bits of each row's random value.
SLICE_BITS = 12


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    key: str,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(size / downsample_factor) rows per stratum, adding its size as `<stratum_col>_size`.

    Selects the rows with the smallest random values. Per-bucket counts identify which buckets are needed,
    so only those rows are sorted, each bucket separately, regardless of stratum size.
    """
    size_col = f"{stratum_col}_size"
    random_value = random_bits(seed, key)
    bucketed = checkpoint(df).withColumn(
        "_slice", F.shiftright(random_value, 64 - SLICE_BITS)
    )
    stratum_window = Window.partitionBy(stratum_col)
    bucket_offsets = (
        bucketed.groupBy(stratum_col, "_slice")
        .count()
        .select(
            stratum_col,
            "_slice",
            F.sum("count").over(stratum_window).alias(size_col),
            (
                F.sum("count").over(stratum_window.orderBy("_slice")) - F.col("count")
            ).alias("_before"),
        )
    )
    selected_buckets = materialize_to_scratch(
        bucket_offsets.filter(F.col("_before") * downsample_factor < F.col(size_col))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(stratum_col, "_slice").orderBy(random_value, key)
    )
    return (
        join_lookup(bucketed, selected_buckets, [stratum_col, "_slice"], "inner")
        .withColumn("_before", F.col("_before") + rank_in_bucket - 1)
        .filter(F.col("_before") * downsample_factor < F.col(size_col))
        .select(*df.columns, size_col)
    )


def uniform_points(
    df: DataFrame,
    key: str,
    n: int = 5,
    columns: Sequence[str] = ("x", "y"),
    seed: int = 0,
) -> DataFrame:
    """Generate `n` points per row, numbered by `sample_no`, with independent uniform coordinates in [0, 1)."""
    samples = df.withColumn(
        "sample_no", F.explode(F.sequence(F.lit(1), F.lit(n), F.lit(1)))
    )
    return samples.withColumns(
        {name: random_uniform(seed, F.lit(name), key, "sample_no") for name in columns}
    )
