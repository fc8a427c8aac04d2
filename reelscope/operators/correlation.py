"""Pearson and Spearman correlation between numeric columns with missing values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.missing import nan_to_null
from reelscope.functions.numbers import ratio
from reelscope.operators.distribution import with_cumulative_counts
from reelscope.operators.joins import join_lookup
from reelscope.storage.frames import create_local_df
from reelscope.storage.scratch import checkpoint, materialize_to_scratch


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman coefficients for each pair of columns.

    Each pair uses the `row_count` rows where neither value is null or NaN. A coefficient is null if either
    column is constant in those rows. Ranks are derived from value counts and joined back to avoid sorting rows.
    """
    numeric_df = checkpoint(
        df.select(
            *[
                nan_to_null(df.schema[name]).cast("double").alias(name)
                for name in columns
            ]
        )
    )
    ranks = materialize_to_scratch(_average_ranks(numeric_df))
    for name in columns:
        rank_cols = [
            F.col(other).alias(_rank_name(name, other))
            for other in columns
            if other != name
        ]
        lookup = ranks.filter(F.col("_column") == name).select(
            F.col("_value").alias(name), *rank_cols
        )
        numeric_df = join_lookup(numeric_df, lookup, [name])

    pairs = [(pair_id, a, b) for pair_id, (a, b) in enumerate(combinations(columns, 2))]
    pair_structs = [
        F.struct(
            F.lit(pair_id).alias("pair"),
            F.col(a).alias("x"),
            F.col(b).alias("y"),
            F.col(_rank_name(a, b)).alias("x_rank"),
            F.col(_rank_name(b, a)).alias("y_rank"),
        )
        for pair_id, a, b in pairs
    ]
    # Floating-point error can give a constant column a tiny variance, so compare min and max instead.
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pair_stats = (
        numeric_df.select(F.inline(F.array(*pair_structs)))
        .dropna(subset=["x", "y"])
        .groupBy("pair")
        .agg(
            F.count("*").alias("row_count"),
            F.when(has_variance, _pearson("x", "y")).alias("pearson"),
            F.when(has_variance, _pearson("x_rank", "y_rank")).alias("spearman"),
        )
    )
    pairs_df = create_local_df(
        df.sparkSession, pairs, "pair int, column_a string, column_b string"
    )
    return (
        pairs_df.join(pair_stats, "pair", "left").drop("pair").fillna({"row_count": 0})
    )


def _average_ranks(df: DataFrame) -> DataFrame:
    """Compute the average rank of each (`_column`, `_value`) over the rows where each other column is non-null."""
    columns = df.columns
    not_null_flags = {f"_has_{name}": F.col(name).isNotNull() for name in columns}
    unpivoted = df.withColumns(not_null_flags).unpivot(
        list(not_null_flags), columns, "_column", "_value"
    )
    not_null_counts = F.map_from_arrays(
        F.lit(columns), F.array(*map(F.count_if, not_null_flags))
    )
    counts_by_value = (
        unpivoted.dropna(subset="_value")
        .groupBy("_column", "_value")
        .agg(not_null_counts.alias("counts"))
    )
    counts = (
        checkpoint(counts_by_value)
        .select("_column", "_value", F.explode("counts").alias("_partner", "n"))
        .filter(F.col("_partner") != F.col("_column"))
    )
    cumulative = with_cumulative_counts(counts, ["_column", "_partner"], "_value")
    rank = F.col("below") + (F.col("n") + 1) / 2
    return cumulative.groupBy("_column", "_value").agg(
        *[
            F.max(F.when(F.col("_partner") == name, rank)).alias(name)
            for name in columns
        ]
    )


def _pearson(x: str, y: str) -> Column:
    # In ANSI mode `corr` fails on a constant column, even when guarded by a condition.
    return ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def _rank_name(column: str, other_column: str) -> str:
    return f"_rank_of_{column}_beside_{other_column}"
