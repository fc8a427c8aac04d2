"""Score distributions by decade and genre, and correlations between the numeric columns."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.exact import as_decimal
from reelscope.functions.numbers import bucket, ratio
from reelscope.operators.correlation import correlations
from reelscope.operators.distribution import (
    quantile_from_counts,
    value_counts,
    with_cumulative_counts,
)
from reelscope.operators.joins import join_lookup
from reelscope.operators.sampling import stratified_sample
from reelscope.operators.tags import explode_distinct_tags
from reelscope.plans.recipes import filter_valid_years
from reelscope.plans.vocabulary import GENRES, NUMERIC_COLUMNS, movie_count
from reelscope.storage.scratch import checkpoint, materialize_to_scratch

# Tukey's rule: an outlier lies more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = Decimal("1.5")


def score_histogram(movies: DataFrame, width: float = 0.5) -> DataFrame:
    """Count movies by decade and score bucket, with each bucket's share and cumulative share of its decade."""
    buckets = filter_valid_years(movies).groupBy(
        "decade", bucket("rating_score", width).alias("score_bucket")
    )
    window = Window.partitionBy("decade")
    total = F.sum("movie_count").over(window)
    running_total = F.sum("movie_count").over(window.orderBy("score_bucket"))
    return buckets.agg(movie_count()).withColumns(
        {
            "share": ratio("movie_count", total),
            "cumulative_share": ratio(running_total, total),
        }
    )


def score_percentile_in_genre(movies: DataFrame) -> DataFrame:
    """Return every movie's rank in each of its genres, and the share of that genre with a lower score.

    Ranks are computed per distinct score and joined back, which avoids sorting each genre's movies.
    """
    movie_genres = explode_distinct_tags(
        checkpoint(movies.select("movie_id", "genres", "rating_score")), GENRES
    )
    counts = value_counts(movie_genres, ["genre"], "rating_score")
    score_ranks = with_cumulative_counts(counts, ["genre"], "rating_score").select(
        "genre",
        "rating_score",
        F.col("total").alias("genre_size"),
        (F.col("total") - F.col("below") - F.col("n") + 1).alias("rank"),
        ratio("below", "total").alias("better_than"),
    )
    # Materialize the ranks so their size is known before the join, which avoids shuffling `movie_genres`.
    join_keys = ["genre", "rating_score"]
    return join_lookup(
        movie_genres.select("movie_id", *join_keys),
        materialize_to_scratch(score_ranks),
        join_keys,
    )


def genre_score_boxplots(movies: DataFrame) -> DataFrame:
    """Compute each genre's minimum and maximum score, quartiles and outlier count.

    Scores have low cardinality, so value counts are exact, cheaper than a sketch, and avoid a
    second pass over the movies to count outliers.
    """
    counts = checkpoint(
        value_counts(explode_distinct_tags(movies, GENRES), ["genre"], "rating_score")
    )
    genre_stats = (
        with_cumulative_counts(counts, ["genre"], "rating_score")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("movie_count"),
            F.min("rating_score").alias("min_score"),
            quantile_from_counts("rating_score", 0.25).alias("q1"),
            quantile_from_counts("rating_score", 0.5).alias("median"),
            quantile_from_counts("rating_score", 0.75).alias("q3"),
            F.max("rating_score").alias("max_score"),
        )
    )
    # Fall back to doubles only when a score overflows the decimal type.
    in_bounds = F.coalesce(
        *[
            _is_within_iqr_bounds(*map(to_col, ("rating_score", "q1", "q3")))
            for to_col in (as_decimal, F.col)
        ]
    )
    outlier_count = F.sum(F.when(in_bounds, 0).otherwise(F.col("n"))).alias(
        "outlier_count"
    )
    return (
        join_lookup(counts, genre_stats, ["genre"])
        .groupBy(*genre_stats.columns)
        .agg(outlier_count)
    )


def _is_within_iqr_bounds(score: Column, q1: Column, q3: Column) -> Column:
    return score.between(
        q1 - (q3 - q1) * IQR_MULTIPLIER, q3 + (q3 - q1) * IQR_MULTIPLIER
    )


def numeric_correlations(movies: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between year, score, vote count and collection count."""
    return correlations(filter_valid_years(movies), NUMERIC_COLUMNS).withColumnRenamed(
        "row_count", "movie_count"
    )


def sample_by_decade(movies: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Draw a reproducible 1-in-`one_in` sample stratified by decade, rounding up so every decade is included."""
    population = filter_valid_years(movies).select(
        "movie_id", "title", "year", "rating_score", "decade"
    )
    return stratified_sample(population, "decade", "movie_id", one_in, seed)
