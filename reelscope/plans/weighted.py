"""Bayesian average rankings, which shrink scores based on small samples toward the mean.

In this module, `c` is the mean score of movies with votes and `m` is a quantile of their vote counts. A
movie with `m` votes gets a weighted score halfway between its own score and `c`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.exact import (
    add_sums,
    as_decimal,
    exact_product,
    round_estimate,
    round_ratio,
    divide_sum,
    sum_as_decimal,
)
from reelscope.functions.scores import bayesian_average
from reelscope.operators.distribution import (
    approx_quantile,
    exact_quantile,
    quantile_from_counts,
    with_cumulative_counts,
)
from reelscope.operators.joins import join_lookup, attach_global_stats
from reelscope.operators.ordering import rank_rows, top_k, top_n_per_group
from reelscope.operators.tags import explode_distinct_tags
from reelscope.plans.recipes import filter_valid_years, filter_has_votes
from reelscope.plans.vocabulary import (
    DIRECTORS,
    GENRES,
    any_column_names,
    movie_count,
    score_sum,
)
from reelscope.storage.scratch import checkpoint, materialize_to_scratch

VOTE_QUANTILE = 0.75


def rating_prior(movies: DataFrame, p: float = VOTE_QUANTILE) -> DataFrame:
    """Return one row with `c` and the exact `m`. Scans `movies` more than once, so pass a materialized table."""
    m = exact_quantile(filter_has_votes(movies), "rating_count", p)
    return filter_has_votes(movies).agg(
        F.avg("rating_score").alias("c"), F.lit(m).cast("bigint").alias("m")
    )


def rating_prior_by_decade(
    movies: DataFrame, p: float = VOTE_QUANTILE, relative_error: float = 0.0001
) -> DataFrame:
    """Return `c` and the approximate `m` per decade, plus an overall row with a null decade."""
    rated_movies = filter_has_votes(filter_valid_years(movies))
    aggs = [
        movie_count(),
        F.avg("rating_score").alias("c"),
        approx_quantile("rating_count", p, relative_error).alias("m"),
    ]
    return (
        rated_movies.groupBy("decade")
        .agg(*aggs)
        .unionByName(rated_movies.agg(*aggs), allowMissingColumns=True)
    )


@any_column_names
def weighted_rating_top(
    movies: DataFrame, p: float = VOTE_QUANTILE, k: int | None = 15
) -> DataFrame:
    """The `k` best movies by weighted score, with the `c` and `m` that were used."""
    candidates = checkpoint(
        filter_has_votes(movies).select(
            "movie_id", "title", "year", "rating_score", "rating_count"
        )
    )
    weighted_score = F.round(
        bayesian_average("rating_score", "rating_count", "m", "c"), 3
    )
    scored = attach_global_stats(candidates, rating_prior(candidates, p)).select(
        *candidates.columns, weighted_score.alias("weighted_score"), "c", "m"
    )
    return top_k(scored, [F.desc("weighted_score"), "movie_id"], k)


def weighted_top_per_genre(
    movies: DataFrame, p: float = VOTE_QUANTILE, min_count: int = 100, n: int = 15
) -> DataFrame:
    """The `n` best movies of each genre with `min_count` of them, by that genre's own exact `c` and `m`."""
    columns = ["movie_id", "title", "rating_score", "rating_count"]
    exploded = explode_distinct_tags(
        checkpoint(filter_has_votes(movies).select(*columns, "genres")), GENRES
    )
    vote_histogram = checkpoint(
        exploded.groupBy("genre", "rating_count").agg(
            F.count("*").alias("n"), score_sum()
        )
    )
    priors = (
        with_cumulative_counts(vote_histogram, ["genre"], "rating_count")
        .filter(F.col("total") >= min_count)
        .groupBy("genre", "total")
        .agg(
            quantile_from_counts("rating_count", p).alias("m"),
            add_sums("score_sum").alias("scores"),
        )
        .withColumns(
            {"total": F.col("scores.n"), "score_sum": sum_as_decimal("scores")}
        )
        .withColumn("c", divide_sum("scores", "total"))
    )
    # Since c = score_sum / total, multiplying through by total leaves a single exact division.
    movie_weight = exact_product("rating_count", "total")
    exact_score = round_ratio(
        movie_weight * as_decimal("rating_score") + F.col("m") * F.col("score_sum"),
        movie_weight + exact_product("m", "total"),
        3,
    )
    weighted_score = round_estimate(
        bayesian_average("rating_score", "rating_count", "m", "c"), exact_score, 3
    )
    scored = join_lookup(
        exploded, materialize_to_scratch(priors), ["genre"], "inner"
    ).withColumn("weighted_score", weighted_score)
    top_movies = top_n_per_group(
        scored, ["genre"], [F.desc("weighted_score"), "movie_id"], n
    )
    return top_movies.select("genre", "rank", *columns, "weighted_score")


def weighted_director_ranking(movies: DataFrame, prior_movies: int = 5) -> DataFrame:
    """Rank all directors by mean score, smoothed with `prior_movies` average-rated movies. Ties share a rank."""
    movie_scores = checkpoint(movies.select("rating_score", "directors"))
    catalog_stats = movie_scores.agg(score_sum()).select(
        F.col("score_sum.n").alias("catalog_count"),
        sum_as_decimal("score_sum").alias("catalog_sum"),
        divide_sum("score_sum", F.col("score_sum.n")).alias("c"),
    )
    by_director = explode_distinct_tags(movie_scores, DIRECTORS).groupBy("director")
    # Checkpoint because ranking scans its input twice: to sample range partition bounds and to sort.
    director_stats = checkpoint(by_director.agg(movie_count(), score_sum()))
    total_weight = F.col("score_sum.n") + prior_movies
    exact_score = round_ratio(
        sum_as_decimal("score_sum") * F.col("catalog_count")
        + F.col("catalog_sum") * prior_movies,
        exact_product(total_weight, "catalog_count"),
        3,
    )
    approx_score = (
        divide_sum("score_sum", total_weight)
        + F.try_divide("c", total_weight) * prior_movies
    )
    weighted_score = F.coalesce(exact_score, F.round(approx_score, 3))
    scored = attach_global_stats(director_stats, catalog_stats).select(
        "director", "movie_count", weighted_score.alias("weighted_score")
    )
    return rank_rows(scored, "weighted_score", "director")
