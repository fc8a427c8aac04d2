"""Empirical Bayes estimation of how far to shrink scores with few votes toward the catalog mean.

A score with v votes is modelled as normally distributed with mean c and variance q × (1 + m / v), where
q is the variance of true quality and q × m / v is sampling noise. The posterior mean of a movie's quality
is then exactly its weighted score with this c and m.

For a fixed m the optimal c and q have a closed form, so only m needs to be searched. Movies with the same
vote count have the same variance, so the search runs on one aggregated row per distinct vote count.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelscope.functions.numbers import number_array
from reelscope.plans.recipes import filter_has_votes
from reelscope.storage.frames import create_local_df
from reelscope.storage.scratch import checkpoint

RESULT_SCHEMA = "movie_count bigint, c double, m double, quality_variance double"
CANDIDATES_PER_PASS = 96
REFINEMENTS = 2
# m is effectively 0 at this factor below the minimum vote count, and infinite at this factor above the maximum.
SEARCH_MARGIN = 1e5


def fit_rating_prior(movies: DataFrame) -> DataFrame:
    """Return one row with the maximum-likelihood estimates of `c`, `m` and `quality_variance`.

    The estimates are null if there is no unique maximum: when all scores or all vote counts are equal, or
    when the likelihood keeps increasing with m, meaning the scores are pure noise.
    """
    score_stats = checkpoint(
        filter_has_votes(movies)
        .groupBy(F.col("rating_count").cast("double").alias("votes"))
        .agg(
            F.count("*").alias("n"),
            F.avg("rating_score").alias("mean"),
            F.var_pop("rating_score").alias("variance"),
            F.min("rating_score").alias("low"),
            F.max("rating_score").alias("high"),
        )
    )
    movie_count, scores_vary, min_votes, max_votes = score_stats.agg(
        F.sum("n"), F.min("low") < F.max("high"), F.min("votes"), F.max("votes")
    ).first()
    best_fit = (
        _grid_search(score_stats, min_votes, max_votes)
        if scores_vary and min_votes < max_votes
        else None
    )
    estimates = (
        (best_fit.c, best_fit.m, best_fit.quality_variance)
        if best_fit
        else (None, None, None)
    )
    return create_local_df(
        movies.sparkSession, [(movie_count or 0, *estimates)], RESULT_SCHEMA
    )


def _grid_search(
    score_stats: DataFrame, min_votes: float, max_votes: float
) -> Row | None:
    """Search for m on a log-spaced grid, then refine on linear grids between the best candidate's neighbours."""
    candidates = [
        0,
        *np.geomspace(
            min_votes / SEARCH_MARGIN, max_votes * SEARCH_MARGIN, CANDIDATES_PER_PASS
        ),
    ]
    for iteration in range(1 + REFINEMENTS):
        fits = _profile_likelihood(score_stats, candidates)
        best_index = max(range(len(fits)), key=lambda i: fits[i].log_likelihood)
        if iteration == 0 and best_index == len(fits) - 1:
            return None
        if fits[best_index].m == 0:
            break
        neighbours = fits[max(best_index - 1, 0) : best_index + 2]
        candidates = np.linspace(neighbours[0].m, neighbours[-1].m, CANDIDATES_PER_PASS)
    return fits[best_index]


def _profile_likelihood(
    score_stats: DataFrame, candidates: Sequence[float]
) -> list[Row]:
    """Return the optimal c and variance and their per-movie log-likelihood for each candidate m, sorted by m."""
    weight = F.col("votes") / (F.col("votes") + F.col("m"))
    group_weight = F.col("n") * weight
    movie_count = F.sum("n")
    c = F.sum(group_weight * F.col("mean")) / F.sum(group_weight)
    sum_of_squares = F.sum(group_weight * (F.col("variance") + F.col("mean") ** 2))
    variance = (sum_of_squares - F.sum(group_weight) * c**2) / movie_count
    log_likelihood = (
        F.sum(F.col("n") * F.log(weight)) / movie_count - F.log(variance)
    ) / 2
    fits = (
        score_stats.withColumn("m", F.explode(number_array(candidates, "double")))
        .groupBy("m")
        .agg(
            c.alias("c"),
            variance.alias("quality_variance"),
            F.coalesce(log_likelihood, F.lit(-np.inf)).alias("log_likelihood"),
        )
    )
    return sorted(fits.collect())
