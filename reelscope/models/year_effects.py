"""Estimate director effects on scores, controlling for release year.

The model is score = mean + director effect + year effect, fitted by ridge regression. Given the year
effects, each director's effect is a shrunken mean of their movies' residuals. Substituting it leaves a linear
system with one unknown per year, which the conjugate gradient method solves in a few passes over the
directors. Vectors are stored as columns of a per-year DataFrame, so only scalars are collected to the driver.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.numbers import ratio
from reelscope.functions.tags import first_tag
from reelscope.operators.joins import join_lookup
from reelscope.plans.recipes import filter_valid_years
from reelscope.plans.vocabulary import DIRECTORS
from reelscope.storage.scratch import materialize_to_scratch


def year_adjusted_director_scores(
    movies: DataFrame, penalty: float = 5, tolerance: float = 1e-4
) -> DataFrame:
    """Estimate each lead director's expected score in an average year, to within `tolerance` points."""
    director_years = materialize_to_scratch(
        filter_valid_years(movies)
        .groupBy(first_tag(DIRECTORS).alias("director"), "year")
        .agg(F.count("*").alias("n"), F.sum("rating_score").alias("score_sum"))
    ).filter(F.col("director").isNotNull())
    mean = director_years.agg(ratio(F.sum("score_sum"), F.sum("n"))).first()[0] or 0.0
    n = F.col("n")
    deviation_sum = F.col("score_sum") - F.col("n") * mean
    regularized_n = F.sum(n) + penalty

    def add_matvec(state: DataFrame) -> DataFrame:
        joined = join_lookup(
            director_years, state.select("year", "direction"), ["year"]
        )
        by_director = joined.groupBy("director").agg(
            (F.sum(n * F.col("direction")) / regularized_n).alias("part")
        )
        by_year = (
            join_lookup(director_years, by_director, ["director"])
            .groupBy("year")
            .agg(F.sum(n * F.col("part")).alias("absorbed"))
        )
        return state.join(by_year, "year").withColumn(
            "image", F.col("scale") * F.col("direction") - F.col("absorbed")
        )

    director_stats = director_years.groupBy("director").agg(
        (F.sum(deviation_sum) / regularized_n).alias("own"),
        (F.sum(n) / regularized_n).alias("part"),
    )
    # The system is diagonally dominant, so residuals below its row sums × tolerance bound every error.
    system = (
        join_lookup(director_years, director_stats, ["director"])
        .groupBy("year")
        .agg(
            F.sum(deviation_sum - n * F.col("own")).alias("residual"),
            regularized_n.alias("scale"),
            (tolerance * (regularized_n - F.sum(n * F.col("part")))).alias("allowed"),
        )
    )
    fitted = join_lookup(
        director_years, _conjugate_gradients(system, add_matvec), ["year"]
    )
    effect = F.sum(deviation_sum - n * F.col("solution")) / regularized_n
    return fitted.groupBy("director").agg(
        F.sum(n).alias("movie_count"), (mean + effect).alias("adjusted_score")
    )


def _conjugate_gradients(
    system: DataFrame, add_matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve for each year's `solution`, using `scale` as a diagonal preconditioner.

    Iterates until no absolute `residual` exceeds its `allowed` tolerance. `add_matvec` must add the
    matrix-vector product of the system matrix and the `direction` column as `image`.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    scale = F.col("scale")
    metrics = [
        F.sum(residual**2 / scale),
        F.count_if(F.nanvl(F.abs(residual), F.lit(0.0)) > F.col("allowed")),
    ]
    state = materialize_to_scratch(system).withColumns(
        {"solution": F.lit(0.0), "direction": residual / scale}
    )
    sq_norm, num_unconverged = state.agg(*metrics).first()
    while num_unconverged:
        state = materialize_to_scratch(add_matvec(state).drop("absorbed"))
        step_size = sq_norm / state.agg(F.sum(direction * F.col("image"))).first()[0]
        state = state.withColumns(
            {
                "solution": F.col("solution") + step_size * direction,
                "residual": residual - step_size * F.col("image"),
            }
        )
        prev_sq_norm, (sq_norm, num_unconverged) = sq_norm, state.agg(*metrics).first()
        state = state.withColumn(
            "direction", residual / scale + sq_norm / prev_sq_norm * direction
        )
    return state.select("year", "solution")
