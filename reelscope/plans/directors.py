"""Director analyses: career statistics, approximate counts and the co-director graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.tags import distinct_tags
from reelscope.operators.centrality import team_influence
from reelscope.operators.components import connected_groups
from reelscope.operators.profiling import SKETCH_BITS, frequent_values
from reelscope.operators.tags import explode_distinct_tags, explode_tags
from reelscope.plans.recipes import filter_valid_years
from reelscope.plans.vocabulary import COUNTRIES, DIRECTORS, avg_rating, movie_count


def director_careers(movies: DataFrame) -> DataFrame:
    """Summarize each director's active years, longest gap between them, mean score and best movie.

    Only a director's distinct years are collected into an array, and they are partially aggregated before the shuffle.
    """
    # Bitwise NOT reverses the id order without overflow, so ties go to the lowest id.
    ranking_key = F.struct("rating_score", "rating_count", F.bitwise_not("movie_id"))
    careers = (
        explode_distinct_tags(filter_valid_years(movies), DIRECTORS)
        .groupBy("director")
        .agg(
            movie_count(),
            F.sort_array(F.collect_set("year")).alias("years"),
            avg_rating(),
            F.max_by("movie_id", ranking_key).alias("best_movie_id"),
        )
    )
    gaps = F.transform(
        "years",
        lambda year, i: year.cast("bigint")
        - F.get("years", F.greatest(i - 1, F.lit(0))),
    )
    return careers.select(
        "director",
        "movie_count",
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
        F.array_max(gaps).alias("longest_gap"),
        "avg_rating",
        "best_movie_id",
    )


def approx_distinct_directors(movies: DataFrame) -> DataFrame:
    """Estimate the number of distinct directors for each country, per decade and overall (null decade).

    The overall estimate merges the per-decade HyperLogLog sketches instead of rescanning the movies.
    """
    credits = explode_distinct_tags(filter_valid_years(movies), COUNTRIES).select(
        "country",
        "decade",
        F.posexplode(distinct_tags(DIRECTORS)).alias("index", "director"),
    )
    decade_sketches = credits.groupBy("country", "decade").agg(
        F.count_if(F.col("index") == 0).alias("movie_count"),
        F.hll_sketch_agg("director", SKETCH_BITS).alias("sketch"),
    )
    return (
        decade_sketches.withColumn("decade", F.explode(F.array("decade", F.lit(None))))
        .groupBy("country", "decade")
        .agg(
            F.sum("movie_count").alias("movie_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("director_estimate"),
        )
    )


def approx_frequent_directors(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate which directors have at least `min_share` of all credits: the hot keys in any join on director."""
    frequent = frequent_values(explode_tags(raw, DIRECTORS), "director", min_share)
    return frequent.withColumnsRenamed(
        {"count": "credit_estimate", "total": "total_credits"}
    )


def codirector_groups(movies: DataFrame) -> DataFrame:
    """Assign each director to a connected component of the co-director graph."""
    return connected_groups(_director_teams(movies), "team").withColumnRenamed(
        "node", "director"
    )


def director_influence(movies: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute PageRank for directors who have co-directed, weighting edges by the number of shared movies."""
    return team_influence(
        _director_teams(movies), "team", tolerance=tolerance
    ).withColumnRenamed("node", "director")


def _director_teams(movies: DataFrame) -> DataFrame:
    return movies.select(distinct_tags(DIRECTORS).alias("team"))
