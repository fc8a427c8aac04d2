"""Director statistics and co-director graph queries on the exported catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans import directors
from reelscope.queries.inputs import (
    AVG_RATING_SQL,
    CATALOG_CTES,
    DIRECTORS_SQL,
    identified_movies,
    raw_movies,
)


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's first and last year, longest gap between releases, mean score and top-rated movie."""
    return directors.director_careers(identified_movies(spark, data_dir))


DIRECTOR_CAREERS_SQL = f"""
WITH {CATALOG_CTES},
credits AS (
    SELECT *, CAST(year AS BIGINT) - lag(year, 1, year) OVER (PARTITION BY director ORDER BY year) AS gap
    FROM (SELECT *, unnest(list_distinct({DIRECTORS_SQL})) AS director FROM dated)
)
SELECT director, count(*) AS movie_count, min(year) AS first_year, max(year) AS last_year,
       max(gap) AS longest_gap, {AVG_RATING_SQL} AS avg_rating,
       first(movie_id ORDER BY rating_score DESC, rating_count DESC NULLS LAST, movie_id) AS best_movie_id
FROM credits GROUP BY director"""


def approx_distinct_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct directors per country, by decade and overall."""
    return directors.approx_distinct_directors(identified_movies(spark, data_dir))


def approx_frequent_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directors with an estimated 0.1% or more of all credits in the raw export."""
    return directors.approx_frequent_directors(raw_movies(spark, data_dir))


APPROX_FREQUENT_DIRECTORS_SQL = f"""
SELECT director, count(*) AS credit_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_credits
FROM (SELECT unnest({DIRECTORS_SQL}) AS director FROM raw_movies)
GROUP BY director QUALIFY credit_estimate * 1000 >= total_credits"""


def codirector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-director graph."""
    return directors.codirector_groups(identified_movies(spark, data_dir))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's centrality in the co-director graph."""
    return directors.director_influence(identified_movies(spark, data_dir))
