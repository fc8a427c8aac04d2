"""Score distribution and sampling queries on the cleaned catalog."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans import distributions
from reelscope.plans.vocabulary import NUMERIC_COLUMNS
from reelscope.queries.inputs import (
    CATALOG_CTES,
    GENRES_SQL,
    SCORE_UNITS_SQL,
    identified_movies,
)

_ENTRIES_CTE = f"""
entries AS (SELECT movie_id, unnest(list_distinct({GENRES_SQL})) AS genre, rating_score FROM identified)"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram per decade with a bucket width of 0.5."""
    return distributions.score_histogram(identified_movies(spark, data_dir))


SCORE_HISTOGRAM_SQL = f"""
WITH {CATALOG_CTES}
SELECT *, movie_count / sum(movie_count) OVER (PARTITION BY decade) AS share,
       sum(movie_count) OVER (PARTITION BY decade ORDER BY score_bucket)
           / sum(movie_count) OVER (PARTITION BY decade) AS cumulative_share
FROM (SELECT decade, floor(rating_score * 2) / 2 AS score_bucket, count(*) AS movie_count FROM dated GROUP BY ALL)"""


def score_percentile_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's score rank and percentile within each of its genres."""
    return distributions.score_percentile_in_genre(identified_movies(spark, data_dir))


SCORE_PERCENTILE_IN_GENRE_SQL = f"""
WITH {CATALOG_CTES}, {_ENTRIES_CTE}
SELECT *, count(*) OVER (PARTITION BY genre) AS genre_size,
       rank() OVER (PARTITION BY genre ORDER BY rating_score DESC) AS rank,
       (rank() OVER (PARTITION BY genre ORDER BY rating_score) - 1) / genre_size AS better_than
FROM entries"""


def genre_score_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each genre's scores."""
    return distributions.genre_score_boxplots(identified_movies(spark, data_dir))


GENRE_SCORE_BOXPLOTS_SQL = f"""
WITH {CATALOG_CTES}, {_ENTRIES_CTE},
placed AS (
    SELECT *, quantile_disc(units, 0.25) OVER (PARTITION BY genre) AS low,
           quantile_disc(units, 0.75) OVER (PARTITION BY genre) AS high
    FROM (SELECT *, {SCORE_UNITS_SQL} AS units FROM entries)
)
SELECT genre, count(*) AS movie_count, min(rating_score) AS min_score, quantile_disc(rating_score, 0.25) AS q1,
       quantile_disc(rating_score, 0.5) AS median, quantile_disc(rating_score, 0.75) AS q3,
       max(rating_score) AS max_score,
       count(*) FILTER (2 * greatest(low - units, units - high) > 3 * (high - low)) AS outlier_count
FROM placed GROUP BY genre"""


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of numeric columns."""
    return distributions.numeric_correlations(identified_movies(spark, data_dir))


_CORRELATION = """
SELECT '{0}' AS column_a, '{1}' AS column_b, count(*) AS movie_count,
       if(min({0}) < max({0}) AND min({1}) < max({1}), corr({0}, {1}), NULL) AS pearson,
       if(pearson IS NULL, NULL, corr(rank_a, rank_b)) AS spearman
FROM (SELECT {0}, {1},
             rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2 AS rank_a,
             rank() OVER (ORDER BY {1}) + (count(*) OVER (PARTITION BY {1}) - 1) / 2 AS rank_b
      FROM dated WHERE {0} IS NOT NULL AND {1} IS NOT NULL)"""
NUMERIC_CORRELATIONS_SQL = f"WITH {CATALOG_CTES}" + " UNION ALL ".join(
    _CORRELATION.format(*pair) for pair in combinations(NUMERIC_COLUMNS, 2)
)


def sample_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample of movies, stratified by decade, for manual review."""
    return distributions.sample_by_decade(identified_movies(spark, data_dir))
