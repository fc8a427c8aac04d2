"""Aggregations of the exported catalog by year and decade."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans import trends
from reelscope.plans.recipes import clean_by_imputing
from reelscope.queries.inputs import (
    AVG_RATING_SQL,
    CATALOG_CTES,
    COUNTRIES_SQL,
    GENRES_SQL,
    IMPUTED_CTE,
    TOTAL_VOTES_SQL,
    cleaned_movies,
    identified_movies,
    raw_movies,
)


def year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean score per year, imputing missing years with the median."""
    return trends.year_trend(clean_by_imputing(raw_movies(spark, data_dir)))


YEAR_TREND_SQL = f"""
WITH {IMPUTED_CTE}
SELECT year, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating
FROM imputed GROUP BY year ORDER BY year NULLS FIRST"""


def recent_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, mean score and total votes for each of the latest 20 years from 1980 onward."""
    return trends.recent_year_trend(cleaned_movies(spark, data_dir))


RECENT_YEAR_TREND_SQL = f"""
WITH {CATALOG_CTES}
SELECT year, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating, {TOTAL_VOTES_SQL} AS total_rating_count
FROM cleaned WHERE year >= 1980 GROUP BY year ORDER BY year DESC LIMIT 20"""


def top_tags_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent genres per decade and their mean scores."""
    return trends.top_tags_per_period(cleaned_movies(spark, data_dir))


TOP_TAGS_PER_PERIOD_SQL = f"""
WITH {CATALOG_CTES}
SELECT decade, genre, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating,
       CAST(row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC, genre) AS INTEGER) AS rn
FROM (SELECT *, CAST(floor(year / 10) * 10 AS BIGINT) AS decade, unnest({GENRES_SQL}) AS genre FROM cleaned)
GROUP BY decade, genre QUALIFY rn <= 3 ORDER BY decade DESC NULLS LAST, rn"""


def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of movies per year, previous-year share and five-year rolling mean score."""
    return trends.genre_share_trend(identified_movies(spark, data_dir))


GENRE_SHARE_TREND_SQL = f"""
WITH {CATALOG_CTES},
years AS (SELECT CAST(year AS BIGINT) AS year, count(*) AS n FROM dated GROUP BY ALL),
cells AS (
    SELECT genre, CAST(year AS BIGINT) AS year, count(*) AS n, sum(rating_score) AS scores
    FROM (SELECT *, unnest(list_distinct({GENRES_SQL})) AS genre FROM dated) GROUP BY ALL
)
SELECT c.genre, CAST(c.year AS INTEGER) AS year, c.n AS movie_count, c.n / y.n AS share,
       coalesce(pc.n, 0) / py.n AS previous_share,
       (SELECT sum(scores) / sum(n) FROM cells w
        WHERE w.genre = c.genre AND w.year BETWEEN c.year - 4 AND c.year) AS five_year_rating
FROM cells c
JOIN years y ON y.year = c.year
LEFT JOIN years py ON py.year = c.year - 1
LEFT JOIN cells pc ON pc.genre = c.genre AND pc.year = c.year - 1"""


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, mean score and total votes by decade, country and genre, with all subtotals."""
    return trends.catalog_cube(identified_movies(spark, data_dir))


CATALOG_CUBE_SQL = f"""
WITH {CATALOG_CTES},
by_decade AS (SELECT * EXCLUDE (decade), unnest([decade, NULL]) AS decade FROM dated),
by_country AS (SELECT *, unnest(list_append(list_distinct({COUNTRIES_SQL}), NULL)) AS country FROM by_decade),
by_genre AS (SELECT *, unnest(list_append(list_distinct({GENRES_SQL}), NULL)) AS genre FROM by_country)
SELECT decade, country, genre, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating,
       {TOTAL_VOTES_SQL} AS total_rating_count
FROM by_genre GROUP BY decade, country, genre"""
