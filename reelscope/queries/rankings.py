"""Leaderboards and weighted rankings of the exported catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.jobs.publish import export_ranking
from reelscope.plans import leaderboards, weighted
from reelscope.plans.recipes import clean_by_imputing, filter_valid_years
from reelscope.queries.inputs import (
    AVG_RATING_SQL,
    CATALOG_CTES,
    DIRECTORS_SQL,
    GENRES_SQL,
    IMPUTED_CTE,
    SCORE_SCALE,
    SCORE_UNITS_SQL,
    TOTAL_VOTES_SQL,
    cleaned_movies,
    identified_movies,
    raw_movies,
    rounded_sql,
)
from reelscope.storage.scratch import create_scratch_folder


def tag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by mean score among those with at least 100 occurrences."""
    return leaderboards.tag_leaderboard(cleaned_movies(spark, data_dir))


TAG_LEADERBOARD_SQL = f"""
WITH {CATALOG_CTES}
SELECT genre, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating,
       {rounded_sql("sum(rating_count)", "count(rating_count)", 0)} AS avg_rating_count
FROM (SELECT *, unnest({GENRES_SQL}) AS genre FROM cleaned)
GROUP BY genre HAVING count(*) >= 100
ORDER BY avg_rating DESC, genre LIMIT 10"""


def creator_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 directors by mean score among those with at least five credits."""
    return leaderboards.creator_leaderboard(cleaned_movies(spark, data_dir))


CREATOR_LEADERBOARD_SQL = f"""
WITH {CATALOG_CTES}
SELECT director, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating,
       {TOTAL_VOTES_SQL} AS total_rating_count
FROM (SELECT *, unnest({DIRECTORS_SQL}) AS director FROM cleaned)
GROUP BY director HAVING count(*) >= 5
ORDER BY avg_rating DESC, total_rating_count DESC NULLS LAST, director LIMIT 10"""


def tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean score of each genre token in the raw export, without normalizing tokens."""
    return leaderboards.tag_distribution(raw_movies(spark, data_dir))


TAG_DISTRIBUTION_SQL = f"""
SELECT genre, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating
FROM (SELECT rating_score, unnest(string_split(genres, '/')) AS genre FROM raw_movies)
GROUP BY genre ORDER BY movie_count DESC, genre"""


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by score after imputation, breaking ties by most recent year."""
    return leaderboards.top_rated(clean_by_imputing(raw_movies(spark, data_dir)))


_BEST_FIRST = "rating_score DESC NULLS LAST, year DESC NULLS LAST, title NULLS FIRST"
TOP_RATED_SQL = f"""
WITH {IMPUTED_CTE}
SELECT * FROM (SELECT title, if(isnan(rating_score), NULL, rating_score) AS rating_score, year FROM imputed)
ORDER BY {_BEST_FIRST} LIMIT 10"""


def top_items_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rows by score for each genre token, after imputation."""
    return leaderboards.top_items_per_tag(
        clean_by_imputing(raw_movies(spark, data_dir))
    )


TOP_ITEMS_PER_TAG_SQL = f"""
WITH {IMPUTED_CTE},
entries AS (
    SELECT unnest(string_split(genres, '/')) AS genre, title,
           if(isnan(rating_score), NULL, rating_score) AS rating_score, year
    FROM imputed
)
SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY {_BEST_FIRST}) AS INTEGER) AS rank
FROM entries QUALIFY rank <= 3 ORDER BY genre, rank"""


def ranked_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned movies ranked by descending score and read the export back."""
    return export_ranking(
        filter_valid_years(identified_movies(spark, data_dir)),
        create_scratch_folder(spark, "ranking"),
    )


RANKED_CATALOG_EXPORT_SQL = f"""
WITH {CATALOG_CTES}
SELECT row_number() OVER (ORDER BY {_BEST_FIRST}, movie_id) AS position, movie_id, title, year, rating_score
FROM dated"""


def weighted_rating_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 movies by Bayesian average, which shrinks scores with few votes toward the catalog mean."""
    return weighted.weighted_rating_top(cleaned_movies(spark, data_dir))


WEIGHTED_RATING_TOP_SQL = f"""
WITH {CATALOG_CTES},
voted AS (
    SELECT movie_id, title, year, rating_score, rating_count,
           avg(rating_score) OVER () AS c, quantile_disc(rating_count, 0.75) OVER () AS m
    FROM cleaned WHERE rating_count > 0
)
SELECT * EXCLUDE (c, m), round((rating_count * rating_score + m * c) / (rating_count + m), 3) AS weighted_score, c, m
FROM voted ORDER BY weighted_score DESC, movie_id NULLS FIRST LIMIT 15"""


def rating_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and approximate vote threshold for each decade and for the whole catalog."""
    return weighted.rating_prior_by_decade(cleaned_movies(spark, data_dir))


def weighted_top_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each large genre's top 15 movies by weighted score, using that genre's mean and vote threshold."""
    return weighted.weighted_top_per_genre(identified_movies(spark, data_dir))


_GENRE_WEIGHTED = rounded_sql(
    "units * rating_count * n + genre_units * m",
    f"CAST(n AS HUGEINT) * (rating_count + m) * {SCORE_SCALE}",
    3,
)
WEIGHTED_TOP_PER_GENRE_SQL = f"""
WITH {CATALOG_CTES},
entries AS (
    SELECT *, {SCORE_UNITS_SQL} AS units, unnest(list_distinct({GENRES_SQL})) AS genre
    FROM identified WHERE rating_count > 0
),
priors AS (
    SELECT genre, count(*) AS n, sum(units) AS genre_units, quantile_disc(rating_count, 0.75) AS m
    FROM entries GROUP BY genre HAVING count(*) >= 100
),
scored AS (SELECT *, {_GENRE_WEIGHTED} AS weighted_score FROM entries JOIN priors USING (genre))
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY weighted_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, rating_score, rating_count, weighted_score
FROM scored QUALIFY rank <= 15"""


def weighted_director_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all directors, shrinking scores based on few movies toward the mean instead of filtering them out."""
    return weighted.weighted_director_ranking(identified_movies(spark, data_dir))


_DIRECTOR_WEIGHTED = rounded_sql(
    f"sum({SCORE_UNITS_SQL}) * (SELECT n FROM catalog) + 5 * (SELECT units FROM catalog)",
    f"CAST(count(*) + 5 AS HUGEINT) * (SELECT n FROM catalog) * {SCORE_SCALE}",
    3,
)
WEIGHTED_DIRECTOR_RANKING_SQL = f"""
WITH {CATALOG_CTES},
catalog AS (SELECT count(*) AS n, sum({SCORE_UNITS_SQL}) AS units FROM identified),
scored AS (
    SELECT director, count(*) AS movie_count, {_DIRECTOR_WEIGHTED} AS weighted_score
    FROM (SELECT rating_score, unnest(list_distinct({DIRECTORS_SQL})) AS director FROM identified)
    GROUP BY director
)
SELECT *, rank() OVER (ORDER BY weighted_score DESC) AS rank FROM scored"""
