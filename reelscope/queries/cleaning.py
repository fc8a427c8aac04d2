"""Queries for the cleaned catalogs, their bridge tables and the data lost during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.jobs import publish, sql
from reelscope.operators.tags import explode_fields
from reelscope.plans import quality, recipes
from reelscope.plans.vocabulary import DIRECTORS, GENRES
from reelscope.queries.inputs import (
    AVG_RATING_SQL,
    CATALOG_CTES,
    DIRECTORS_SQL,
    GENRES_SQL,
    IMPUTED_CTE,
    TOTAL_VOTES_SQL,
    cleaned_movies,
    raw_movies,
)
from reelscope.storage.scratch import create_scratch_folder


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per movie with no further cleaning, so incomplete movies are retained."""
    return recipes.deduplicate_movies(raw_movies(spark, data_dir))


DEDUP_BY_KEY_SQL = f"WITH {CATALOG_CTES} SELECT * FROM first_rows"


def clean_by_dropping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete, typed row per movie, with placeholders for missing text."""
    return recipes.clean_by_dropping(raw_movies(spark, data_dir))


CLEAN_BY_DROPPING_SQL = f"WITH {CATALOG_CTES} SELECT * FROM cleaned"


def clean_by_imputing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all rows with genres and impute missing years with the median."""
    return recipes.clean_by_imputing(raw_movies(spark, data_dir))


CLEAN_BY_IMPUTING_SQL = f"WITH {IMPUTED_CTE} SELECT * FROM imputed"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and incomplete rows removed by each recipe."""
    return quality.cleaning_audit(raw_movies(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
WITH {CATALOG_CTES}, {IMPUTED_CTE},
stages(recipe, raw_rows, unique_rows, clean_rows) AS (
    SELECT 'dropping', count(*), (SELECT count(*) FROM first_rows), (SELECT count(*) FROM cleaned) FROM raw_movies
    UNION ALL
    SELECT 'imputing', count(*), count(*), (SELECT count(*) FROM imputed) FROM raw_movies
)
SELECT recipe, raw_rows, raw_rows - unique_rows AS duplicate_rows, unique_rows - clean_rows AS incomplete_rows,
       raw_rows - clean_rows AS removed_rows, clean_rows
FROM stages"""


def compare_cleaning_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly row counts and mean scores between the two recipes."""
    return quality.compare_cleaning_recipes(raw_movies(spark, data_dir))


COMPARE_CLEANING_RECIPES_SQL = f"""
WITH {CATALOG_CTES}, {IMPUTED_CTE},
d AS (SELECT year, count(*) AS n, {AVG_RATING_SQL} AS mean FROM cleaned GROUP BY year),
i AS (
    SELECT year, count(*) AS n, count(*) FILTER (year_imputed) AS filled, {AVG_RATING_SQL} AS mean
    FROM imputed GROUP BY year
)
SELECT coalesce(d.year, i.year) AS year, coalesce(d.n, 0) AS dropping_count, coalesce(i.n, 0) AS imputing_count,
       coalesce(filled, 0) AS filled_count, d.mean AS dropping_avg, i.mean AS imputing_avg
FROM d FULL JOIN i ON d.year IS NOT DISTINCT FROM i.year"""


def impute_year_by_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing years with the lead director's median year, falling back to the catalog median."""
    return quality.impute_year_by_director(raw_movies(spark, data_dir))


IMPUTE_YEAR_BY_DIRECTOR_SQL = f"""
WITH {CATALOG_CTES},
movies AS (
    SELECT movie_id, {DIRECTORS_SQL}[1] AS lead_director, TRY_CAST(trunc(year) AS INTEGER) AS year
    FROM first_rows WHERE movie_id IS NOT NULL
),
careers AS (
    SELECT lead_director, quantile_disc(year, 0.5) AS middle, count(*) AS n
    FROM movies WHERE year IS NOT NULL GROUP BY lead_director
)
SELECT movie_id, lead_director, coalesce(middle, (SELECT quantile_disc(year, 0.5) FROM movies)) AS filled_year,
       if(n IS NULL, 'catalog', 'director') AS basis, coalesce(n, (SELECT count(year) FROM movies)) AS basis_count
FROM movies LEFT JOIN careers USING (lead_director) WHERE year IS NULL"""


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned movie's genres and directors into one row per tag, with its list position."""
    exploded = explode_fields(cleaned_movies(spark, data_dir), [GENRES, DIRECTORS])
    return exploded.select(
        "row_no", "field", "position", "tag", *recipes.BRIDGE_COLUMNS
    )


EXPLODE_TAGS_SQL = f"""
WITH {CATALOG_CTES},
lists AS (
    SELECT *, 'genre' AS field, string_split(genres, '/') AS tokens, ['', '????', '未知类型'] AS junk FROM cleaned
    UNION ALL
    SELECT *, 'director', string_split(directors, '/'), ['', '未知导演'] FROM cleaned
),
mentions AS (
    SELECT *, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, trim(unnest(tokens), ' ') AS tag
    FROM lists
)
SELECT row_no, field, position, tag, movie_id, title, year, rating_score, rating_count
FROM mentions WHERE NOT list_contains(junk, tag)"""


def publish_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned movies and both bridge tables partitioned by decade, and return per-partition counts."""
    tables = publish.publish_catalog(
        cleaned_movies(spark, data_dir), create_scratch_folder(spark, "catalog")
    )
    return publish.summarize_partitions(tables)


PUBLISH_CLEAN_CATALOG_SQL = f"""
WITH {CATALOG_CTES},
stored AS (
    SELECT *, 'movies' AS table_name, '' AS tag FROM cleaned
    UNION ALL SELECT *, 'movie_genres', unnest({GENRES_SQL}) FROM cleaned
    UNION ALL SELECT *, 'movie_directors', unnest({DIRECTORS_SQL}) FROM cleaned
)
SELECT table_name, CAST(floor(year / 10) * 10 AS BIGINT) AS decade, count(*) AS row_count,
       count(DISTINCT movie_id) AS movie_count, {TOTAL_VOTES_SQL} AS total_rating_count
FROM stored GROUP BY table_name, decade"""


def who_directs_each_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize directors per genre using the SQL views. Use `reelscope.jobs.sql.run_sql` for custom queries."""
    return sql.run_sql(cleaned_movies(spark, data_dir))


WHO_DIRECTS_EACH_GENRE_SQL = f"""
WITH {CATALOG_CTES},
credits AS (
    SELECT DISTINCT movie_id, genre, director
    FROM (SELECT *, unnest({GENRES_SQL}) AS genre
          FROM (SELECT *, unnest({DIRECTORS_SQL}) AS director FROM identified))
)
SELECT genre, count(DISTINCT movie_id) AS movie_count, count(DISTINCT director) AS director_count,
       first(director ORDER BY movies DESC, director) AS top_director, max(movies) AS top_director_movies
FROM (SELECT *, count(*) OVER (PARTITION BY genre, director) AS movies FROM credits)
GROUP BY genre"""
