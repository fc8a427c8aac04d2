"""Batch and streaming queries over movie updates. Streaming queries return after processing all available input."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans import changes
from reelscope.plans.vocabulary import CONTENT_COLUMNS, MOVIE_COLUMNS
from reelscope.queries.associations import LIFT_SQL, cooccurrence_ctes
from reelscope.queries.inputs import (
    AVG_RATING_SQL,
    CATALOG_CTES,
    GENRES_SQL,
    TOTAL_VOTES_SQL,
    UPDATE_CTES,
    complete_records_sql,
    raw_movies,
    union_sql,
)
from reelscope.queries.profiles import BLANK_SQL
from reelscope.sources.tables import read_table, stream_table
from reelscope.storage.scratch import create_scratch_folder
from reelscope.streaming.aggregates import (
    CountryGenreLift,
    GenreLeaderboard,
    YearTotals,
)
from reelscope.streaming.catalog import CleanCatalog, UpsertedCatalog
from reelscope.streaming.fetches import DailyMissingProfile, WeightedScores

_MOVIE = ", ".join(MOVIE_COLUMNS)
_UPSERTED_CTES = f"""
{CATALOG_CTES}, {UPDATE_CTES},
upserted AS (
    SELECT {_MOVIE}, update_id,
           if(EXISTS (SELECT 1 FROM first_rows f WHERE f.movie_id = l.movie_id), 'updated', 'inserted') AS action
    FROM latest l
    UNION ALL
    SELECT {_MOVIE}, NULL, 'kept' FROM first_rows ANTI JOIN latest USING (movie_id) WHERE movie_id IS NOT NULL
)"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes between the export and the latest fetch of each movie."""
    return changes.catalog_changes(
        raw_movies(spark, data_dir), read_table(spark, data_dir, "movie_updates")
    )


_CHANGED_NAMES = ", ".join(
    f"if(l.{c} IS DISTINCT FROM f.{c}, '{c}', NULL)" for c in CONTENT_COLUMNS
)
CATALOG_CHANGES_SQL = f"""
WITH {CATALOG_CTES}, {UPDATE_CTES}
SELECT movie_id,
       CASE WHEN changed_columns IS NULL THEN 'new' WHEN changed_columns = '' THEN 'same' ELSE 'changed' END
           AS change_type,
       changed_columns, vote_gain
FROM (SELECT movie_id, if(row_no IS NULL, NULL, concat_ws(',', {_CHANGED_NAMES})) AS changed_columns,
             l.rating_count - f.rating_count AS vote_gain
      FROM latest l LEFT JOIN first_rows f USING (movie_id))"""


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each re-fetched movie's rating history, with a validity interval per score (SCD Type 2)."""
    return changes.rating_history(read_table(spark, data_dir, "movie_updates"))


RATING_HISTORY_SQL = """
WITH fetches AS (
    SELECT movie_id, fetched_at, arg_max(rating_score, update_id) AS rating_score
    FROM movie_updates WHERE movie_id IS NOT NULL AND NOT isnan(rating_score) GROUP BY movie_id, fetched_at
),
marked AS (
    SELECT *, rating_score IS DISTINCT FROM lag(rating_score) OVER (PARTITION BY movie_id ORDER BY fetched_at)
              AS starts
    FROM fetches
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY movie_id ORDER BY fetched_at) AS INTEGER) AS version
    FROM marked
)
SELECT movie_id, version, rating_score, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY movie_id ORDER BY version) AS valid_to, count(*) AS fetch_count
FROM numbered GROUP BY movie_id, version, rating_score"""


def vote_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each re-fetched movie's vote growth rate, which indicates how soon its weighted score goes stale."""
    return changes.vote_growth(read_table(spark, data_dir, "movie_updates"))


VOTE_GROWTH_SQL = """
SELECT movie_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       last(rating_count ORDER BY fetched_at, update_id) - first(rating_count ORDER BY fetched_at, update_id)
           AS vote_gain,
       vote_gain / (date_diff('second', first_fetched_at, last_fetched_at) / 86400) AS votes_per_day
FROM movie_updates WHERE movie_id IS NOT NULL AND rating_count IS NOT NULL
GROUP BY movie_id HAVING first_fetched_at < last_fetched_at"""


def upsert_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, upsert each micro-batch of updates into it, and return the current catalog."""
    catalog = UpsertedCatalog(spark, create_scratch_folder(spark, "upsert"))
    catalog.load_export(raw_movies(spark, data_dir))
    return catalog.run(stream_table(spark, data_dir, "movie_updates"))


UPSERT_MOVIE_UPDATES_SQL = f"WITH {_UPSERTED_CTES} SELECT * FROM upserted"


def refresh_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export's yearly totals and update them incrementally as movies are inserted or updated."""
    totals = YearTotals(spark, create_scratch_folder(spark, "year-totals"))
    totals.load_export(raw_movies(spark, data_dir))
    return totals.run(stream_table(spark, data_dir, "movie_updates"))


REFRESH_YEAR_TOTALS_SQL = f"""
WITH {_UPSERTED_CTES},
old_years AS (SELECT year, count(*) AS n FROM dated GROUP BY year),
new_years AS (
    SELECT year, count(*) AS n, {AVG_RATING_SQL} AS avg_rating, {TOTAL_VOTES_SQL} AS total_rating_count
    FROM ({complete_records_sql("upserted")}) WHERE year IS NOT NULL GROUP BY year
)
SELECT year, coalesce(old_years.n, 0) AS old_count, coalesce(new_years.n, 0) AS movie_count,
       avg_rating, total_rating_count
FROM old_years FULL JOIN new_years USING (year)"""


def stream_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned current version of every re-fetched movie."""
    job = CleanCatalog(spark, create_scratch_folder(spark, "clean-catalog"))
    return job.run(stream_table(spark, data_dir, "movie_updates"))


STREAM_CLEAN_CATALOG_SQL = (
    f"WITH {UPDATE_CTES} SELECT {_MOVIE}, update_id, fetched_at FROM current_movies"
)


def stream_tag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the genre ranking of re-fetched movies as their scores and genres change."""
    job = GenreLeaderboard(spark, create_scratch_folder(spark, "genre-leaderboard"))
    return job.run(stream_table(spark, data_dir, "movie_updates"))


STREAM_TAG_LEADERBOARD_SQL = f"""
WITH {UPDATE_CTES},
genres AS (
    SELECT genre, count(*) AS movie_count, {AVG_RATING_SQL} AS avg_rating
    FROM (SELECT *, unnest({GENRES_SQL}) AS genre FROM current_movies) GROUP BY genre
)
SELECT *, CAST(row_number() OVER (ORDER BY avg_rating DESC, genre) AS INTEGER) AS rank
FROM genres WHERE movie_count >= 100
UNION ALL
SELECT *, NULL FROM genres WHERE movie_count < 100"""


def stream_tag_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain country-genre co-occurrence counts and lift for re-fetched movies as their tags change."""
    job = CountryGenreLift(spark, create_scratch_folder(spark, "country-genre-lift"))
    return job.run(stream_table(spark, data_dir, "movie_updates"))


STREAM_TAG_PAIR_LIFT_SQL = f"""
WITH {UPDATE_CTES}, {cooccurrence_ctes("current_movies")} SELECT country, genre, cnt, {LIFT_SQL} AS lift FROM cells"""


def stream_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming record's weighted score using the export's mean rating and vote threshold."""
    job = WeightedScores(spark, create_scratch_folder(spark, "weighted-scores"))
    job.load_export(raw_movies(spark, data_dir))
    return job.run(stream_table(spark, data_dir, "movie_updates"))


STREAM_WEIGHTED_SCORES_SQL = f"""
WITH {CATALOG_CTES},
prior AS (SELECT avg(rating_score) AS c, quantile_disc(rating_count, 0.75) AS m FROM cleaned WHERE rating_count > 0)
SELECT DISTINCT update_id, movie_id, fetched_at, rating_score, rating_count,
       (rating_count * rating_score + (SELECT m * c FROM prior)) / (rating_count + (SELECT m FROM prior))
           AS weighted_score
FROM movie_updates WHERE rating_count > 0 AND NOT isnan(rating_score)"""


def stream_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value ratio of incoming records by day and column."""
    job = DailyMissingProfile(spark, create_scratch_folder(spark, "missing-profile"))
    return job.run(stream_table(spark, data_dir, "movie_updates"))


_MISSING_BY_DAY = f"""
SELECT CAST(fetched_at AS DATE) AS fetch_date, '{{c}}' AS column_name, count(DISTINCT update_id) AS row_count,
       count(DISTINCT update_id) FILTER ({BLANK_SQL}) AS missing_count, missing_count / row_count AS missing_ratio
FROM movie_updates GROUP BY fetch_date"""
STREAM_MISSING_PROFILE_SQL = union_sql(_MISSING_BY_DAY, MOVIE_COLUMNS)
