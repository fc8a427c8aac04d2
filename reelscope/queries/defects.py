"""Data quality queries for invalid values, conflicting duplicates and relisted movies in the raw export."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.jobs.ingest import run_validation
from reelscope.plans import quality, spelling
from reelscope.plans.vocabulary import CONTENT_COLUMNS, NUMERIC_COLUMNS
from reelscope.queries.inputs import raw_movies, tags_sql, union_sql
from reelscope.sources.tables import read_table


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the violation count for each validation rule and return all violations."""
    return run_validation(read_table(spark, data_dir, "raw_movies", as_stored=True))


VALIDATE_CATALOG_SQL = """
SELECT * FROM (
    SELECT row_no,
           unnest([if(movie_id IS NULL, 'id_missing', NULL),
                   if(year < 1880 OR year > 2030 OR year <> floor(year), 'year_invalid', NULL),
                   if(rating_score < 0 OR rating_score > 10, 'score_invalid', NULL),
                   if(rating_count < 0 OR collect_count < 0, 'count_negative', NULL),
                   if(rating_score > 0 AND rating_count = 0, 'score_without_votes', NULL)]) AS rule,
           movie_id
    FROM (SELECT * REPLACE (if(isnan(year), NULL, year) AS year,
                           if(isnan(rating_score), NULL, rating_score) AS rating_score)
          FROM raw_movies)
) WHERE rule IS NOT NULL"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated movie's conflicting columns and whether cleaning drops it despite a complete row."""
    return quality.duplicate_conflicts(raw_movies(spark, data_dir))


_VARYING_NAMES = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in CONTENT_COLUMNS
)
DUPLICATE_CONFLICTS_SQL = f"""
SELECT movie_id, count(*) AS row_count, count(DISTINCT ({", ".join(CONTENT_COLUMNS)})) AS version_count,
       concat_ws(',', {_VARYING_NAMES}) AS conflicting_columns,
       NOT arg_min(complete, row_no) AND bool_or(complete) AS lost_by_cleaning
FROM (SELECT *, coalesce(NOT isnan(year) AND NOT isnan(rating_score), false) AS complete FROM raw_movies)
WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1"""


def merge_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each movie's rows into one record, taking the first non-missing value in each column."""
    return quality.merge_duplicate_records(raw_movies(spark, data_dir))


_FIRST_NUMBER = "arg_min({c}, row_no) FILTER (NOT isnan({c})) AS {c}"
_FIRST_TEXT = "arg_min({c}, row_no) FILTER (trim({c}, ' ') <> '') AS {c}"
_FIRST_VALUES = [
    (_FIRST_NUMBER if c in NUMERIC_COLUMNS else _FIRST_TEXT).format(c=c)
    for c in CONTENT_COLUMNS
]
MERGE_DUPLICATE_RECORDS_SQL = f"""
SELECT movie_id, {", ".join(_FIRST_VALUES)}, count(*) AS row_count
FROM raw_movies WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def relisted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies relisted under a different ID, along with the ID of the earlier listing."""
    return quality.relisted_movies(raw_movies(spark, data_dir))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of genres, countries and directors with their canonical (most frequent) spelling."""
    return spelling.tag_spelling_variants(raw_movies(spark, data_dir))


_SPELLINGS = "SELECT '{c}' AS column_name, trim(unnest(string_split({c}, '/')), ' ') AS spelling FROM raw_movies"
TAG_SPELLING_VARIANTS_SQL = rf"""
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS occurrences,
           regexp_replace(lower(nfc_normalize(spelling)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name
    FROM ({union_sql(_SPELLINGS, ["genres", "countries", "directors"])})
    GROUP BY column_name, spelling
)
SELECT column_name, spelling, occurrences,
       first(spelling) OVER (PARTITION BY column_name, name ORDER BY occurrences DESC, spelling) AS usual_spelling
FROM spellings WHERE name <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, name) > 1"""


def standardize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export with each row's genres, countries and directors canonicalized and deduplicated."""
    return spelling.standardize_tags(raw_movies(spark, data_dir))


_LISTS = [field.column for field in spelling.TAG_FIELDS]
_RESPELT = ", ".join(
    f"[coalesce(usual['{c}:' || s], s) FOR s IN {tags_sql(c)}] AS {c}" for c in _LISTS
)
_REJOINED = ", ".join(
    f"array_to_string(list_filter({c}, lambda s, i: list_position({c}, s) = i), '/') AS {c}"
    for c in _LISTS
)
STANDARDIZE_TAGS_SQL = f"""
WITH variants AS ({TAG_SPELLING_VARIANTS_SQL}),
with_lookup AS (
    SELECT *, (SELECT map(list(column_name || ':' || spelling), list(usual_spelling)) FROM variants) AS usual
    FROM raw_movies
)
SELECT * REPLACE ({_REJOINED}) FROM (SELECT * EXCLUDE (usual) REPLACE ({_RESPELT}) FROM with_lookup)"""
