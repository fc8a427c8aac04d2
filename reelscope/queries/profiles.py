"""Column profiling queries on the exported catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import profiling
from reelscope.plans.recipes import clean_by_imputing
from reelscope.plans.vocabulary import MOVIE_COLUMNS, NUMERIC_COLUMNS
from reelscope.queries.inputs import (
    CATALOG_CTES,
    IMPUTED_CTE,
    cleaned_movies,
    raw_movies,
    rounded_sql,
    union_sql,
)

BLANK_SQL = "coalesce(trim(CAST({c} AS VARCHAR), ' '), '') = ''"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw export."""
    return profiling.preview(raw_movies(spark, data_dir), order_by=["row_no"])


PREVIEW_SQL = "SELECT * FROM raw_movies ORDER BY row_no LIMIT 5"


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, both including and excluding strings that contain only spaces."""
    return profiling.missing_profile(raw_movies(spark, data_dir), MOVIE_COLUMNS).drop(
        "row_count"
    )


_MISSING_IN_COLUMN = f"""
SELECT '{{c}}' AS column_name,
       count(*) FILTER ({BLANK_SQL}) AS missing_count,
       missing_count / nullif(count(*), 0) AS missing_ratio,
       count(*) FILTER (coalesce(CAST({{c}} AS VARCHAR), '') = '') AS strict_count,
       printf('%.2f%%', {rounded_sql("100 * strict_count", "count(*)", 2)}) AS strict_percent
FROM raw_movies"""
MISSING_PROFILE_SQL = union_sql(_MISSING_IN_COLUMN, MOVIE_COLUMNS)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of columns with missing values."""
    return profiling.missing_patterns(raw_movies(spark, data_dir), MOVIE_COLUMNS)


_BLANK_NAMES = ", ".join(
    f"if({BLANK_SQL.format(c=name)}, '{name}', NULL)" for name in MOVIE_COLUMNS
)
MISSING_PATTERNS_SQL = f"""
SELECT concat_ws(',', {_BLANK_NAMES}) AS pattern, CAST(list_count([{_BLANK_NAMES}]) AS INTEGER) AS column_count,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM raw_movies GROUP BY pattern, column_count"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's mean, stddev, min and max after dropping duplicate and incomplete rows."""
    return profiling.numeric_summary(cleaned_movies(spark, data_dir), NUMERIC_COLUMNS)


_STATISTIC_OF_EACH = ", ".join(
    f"CAST({{c}}({name}) AS DOUBLE) AS {name}" for name in NUMERIC_COLUMNS
)
NUMERIC_SUMMARY_SQL = f"""
WITH {CATALOG_CTES}
{union_sql(f"SELECT '{{c}}' AS statistic, {_STATISTIC_OF_EACH} FROM cleaned", list(profiling.STATISTICS))}"""


def numeric_summary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev, min and max of score and year after imputation, as a single row."""
    movies = clean_by_imputing(raw_movies(spark, data_dir))
    return profiling.numeric_summary_wide(movies, ["rating_score", "year"])


NUMERIC_SUMMARY_WIDE_SQL = f"""
WITH {IMPUTED_CTE}
SELECT avg(s) AS rating_score_mean, avg(y) AS year_mean, stddev(s) AS rating_score_std, stddev(y) AS year_std,
       min(s) AS rating_score_min, min(y) AS year_min, max(s) AS rating_score_max, max(y) AS year_max
FROM (SELECT if(isnan(rating_score), NULL, rating_score) AS s, CAST(year AS DOUBLE) AS y FROM imputed)"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent `genres` and `countries` values after cleaning, without splitting the lists."""
    return profiling.top_values(
        cleaned_movies(spark, data_dir), ["genres", "countries"]
    )


_COMMONEST = """
SELECT '{c}' AS column_name, {c} AS value, count(*) AS count
FROM cleaned GROUP BY {c} ORDER BY count DESC, value LIMIT 10"""
TOP_VALUES_SQL = f"WITH {CATALOG_CTES} {union_sql(_COMMONEST, ['genres', 'countries'])}"


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles for each numeric column of the raw export."""
    return profiling.approx_quantiles(raw_movies(spark, data_dir), NUMERIC_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the raw export."""
    return profiling.approx_cardinality(raw_movies(spark, data_dir), MOVIE_COLUMNS)
