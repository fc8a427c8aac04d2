"""Shared query inputs and the equivalent DuckDB SQL that the tests use as a reference."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans.recipes import clean_by_dropping, drop_null_ids
from reelscope.sources.tables import read_table


def raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_movies")


def cleaned_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and incomplete rows from the raw export, treating all rows with a null ID as one movie."""
    return clean_by_dropping(raw_movies(spark, data_dir))


def identified_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop null-ID, duplicate and incomplete rows from the raw export."""
    return clean_by_dropping(drop_null_ids(raw_movies(spark, data_dir)))


def rounded_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that divides two integers and rounds the result half up."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"nullif(CAST({denominator} AS HUGEINT), 0)"
    scaled_quotient = f"sign({dividend}) * ((abs({dividend}) * {2 * 10**decimals} + {divisor}) // (2 * {divisor}))"
    return f"CAST({scaled_quotient} AS DOUBLE) / {10**decimals}"


def tags_sql(column: str, *excluded: str) -> str:
    """Build SQL that splits a column into a list of trimmed tokens, keeping duplicates."""
    excluded_sql = ", ".join(f"'{token}'" for token in ("", *excluded))
    return f"[trim(t, ' ') FOR t IN string_split({column}, '/') IF trim(t, ' ') NOT IN ({excluded_sql})]"


def complete_records_sql(source: str) -> str:
    """Build SQL that selects rows with a year and a score, truncates years and fills null text with placeholders."""
    return f"""
    SELECT * REPLACE (
        TRY_CAST(trunc(year) AS INTEGER) AS year,
        coalesce(genres, '未知类型') AS genres,
        coalesce(countries, '未知国家') AS countries,
        coalesce(directors, '未知导演') AS directors,
        coalesce(summary, '暂无简介') AS summary)
    FROM {source}
    WHERE NOT isnan(year) AND NOT isnan(rating_score)"""


def union_sql(template: str, columns: tuple[str, ...] | list[str]) -> str:
    """Build a UNION ALL with one copy of `template` per column, substituting the column name for `{c}`."""
    return "\nUNION ALL\n".join(
        f"({template.replace('{c}', name)})" for name in columns
    )


GENRES_SQL = tags_sql("genres", "????", "未知类型")
COUNTRIES_SQL = tags_sql("countries")
DIRECTORS_SQL = tags_sql("directors", "未知导演")

SCORE_SCALE = 10**6
SCORE_UNITS_SQL = f"TRY_CAST(round(rating_score * {SCORE_SCALE}) AS HUGEINT)"
AVG_RATING_SQL = rounded_sql(
    f"sum({SCORE_UNITS_SQL})", f"count({SCORE_UNITS_SQL}) * {SCORE_SCALE}", 2
)
TOTAL_VOTES_SQL = "CAST(sum(rating_count) AS BIGINT)"

CATALOG_CTES = f"""
first_rows AS (
    SELECT * FROM raw_movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_no) = 1
),
cleaned AS ({complete_records_sql("first_rows")}),
identified AS (SELECT * FROM cleaned WHERE movie_id IS NOT NULL),
dated AS (SELECT *, CAST(floor(year / 10) * 10 AS BIGINT) AS decade FROM identified WHERE year IS NOT NULL)"""

IMPUTED_CTE = """
imputed AS (
    SELECT * REPLACE (
               TRY_CAST(trunc(coalesce(
                   if(isnan(year), NULL, year),
                   (SELECT quantile_disc(year, 0.5) FROM raw_movies WHERE NOT isnan(year))
               )) AS INTEGER) AS year),
           if(isnan(year), NULL, year) IS NULL AS year_imputed
    FROM raw_movies
    WHERE genres IS NOT NULL
)"""

UPDATE_CTES = f"""
latest AS (
    SELECT * FROM movie_updates
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, update_id DESC) = 1
),
current_movies AS ({complete_records_sql("latest")})"""
