"""The two cleaning recipes and the derived catalog views used as inputs to analyses.

*Dropping* deduplicates by movie ID and then drops rows with a missing year or score. *Imputing*
keeps duplicates, fills missing years with the median and drops only rows without genres.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.missing import nan_to_null
from reelscope.functions.numbers import bucket
from reelscope.operators.cleaning import drop_and_fill, impute, truncated_median
from reelscope.operators.duplicates import dedup_by_key
from reelscope.operators.tags import explode_tags
from reelscope.plans.vocabulary import (
    DIRECTORS,
    GENRES,
    NO_SUMMARY,
    UNKNOWN_COUNTRY,
    UNKNOWN_DIRECTOR,
    UNKNOWN_GENRE,
)

REQUIRED_COLUMNS = ("year", "rating_score")
PLACEHOLDERS = {
    "genres": UNKNOWN_GENRE,
    "countries": UNKNOWN_COUNTRY,
    "directors": UNKNOWN_DIRECTOR,
    "summary": NO_SUMMARY,
}
CLEAN_TYPES = {
    "year": "int",
    "rating_score": "double",
    "rating_count": "bigint",
    "collect_count": "bigint",
}
BRIDGE_COLUMNS = ("movie_id", "title", "year", "rating_score", "rating_count")


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null `movie_id`."""
    return df.filter(F.col("movie_id").isNotNull())


def deduplicate_movies(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per movie, ordered by `row_no` if present, otherwise by file path and position.

    All rows with a null ID are treated as one movie.
    """
    if "row_no" in raw_df.columns:
        return dedup_by_key(raw_df, ["movie_id"], ["row_no"])
    order_columns = {"_file": F.input_file_name(), "_split": F.input_file_block_start()}
    order_columns["row_no"] = F.monotonically_increasing_id()
    return dedup_by_key(
        raw_df.withColumns(order_columns), ["movie_id"], list(order_columns)
    ).drop("_file", "_split")


def is_complete(df: DataFrame) -> Column:
    """Return whether a row has the year and score required by the dropping recipe."""
    year, score = (nan_to_null(df.schema[name]) for name in REQUIRED_COLUMNS)
    return year.isNotNull() & score.isNotNull()


def clean_records(df: DataFrame) -> DataFrame:
    """Drop incomplete rows, fill null strings with placeholders and cast numeric columns to their final types."""
    fill_values = {
        name: value for name, value in PLACEHOLDERS.items() if name in df.columns
    }
    column_types = {
        name: value for name, value in CLEAN_TYPES.items() if name in df.columns
    }
    return drop_and_fill(df, REQUIRED_COLUMNS, fill_values, column_types)


def clean_by_dropping(raw_df: DataFrame) -> DataFrame:
    """Return one complete row per movie. A movie is dropped if its first row is incomplete."""
    return clean_records(deduplicate_movies(raw_df))


def clean_by_imputing(raw_df: DataFrame, relative_error: float = 0) -> DataFrame:
    """Keep rows with genres and fill missing years with the median of all raw years, flagged as `year_imputed`."""
    return clean_with_fill_year(
        raw_df, truncated_median(raw_df, "year", relative_error)
    )


def clean_with_fill_year(raw_df: DataFrame, fill_year: float | None) -> DataFrame:
    """Apply the imputing recipe with a precomputed median year."""
    return drop_and_fill(
        impute(raw_df, "year", fill_year), ["genres"], {}, {"year": "int"}
    )


def with_decade(movies: DataFrame) -> DataFrame:
    return movies.withColumn("decade", bucket("year", 10))


def filter_valid_years(movies: DataFrame) -> DataFrame:
    """Keep movies whose year is non-null after the integer cast, and add a `decade` column."""
    return with_decade(movies.filter(F.col("year").isNotNull()))


def filter_has_votes(movies: DataFrame) -> DataFrame:
    """Keep movies with at least one vote."""
    return movies.filter(F.col("rating_count") > 0)


def movie_genres(movies: DataFrame) -> DataFrame:
    """Build the genre bridge table, with one row per genre occurrence."""
    return explode_tags(movies, GENRES).select(
        *BRIDGE_COLUMNS, "collect_count", "genre"
    )


def movie_directors(movies: DataFrame) -> DataFrame:
    """Build the director bridge table, with one row per director credit."""
    return explode_tags(movies, DIRECTORS).select(*BRIDGE_COLUMNS, "director")


def catalog_tables(movies: DataFrame) -> dict[str, DataFrame]:
    """Return the cleaned movies and both bridge tables, keyed by public table name."""
    return {
        "movies": movies,
        "movie_genres": movie_genres(movies),
        "movie_directors": movie_directors(movies),
    }
