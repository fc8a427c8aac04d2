"""Shared column definitions, placeholder values and aggregate expressions for the catalog."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import as_column
from reelscope.functions.exact import decimal_mean, decimal_sum, mean_from_sum
from reelscope.functions.tags import TagField
from reelscope.sources.tables import MOVIE_SCHEMA

# The catalog's placeholders for a missing genre, country, director or summary, and the
# junk genre value produced by an encoding error.
UNKNOWN_GENRE = "未知类型"
UNKNOWN_COUNTRY = "未知国家"
UNKNOWN_DIRECTOR = "未知导演"
NO_SUMMARY = "暂无简介"
JUNK_GENRE = "????"

GENRES = TagField("genres", "genre", exclude=(UNKNOWN_GENRE, JUNK_GENRE))
DIRECTORS = TagField("directors", "director", exclude=(UNKNOWN_DIRECTOR,))
# Most reports keep the unknown country as its own group so that its movies are included in the totals.
COUNTRIES = TagField("countries", "country")
KNOWN_COUNTRIES = TagField("countries", "country", exclude=(UNKNOWN_COUNTRY,))

MOVIE_COLUMNS = tuple(MOVIE_SCHEMA.names)
CONTENT_COLUMNS = tuple(name for name in MOVIE_COLUMNS if name != "movie_id")
NUMERIC_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")


def any_column_names(analysis: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an analysis accept column mappings for other schemas, e.g. `year_trend(books, rating_score="stars")`."""

    @functools.wraps(analysis)
    def wrapper(movies: DataFrame, *args, **kwargs) -> DataFrame:
        column_mapping = {
            name: as_column(kwargs.pop(name))
            for name in MOVIE_COLUMNS
            if name in kwargs
        }
        return analysis(
            movies.withColumns(column_mapping) if column_mapping else movies,
            *args,
            **kwargs
        )

    return wrapper


def movie_count() -> Column:
    return F.count("*").alias("movie_count")


# The exact aggregate expressions are cached because building them takes hundreds of JVM calls.
@functools.cache
def avg_rating() -> Column:
    """Return the exact mean score, rounded half up to two decimal places."""
    return decimal_mean("rating_score").alias("avg_rating")


def total_rating_count() -> Column:
    return F.sum("rating_count").alias("total_rating_count")


@functools.cache
def score_sum() -> Column:
    """Return the exact sum and count of scores, for computing means from partial aggregates."""
    return decimal_sum("rating_score").alias("score_sum")


@functools.cache
def avg_rating_from_sum() -> Column:
    """Compute `avg_rating` from the `score_sum` column."""
    return mean_from_sum("score_sum").alias("avg_rating")
