"""Top genres, directors and movies by unweighted score. Ties are always broken by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.exact import round_ratio
from reelscope.functions.missing import nan_to_null
from reelscope.functions.tags import TagField
from reelscope.operators.ordering import number_rows, top_k, top_n_per_group
from reelscope.operators.tags import explode_raw, explode_tags
from reelscope.plans.vocabulary import (
    DIRECTORS,
    GENRES,
    any_column_names,
    avg_rating,
    avg_rating_from_sum,
    movie_count,
    score_sum,
    total_rating_count,
)


@any_column_names
def tag_leaderboard(
    movies: DataFrame,
    field: TagField = GENRES,
    min_count: int = 100,
    k: int | None = 10,
) -> DataFrame:
    """Return the top-rated tags with at least `min_count` occurrences, along with their mean vote count."""
    mean_votes = round_ratio(F.sum("rating_count"), F.count("rating_count"), 0).alias(
        "avg_rating_count"
    )
    stats = (
        explode_tags(movies, field)
        .groupBy(field.name)
        .agg(movie_count(), score_sum(), mean_votes)
    )
    return top_k(
        _avg_rating_for_frequent_groups(stats, min_count),
        [F.desc("avg_rating"), field.name],
        k,
    )


@any_column_names
def creator_leaderboard(
    movies: DataFrame,
    field: TagField = DIRECTORS,
    min_count: int = 5,
    k: int | None = 10,
) -> DataFrame:
    """Return the top-rated creators with at least `min_count` credits. A shared credit counts in full for each."""
    stats = (
        explode_tags(movies, field)
        .groupBy(field.name)
        .agg(movie_count(), score_sum(), total_rating_count())
    )
    order = [F.desc("avg_rating"), F.desc("total_rating_count"), field.name]
    return top_k(_avg_rating_for_frequent_groups(stats, min_count), order, k)


@any_column_names
def tag_distribution(movies: DataFrame, field: TagField = GENRES) -> DataFrame:
    """Return the count and mean score of every raw token, to expose data quality issues in the field."""
    stats = (
        explode_raw(movies, field).groupBy(field.name).agg(movie_count(), avg_rating())
    )
    return stats.orderBy(F.desc("movie_count"), field.name)


@any_column_names
def top_rated(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` highest-scoring movies, regardless of vote count."""
    return top_k(
        movies.select("title", _score_or_null(movies), "year"), _ranking_order(), k
    )


@any_column_names
def top_items_per_tag(
    movies: DataFrame, field: TagField = GENRES, n: int = 3
) -> DataFrame:
    """Return the `n` highest-scoring rows for each raw token."""
    exploded = explode_raw(movies, field).select(
        field.name, "title", _score_or_null(movies), "year"
    )
    return top_n_per_group(exploded, [field.name], _ranking_order(), n).orderBy(
        field.name, "rank"
    )


def ranked_catalog(movies: DataFrame) -> DataFrame:
    """Return all movies sorted from best to worst, with the row number as `position`."""
    columns = ["movie_id", "title", "year", "rating_score"]
    return number_rows(movies.select(*columns), [*_ranking_order(), "movie_id"]).select(
        "position", *columns
    )


def _avg_rating_for_frequent_groups(groups: DataFrame, min_count: int) -> DataFrame:
    """Keep groups with at least `min_count` movies and replace `score_sum` with `avg_rating`.

    Filtering first skips the division for smaller groups.
    """
    columns = [
        avg_rating_from_sum() if name == "score_sum" else name
        for name in groups.columns
    ]
    return groups.filter(F.col("movie_count") >= min_count).select(*columns)


def _score_or_null(movies: DataFrame) -> Column:
    # Spark sorts NaN above every number, which would put unrated movies first.
    return nan_to_null(movies.schema["rating_score"]).alias("rating_score")


def _ranking_order() -> list[Column]:
    return [F.desc("rating_score"), F.desc("year"), F.asc("title")]
