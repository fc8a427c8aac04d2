"""Catalog trends by year and decade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.exact import add_sums
from reelscope.functions.numbers import bucket, ratio
from reelscope.functions.tags import TagField
from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import top_k, top_n_per_group
from reelscope.operators.tags import explode_distinct_tags, explode_pairs, explode_tags
from reelscope.plans.recipes import filter_valid_years
from reelscope.plans.vocabulary import (
    COUNTRIES,
    GENRES,
    any_column_names,
    avg_rating,
    avg_rating_from_sum,
    movie_count,
    score_sum,
    total_rating_count,
)
from reelscope.storage.scratch import checkpoint


@any_column_names
def year_trend(movies: DataFrame) -> DataFrame:
    """Return the movie count and mean score for each year in the data. Counts include rows without a score."""
    return movies.groupBy("year").agg(movie_count(), avg_rating()).orderBy("year")


@any_column_names
def recent_year_trend(
    movies: DataFrame, since: int = 1980, k: int | None = 20
) -> DataFrame:
    """Return the movie count, mean score and total votes for the latest `k` years from `since` onward."""
    recent_movies = movies.filter(F.col("year") >= since)
    yearly_stats = recent_movies.groupBy("year").agg(
        movie_count(), avg_rating(), total_rating_count()
    )
    return top_k(yearly_stats, [F.desc("year")], k)


@any_column_names
def top_tags_per_period(
    movies: DataFrame, field: TagField = GENRES, width: int = 10, n: int = 3
) -> DataFrame:
    """Return the `n` most frequent tags in each `width`-year period, with their mean scores."""
    period = bucket("year", width).alias("decade")
    tag_stats = (
        explode_tags(movies, field)
        .groupBy(period, field.name)
        .agg(movie_count(), avg_rating())
    )
    top_tags = top_n_per_group(
        tag_stats, ["decade"], [F.desc("movie_count"), field.name], n, "rn"
    )
    return top_tags.orderBy(F.desc("decade"), "rn")


def genre_share_trend(movies: DataFrame) -> DataFrame:
    """Return each genre's yearly share of movies, previous-year share and five-year rolling mean score.

    `previous_share` is 0 if the previous year has movies but none in the genre, and null if it has no movies.
    """
    aggregates = checkpoint(
        explode_distinct_tags(filter_valid_years(movies), GENRES, with_all=True)
        .groupBy("genre", F.col("year").cast("bigint").alias("year"))
        .agg(movie_count(), F.sum("rating_score").alias("score_sum"))
    )
    totals = aggregates.filter(F.col("genre").isNull()).select("year", "movie_count")
    genres = aggregates.filter(F.col("genre").isNotNull())
    genres = join_lookup(genres, totals.toDF("year", "year_count"), ["year"])
    genres = join_lookup(
        genres,
        totals.withColumn("year", F.col("year") + 1).toDF("year", "previous_count"),
        ["year"],
    )

    genre_window = Window.partitionBy("genre").orderBy("year")
    previous_year_window = genre_window.rangeBetween(-1, -1)
    five_year_window = genre_window.rangeBetween(-4, 0)
    previous_genre_count = F.coalesce(
        F.sum("movie_count").over(previous_year_window), F.lit(0)
    )
    five_year_rating = ratio(
        F.sum("score_sum").over(five_year_window),
        F.sum("movie_count").over(five_year_window),
    )
    return genres.select(
        "genre",
        F.col("year").cast("int"),
        "movie_count",
        ratio("movie_count", "year_count").alias("share"),
        ratio(previous_genre_count, "previous_count").alias("previous_share"),
        five_year_rating.alias("five_year_rating"),
    )


def catalog_cube(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, mean score and votes by decade, country and genre. Null marks a subtotal.

    A plain CUBE over bridge rows would count a movie once per tag in each subtotal. Instead, each
    movie gets an extra null tag in both fields. A movie belongs to only one decade, so decades are
    rolled up afterwards from the aggregates.
    """
    aggregates = (
        explode_pairs(filter_valid_years(movies), COUNTRIES, GENRES, with_all=True)
        .groupBy("decade", "country", "genre")
        .agg(movie_count(), score_sum(), total_rating_count())
    )
    return (
        aggregates.withColumn("decade", F.explode(F.array("decade", F.lit(None))))
        .groupBy("decade", "country", "genre")
        .agg(
            F.sum("movie_count").alias("movie_count"),
            add_sums("score_sum").alias("score_sum"),
            F.sum("total_rating_count").alias("total_rating_count"),
        )
        .select(
            "decade",
            "country",
            "genre",
            "movie_count",
            avg_rating_from_sum(),
            "total_rating_count",
        )
    )
