"""Incrementally maintained aggregates over the latest record of each movie.

An update replaces a movie's record, so the old record's contribution has to be retracted. Each job
stores the columns it needs from every movie's latest record, and applies each batch's delta to its
totals. Scores are summed as decimals, so retractions leave no floating-point error.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.functions.exact import SUM_TYPE, add_sums, decimal_sum
from reelscope.operators.ordering import number_rows
from reelscope.operators.tags import explode_pairs, explode_tags
from reelscope.plans.changes import latest_first_order
from reelscope.plans.lift import COUNTRY_BY_GENRE
from reelscope.plans.recipes import (
    REQUIRED_COLUMNS,
    clean_records,
    filter_valid_years,
    drop_null_ids,
)
from reelscope.plans.vocabulary import COUNTRIES, GENRES, avg_rating_from_sum
from reelscope.sources.tables import MOVIE_UPDATE_SCHEMA
from reelscope.storage.versions import VersionedTable
from reelscope.streaming.catalog import export_as_updates
from reelscope.streaming.job import MergeJob
from reelscope.streaming.tables import RETAINED_VERSIONS, KeyedTable, RunningTotals


class MovieAggregate(MergeJob):
    """Running totals over the latest record of each movie, excluding incomplete records.

    The totals use the version number of the movie table they reflect. If a run stops between the two
    writes, the next batch brings the totals back in sync.
    """

    movie_columns: tuple[str, ...]
    totals_schema: str
    totals_keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        column_names = (
            "movie_id",
            "fetched_at",
            "update_id",
            *REQUIRED_COLUMNS,
            *self.movie_columns,
        )
        schema = StructType([MOVIE_UPDATE_SCHEMA[name] for name in column_names])
        self.movies = KeyedTable(
            spark, self.path("movies"), schema, "movie_id", latest_first_order()
        )
        agg_overrides = {"score_sum": add_sums}
        self.totals = RunningTotals(
            spark,
            self.path("totals"),
            self.totals_schema,
            self.totals_keys,
            agg_overrides,
        )

    @abstractmethod
    def increments(self, changes: DataFrame) -> DataFrame:
        """Aggregate cleaned change records into increments, weighting each record by its `sign`."""

    def merge(self, df: DataFrame) -> None:
        self.movies.merge(drop_null_ids(df))
        self.refresh()
        self.movies.compact_if_due()

    def refresh(self) -> None:
        changes = self.movies.changes(since=self.totals.files.latest_number())
        self.totals.add(
            self.increments(clean_records(changes)), self.movies.files.latest_number()
        )


class YearTotals(MovieAggregate):
    """Movie count, mean score and votes per year, plus the count in the initial export (`old_count`)."""

    movie_columns = ("rating_count",)
    totals_keys = ("year",)
    totals_schema = (
        f"year int, old_count bigint, movie_count bigint, score_sum {SUM_TYPE}, "
        "vote_sum bigint, movies_with_votes bigint"
    )

    def needs_export(self) -> bool:
        return not self.totals.files.latest()

    def load_export(self, raw_df: DataFrame) -> None:
        """Initialize the totals from a full export. Call this before any update; later calls are no-ops."""
        if not self.needs_export():
            return
        self.movies.load(export_as_updates(raw_df))
        year_totals = self.increments(
            clean_records(self.movies.read().withColumn("sign", F.lit(1)))
        )
        self.totals.add(
            year_totals.withColumn("old_count", F.col("movie_count")),
            self.movies.files.latest_number(),
        )

    def increments(self, changes: DataFrame) -> DataFrame:
        return (
            filter_valid_years(changes)
            .groupBy("year")
            .agg(
                F.lit(0).alias("old_count"),
                F.sum("sign").alias("movie_count"),
                decimal_sum("rating_score", "sign").alias("score_sum"),
                F.sum(F.col("sign") * F.col("rating_count")).alias("vote_sum"),
                F.sum(F.when(F.col("rating_count").isNotNull(), F.col("sign"))).alias(
                    "movies_with_votes"
                ),
            )
        )

    def read(self) -> DataFrame:
        year_totals = self.totals.read().filter(
            (F.col("old_count") > 0) | (F.col("movie_count") > 0)
        )
        total_votes = F.when(F.col("movies_with_votes") > 0, F.col("vote_sum")).alias(
            "total_rating_count"
        )
        return year_totals.select(
            "year", "old_count", "movie_count", avg_rating_from_sum(), total_votes
        )


class PublishedAggregate(MovieAggregate):
    """An aggregate that materializes a report for dashboards after every batch."""

    report_schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.published = VersionedTable(
            spark, self.path("report"), StructType.fromDDL(self.report_schema)
        )

    @abstractmethod
    def report(self, totals: DataFrame) -> DataFrame:
        """Build the report to publish from the totals."""

    def refresh(self) -> None:
        super().refresh()
        self.published.replace(self.report(self.totals.read()))
        self.published.prune(RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        return self.published.read()


class GenreLeaderboard(PublishedAggregate):
    """Movie count and mean score per genre, with a `rank` for genres whose count is at least `min_count`."""

    movie_columns = ("genres",)
    totals_keys = ("genre",)
    totals_schema = f"genre string, movie_count bigint, score_sum {SUM_TYPE}"
    report_schema = "genre string, movie_count bigint, avg_rating double, rank int"

    def __init__(self, spark: SparkSession, folder: str, min_count: int = 100) -> None:
        super().__init__(spark, folder)
        self.min_count = min_count

    def increments(self, changes: DataFrame) -> DataFrame:
        return (
            explode_tags(changes, GENRES)
            .groupBy("genre")
            .agg(
                F.sum("sign").alias("movie_count"),
                decimal_sum("rating_score", "sign").alias("score_sum"),
            )
        )

    def report(self, totals: DataFrame) -> DataFrame:
        genres = totals.filter(F.col("movie_count") > 0).select(
            "genre", "movie_count", avg_rating_from_sum()
        )
        meets_min_count = F.col("movie_count") >= self.min_count
        ranked_df = number_rows(
            genres, [meets_min_count.desc(), F.desc("avg_rating"), "genre"], "rank"
        )
        return ranked_df.withColumn("rank", F.when(meets_min_count, F.col("rank")))


class CountryGenreLift(PublishedAggregate):
    """Co-occurrence count and lift for each country-genre pair with at least one movie."""

    movie_columns = ("genres", "countries")
    totals_keys = ("country", "genre")
    totals_schema = "country string, genre string, cnt bigint"
    report_schema = "country string, genre string, cnt bigint, lift double"

    def increments(self, changes: DataFrame) -> DataFrame:
        pairs = explode_pairs(changes, COUNTRIES, GENRES)
        return pairs.groupBy("country", "genre").agg(F.sum("sign").alias("cnt"))

    def report(self, totals: DataFrame) -> DataFrame:
        pair_counts = COUNTRY_BY_GENRE.with_totals(totals.filter(F.col("cnt") > 0))
        return pair_counts.withColumns(COUNTRY_BY_GENRE.lift_columns())
