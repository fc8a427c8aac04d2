"""Streaming jobs that process each movie fetch exactly once, even if a later fetch supersedes it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelscope.functions.missing import is_missing
from reelscope.functions.numbers import ratio
from reelscope.functions.scores import bayesian_average
from reelscope.operators.joins import attach_global_stats
from reelscope.operators.profiling import profile_columns
from reelscope.plans.recipes import clean_by_dropping, filter_has_votes
from reelscope.plans.vocabulary import MOVIE_COLUMNS
from reelscope.plans.weighted import rating_prior
from reelscope.sources.tables import MOVIE_UPDATE_SCHEMA
from reelscope.storage.scratch import checkpoint
from reelscope.storage.versions import VersionedTable
from reelscope.streaming.job import StreamJob, deduplicate_stream
from reelscope.streaming.tables import RETAINED_VERSIONS, MAX_PARTS, RunningTotals

SCORED_COLUMNS = ("update_id", "movie_id", "fetched_at", "rating_score", "rating_count")


class WeightedScores(StreamJob):
    """The Bayesian weighted score of each fetch that has a score and votes, computed from a stored prior."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = StructType([MOVIE_UPDATE_SCHEMA[name] for name in SCORED_COLUMNS]).add(
            "weighted_score", "double"
        )
        self.scores = VersionedTable(spark, self.path("scores"), schema)
        self.prior = VersionedTable(
            spark, self.path("prior"), StructType.fromDDL("c double, m bigint")
        )

    def needs_export(self) -> bool:
        return not self.prior.latest()

    def load_export(self, raw_df: DataFrame) -> None:
        """Compute the prior (`c`, `m`) from a full export. Later calls are no-ops, so scores stay comparable."""
        if self.needs_export():
            movies = checkpoint(
                clean_by_dropping(raw_df).select("rating_score", "rating_count")
            )
            self.prior.replace(rating_prior(movies))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_has_votes(stream)
            .dropna(subset="rating_score")
            .select(*SCORED_COLUMNS),
            "update_id",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        weighted_score = bayesian_average("rating_score", "rating_count", "m", "c")
        scored_df = attach_global_stats(batch_df, self.prior.read()).withColumn(
            "weighted_score", weighted_score
        )
        self.scores.append(scored_df, batch_id)
        if parts := self.scores.parts_to_compact(MAX_PARTS):
            self.scores.replace(
                self.scores.read_versions(parts).hint("rebalance"),
                parts[-1].number,
                parts[0].first,
            )
            self.scores.prune(RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        return self.scores.read()


class DailyMissingProfile(StreamJob):
    """The missing-value ratio per fetch date and column, used to detect a broken crawler."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "fetch_date date, column_name string, row_count bigint, missing_count bigint"
        self.totals = RunningTotals(
            spark, self.path("days"), schema, ["fetch_date", "column_name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        missing_flags = [
            is_missing(stream.schema[name]).alias(name) for name in MOVIE_COLUMNS
        ]
        fetch_date = F.col("fetched_at").cast("date").alias("fetch_date")
        return deduplicate_stream(
            stream.select("update_id", fetch_date, *missing_flags), "update_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_metrics(field: StructField) -> dict[str, Column]:
            return {"row_count": F.count("*"), "missing_count": F.count_if(field.name)}

        self.totals.add(
            profile_columns(batch_df, build_metrics, MOVIE_COLUMNS, by=["fetch_date"]),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.totals.read().withColumn(
            "missing_ratio", ratio("missing_count", "row_count")
        )
