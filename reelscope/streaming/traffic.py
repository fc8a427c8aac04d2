"""Counters over the web service's request stream. Each visit is counted exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.times import start_of_hour
from reelscope.plans.traffic import (
    COUNTER_ROUTE,
    is_successful_request,
    is_server_error,
)
from reelscope.streaming.job import StreamJob, deduplicate_stream
from reelscope.streaming.tables import RunningTotals

# Number of salt values used to spread one client's visits in one hour across tasks.
NUM_SALT_BUCKETS = 64


class VisitCounter(StreamJob):
    """The site-wide visit count and the timestamp of the latest counted visit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "visit_count bigint, last_visit_at timestamp_ntz"
        self.totals = RunningTotals(
            spark, self.path("counter"), schema, [], {"last_visit_at": F.max}
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.filter(is_successful_request(COUNTER_ROUTE)).select(
                "visit_id", "ts"
            ),
            "visit_id",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increment = batch_df.agg(
            F.count("*").alias("visit_count"), F.max("ts").alias("last_visit_at")
        )
        self.totals.add(increment, batch_id)

    def read(self) -> DataFrame:
        visit_count = F.coalesce(F.max("visit_count"), F.lit(0)).alias("visit_count")
        return self.totals.read().agg(
            visit_count, F.max("last_visit_at").alias("last_visit_at")
        )


class RequestCounts(StreamJob):
    """Request and server error counts per host and route. Use `totals.changed_since` for a batch's changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "hostname string, route string, request_count bigint, error_count bigint"
        )
        self.totals = RunningTotals(
            spark, self.path("counts"), schema, ["hostname", "route"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = stream.select(
            "visit_id", "hostname", "route", is_server_error().alias("failed")
        )
        return deduplicate_stream(requests, "visit_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("hostname", "route").agg(
            F.count("*").alias("request_count"),
            F.count_if("failed").alias("error_count"),
        )
        self.totals.add(increments, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class HourlyVisits(StreamJob):
    """Requests, counter hits and the exact distinct client count per hour of event time.

    Each visit is exploded into two events: a request, and the client's activity in that hour. Once both
    are deduplicated, distinct clients can be summed like requests. Events are first deduplicated within
    `NUM_SALT_BUCKETS` salt buckets, so that a high-volume client does not skew a single task.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "hour_start timestamp_ntz, request_count bigint, counter_hits bigint, client_count bigint"
        self.totals = RunningTotals(spark, self.path("hours"), schema, ["hour_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        kind = F.when(is_successful_request(COUNTER_ROUTE), "hit").otherwise("other")
        request = F.struct(kind.alias("kind"), F.col("visit_id").alias("id"))
        client = F.struct(F.lit("client").alias("kind"), F.col("client_id").alias("id"))
        salt = F.pmod(F.hash("visit_id"), F.lit(NUM_SALT_BUCKETS)).alias("lane")
        events = stream.select(
            start_of_hour("ts").alias("hour_start"),
            salt,
            F.inline(F.array(request, client)),
        )
        keys = ["hour_start", "kind", "id"]
        return deduplicate_stream(
            deduplicate_stream(events.filter(F.col("id").isNotNull()), *keys, "lane"),
            *keys
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("hour_start").agg(
            F.count_if(F.col("kind") != "client").alias("request_count"),
            F.count_if(F.col("kind") == "hit").alias("counter_hits"),
            F.count_if(F.col("kind") == "client").alias("client_count"),
        )
        self.totals.add(increments, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()
