"""Request log analyses for the catalog's web service. The log may contain duplicate visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.times import start_of_hour, start_of_minute
from reelscope.operators.ordering import number_rows
from reelscope.operators.sampling import uniform_points

COUNTER_ROUTE = "/api/counter"
DATA_ROUTE = "/api/data"


def is_successful_request(route: str) -> Column:
    """Return whether a request matches `route` exactly and has status 200. Never null."""
    return F.col("route").eqNullSafe(route) & F.col("status_code").eqNullSafe(200)


def is_server_error() -> Column:
    """Return whether a request has a 5xx status. A null status is not treated as an error."""
    return F.coalesce(F.col("status_code") >= 500, F.lit(False))


def visit_counter_values(visits: DataFrame) -> DataFrame:
    """Reconstruct the shared counter value returned for each successful counter request."""
    requests = (
        visits.filter(is_successful_request(COUNTER_ROUTE))
        .select("visit_id", "ts", "hostname")
        .distinct()
    )
    return number_rows(requests, ["ts", "visit_id"], "counter_value")


def data_request_points(visits: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Generate `n` uniform random points per successful data request. Deterministic for a given seed."""
    requests = (
        visits.filter(is_successful_request(DATA_ROUTE)).select("visit_id").distinct()
    )
    return uniform_points(requests, "visit_id", n, seed=seed)


def request_bursts(visits: DataFrame, min_per_minute: int = 5) -> DataFrame:
    """Find runs of consecutive minutes where a client reaches `min_per_minute` requests, e.g. load tests or bots.

    Requests are pre-aggregated by minute, so even the busiest client has only one row per minute.
    """
    burst_minutes = (
        visits.dropna(subset="client_id")
        .select("visit_id", "client_id", "ts", is_server_error().alias("failed"))
        .distinct()
        .groupBy("client_id", start_of_minute("ts").alias("minute"))
        .agg(F.count("*").alias("requests"), F.count_if("failed").alias("errors"))
        .filter(F.col("requests") >= min_per_minute)
    )
    # Gaps and islands: minute minus row number is constant within a run, so it serves as the run's key.
    row_number = F.row_number().over(Window.partitionBy("client_id").orderBy("minute"))
    return (
        burst_minutes.withColumn(
            "run", F.col("minute") - F.make_dt_interval(mins=row_number)
        )
        .groupBy("client_id", "run")
        .agg(
            F.min("minute").alias("started_at"),
            F.count("*").alias("minutes"),
            F.sum("requests").alias("request_count"),
            F.max("requests").alias("peak_per_minute"),
            F.sum("errors").alias("error_count"),
        )
        .drop("run")
    )


def host_load_balance(visits: DataFrame) -> DataFrame:
    """Return the hourly active host count and the ratio of the busiest host's load to the mean."""
    requests_per_host = (
        visits.dropna(subset="hostname")
        .groupBy(start_of_hour("ts").alias("hour_start"), "hostname")
        .agg(F.count_distinct("visit_id").alias("requests"))
    )
    return requests_per_host.groupBy("hour_start").agg(
        F.count("*").alias("host_count"),
        F.sum("requests").alias("request_count"),
        F.min(F.struct(-F.col("requests"), "hostname"))["hostname"].alias(
            "busiest_host"
        ),
        (F.max("requests") / F.avg("requests")).alias("imbalance"),
    )
