"""Batch and streaming queries on the request log. Streaming queries return their output table once caught up."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans import traffic
from reelscope.sources.tables import read_table, stream_table
from reelscope.storage.scratch import create_scratch_folder
from reelscope.streaming.traffic import HourlyVisits, RequestCounts, VisitCounter

_VISITS = "(SELECT DISTINCT * FROM visits)"
_COUNTED = "route = '/api/counter' AND status_code = 200"


def visit_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the site-wide visit counter from the request stream."""
    job = VisitCounter(spark, create_scratch_folder(spark, "visit-counter"))
    return job.run(stream_table(spark, data_dir, "visits"))


VISIT_COUNTER_JOB_SQL = f"SELECT count(*) AS visit_count, max(ts) AS last_visit_at FROM {_VISITS} WHERE {_COUNTED}"


def visit_counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the counter value shown for each visit from the request log."""
    return traffic.visit_counter_values(read_table(spark, data_dir, "visits"))


VISIT_COUNTER_VALUES_SQL = f"""
SELECT visit_id, ts, hostname, row_number() OVER (ORDER BY ts, visit_id) AS counter_value
FROM {_VISITS} WHERE {_COUNTED}"""


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of requests and server errors per host and route."""
    job = RequestCounts(spark, create_scratch_folder(spark, "request-counts"))
    return job.run(stream_table(spark, data_dir, "visits"))


RUNNING_COUNT_SQL = f"""
SELECT hostname, route, count(*) AS request_count, count(*) FILTER (status_code >= 500) AS error_count
FROM {_VISITS} GROUP BY hostname, route"""


def stream_hourly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, counter hits and distinct clients per hour, updating the counts as late events arrive."""
    job = HourlyVisits(spark, create_scratch_folder(spark, "hourly-visits"))
    return job.run(stream_table(spark, data_dir, "visits"))


STREAM_HOURLY_VISITS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS request_count,
       count(*) FILTER ({_COUNTED}) AS counter_hits, count(DISTINCT client_id) AS client_count
FROM {_VISITS} GROUP BY hour_start"""


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-client request bursts and return their start time, duration, peak rate and error count."""
    return traffic.request_bursts(read_table(spark, data_dir, "visits"))


REQUEST_BURSTS_SQL = f"""
WITH busy AS (
    SELECT client_id, date_trunc('minute', ts) AS m, count(*) AS n, count(*) FILTER (status_code >= 500) AS errors,
           m - INTERVAL 1 MINUTE IS DISTINCT FROM lag(m) OVER (PARTITION BY client_id ORDER BY m) AS starts
    FROM {_VISITS} WHERE client_id IS NOT NULL GROUP BY client_id, m HAVING n >= 5
)
SELECT client_id, started_at, count(*) AS minutes, CAST(sum(n) AS BIGINT) AS request_count,
       max(n) AS peak_per_minute, CAST(sum(errors) AS BIGINT) AS error_count
FROM (SELECT *, max(m) FILTER (starts) OVER (PARTITION BY client_id ORDER BY m) AS started_at FROM busy)
GROUP BY client_id, started_at"""


def host_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active hosts and their load imbalance per hour."""
    return traffic.host_load_balance(read_table(spark, data_dir, "visits"))


HOST_LOAD_BALANCE_SQL = f"""
SELECT hour_start, count(*) AS host_count, CAST(sum(n) AS BIGINT) AS request_count,
       first(hostname ORDER BY n DESC, hostname) AS busiest_host, max(n) / avg(n) AS imbalance
FROM (SELECT date_trunc('hour', ts) AS hour_start, hostname, count(*) AS n
      FROM {_VISITS} WHERE hostname IS NOT NULL GROUP BY ALL)
GROUP BY hour_start"""
