"""JSON export queries. Each query writes its export, reads it back and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans.traffic import data_request_points
from reelscope.queries.inputs import raw_movies
from reelscope.sources import json_records
from reelscope.sources.tables import read_table
from reelscope.storage.scratch import create_scratch_folder


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw movies as JSON records. NaN and infinities become null; all other values are preserved."""
    return _round_trip_json(raw_movies(spark, data_dir))


EXPORT_JSON_RECORDS_SQL = """
SELECT * REPLACE (if(isfinite(year), year, NULL) AS year,
                  if(isfinite(rating_score), rating_score, NULL) AS rating_score)
FROM raw_movies"""


def uniform_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five random points per successful data request and export them as JSON records."""
    return _round_trip_json(data_request_points(read_table(spark, data_dir, "visits")))


def _round_trip_json(df: DataFrame) -> DataFrame:
    scratch_dir = create_scratch_folder(df.sparkSession, "json")
    json_records.export_json_records(df, scratch_dir)
    return json_records.read_json_records(df.sparkSession, scratch_dir, df.schema)
