"""JSON Lines exports for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from reelscope.functions.columns import as_column
from reelscope.storage.versions import VersionedFolder


def export_json_records(df: DataFrame, folder: str) -> str:
    """Publish `df` as a new JSON Lines version that supersedes the previous export, and return its path.

    Every object includes every column. JSON does not support NaN or infinity, so these are written as null.
    """
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    finite_exprs = {
        name: F.when(F.abs(as_column(name)) < float("inf"), as_column(name))
        for name in float_columns
    }
    with VersionedFolder(df.sparkSession, folder).new_version() as path:
        df.withColumns(finite_exprs).write.json(
            path, mode="append", ignoreNullFields=False
        )
    return path


def read_json_records(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the current export in `folder`. A malformed line raises an error instead of producing a row of nulls."""
    return spark.read.json(
        VersionedFolder(spark, folder).current_path(), schema, mode="FAILFAST"
    )
