"""Schemas and batch and streaming readers for the catalog's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reelscope.storage import files
from reelscope.storage.versions import VersionedFolder

BYTES_PER_BATCH = 16 * 2**30
# By default a file stream silently skips files that are a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_MOVIE_TYPES = {
    "movie_id": LongType(),
    "title": StringType(),
    "year": DoubleType(),
    "rating_score": DoubleType(),
    "rating_count": LongType(),
    "collect_count": LongType(),
    "genres": StringType(),
    "countries": StringType(),
    "directors": StringType(),
    "summary": StringType(),
}

MOVIE_SCHEMA = _build_schema(**_MOVIE_TYPES)
RAW_MOVIE_SCHEMA = _build_schema(row_no=LongType(), **_MOVIE_TYPES)
MOVIE_UPDATE_SCHEMA = _build_schema(
    update_id=LongType(), fetched_at=TimestampNTZType(), **_MOVIE_TYPES
)
MOVIE_FILE_SCHEMA = _build_schema(
    file_id=LongType(), file_name=StringType(), content=StringType()
)
MOVIE_LINE_SCHEMA = _build_schema(line_no=LongType(), line=StringType())
VISIT_SCHEMA = _build_schema(
    visit_id=LongType(),
    ts=TimestampNTZType(),
    client_id=LongType(),
    route=StringType(),
    hostname=StringType(),
    status_code=IntegerType(),
)

TABLE_SCHEMAS = {
    "raw_movies": RAW_MOVIE_SCHEMA,
    "movie_updates": MOVIE_UPDATE_SCHEMA,
    "movie_files": MOVIE_FILE_SCHEMA,
    "movie_lines": MOVIE_LINE_SCHEMA,
    "visits": VISIT_SCHEMA,
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, as_stored: bool = False
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` (file or folder) with its declared schema, or the stored one if `as_stored`.

    With the declared schema, columns missing from the files are read as null. If `data_dir` is the output of a
    job that published the table, its current version is read.
    """
    path = files.join(data_dir, f"{table_name}.parquet")
    if not files.exists(spark, path) and (
        versions := VersionedFolder(spark, data_dir).live()
    ):
        path = files.join(versions[-1].path, f"{table_name}.parquet")
    reader = spark.read if as_stored else spark.read.schema(TABLE_SCHEMAS[table_name])
    return reader.parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, including files that are added later."""
    # The file source rejects a path that names a single file, but accepts a glob that matches one.
    pattern = files.join(files.escape_glob(data_dir), f"{{{table_name}.parquet}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(pattern)
