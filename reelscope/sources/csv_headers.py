"""CSV header parsing and validation. Fields are read by position, so files read together must share a header."""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of one file under `path`, or an empty list if all files are empty."""
    first_row = _read_nonblank_lines(spark, path).head()
    return parse_header(first_row.value) if first_row else []


def parse_header(line: str) -> list[str]:
    return next(csv.reader([line]))


def validate_headers(
    spark: SparkSession, path: str | list[str], columns: Sequence[str]
) -> list[str]:
    """Return the distinct raw header lines. Raise ValueError unless each one lists `columns` in order."""
    first_line = F.min_by("value", "place").alias("header")
    headers_df = _read_nonblank_lines(spark, path).groupBy("file").agg(first_line)
    header_pattern = ",".join(
        f'(?:{re.escape(name)}|"{re.escape(name.replace('"', '""'))}")'
        for name in columns
    )
    # Group all invalid headers under a null key, so that only a few rows are collected to the driver.
    valid_header = F.when(
        F.col("header").rlike(rf"\A{header_pattern}\z"), F.col("header")
    )
    samples_by_header = dict(
        headers_df.groupBy(valid_header)
        .agg(F.min(F.struct("file", "header")))
        .collect()
    )
    if mismatch := samples_by_header.get(None):
        raise ValueError(
            f"Headers differ: {mismatch.file} has {mismatch.header!r} instead of {','.join(columns)!r}"
        )
    return list(samples_by_header)


def _read_nonblank_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    lines_df = spark.read.text(
        path if isinstance(path, list) else str(path), recursiveFileLookup=True
    )
    nonblank_df = lines_df.filter(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
    )
    return nonblank_df.withColumns(
        {"file": F.col("_metadata.file_path"), "place": F.monotonically_increasing_id()}
    )
