"""Readers for CSV with one record per line and backslash escapes inside quotes.

Lines are parsed independently, so files are splittable across tasks and a malformed line cannot affect other
lines. The trade-off is that a record containing a line break is read as two rows; `torn_records` reassembles those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.functions.text import strip_carriage_return
from reelscope.operators.column_types import apply_schema
from reelscope.sources.csv_files import (
    extract_leading_fields,
    expand_struct,
    text_schema,
)
from reelscope.sources.csv_headers import validate_headers, read_header

DIALECT = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN})?+[^,]*+'
# Matches a whole line whose last field has an unclosed quote; group 1 captures a dangling backslash.
UNCLOSED_QUOTE_PATTERN = rf'(?s)\A(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT_PATTERN}(\\?)\z'


def read_csv_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the files under `path`, which must share a header, as typed rows. Invalid numeric values become null.

    Without a schema, column names come from the header and types are inferred in an extra pass over all the data.
    """
    columns = schema.names if schema else read_header(spark, path)
    return apply_schema(
        read_line_records(spark, path, columns, validate_headers(spark, path, columns)),
        schema,
    )


def read_line_records(
    spark: SparkSession, path: str, columns: Sequence[str], headers: Sequence[str] = ()
) -> DataFrame:
    """Read one record per line from the files under `path`, with every field as a string."""
    # Lines end in LF or CRLF. By default Spark would also treat a lone CR within a line as a separator.
    lines_df = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    return parse_csv_lines(
        lines_df.select(strip_carriage_return("value").alias("line")),
        "line",
        columns,
        headers,
    )


def parse_csv_lines(
    lines_df: DataFrame,
    line_column: str,
    columns: Sequence[str],
    headers: Sequence[str] = (),
) -> DataFrame:
    """Replace `line_column` with its parsed fields as string columns.

    Skip blank lines and lines equal to one of `headers`, which defaults to the comma-separated column names.
    """
    records_df = lines_df.filter(
        (F.trim(line_column) != "")
        & ~F.col(line_column).isin(list(headers) or [",".join(columns)])
    )
    # Spark's parser corrupts the end of a field with an unclosed quote, so close the quote first.
    repaired_line = F.regexp_replace(
        extract_leading_fields(F.col(line_column), FIELD_PATTERN, len(columns)),
        UNCLOSED_QUOTE_PATTERN,
        '$0$1"',
    )
    other_columns = [name for name in lines_df.columns if name != line_column]
    return records_df.select(
        *other_columns,
        expand_struct(F.from_csv(repaired_line, text_schema(columns).toDDL(), DIALECT)),
    )


def find_header(lines_df: DataFrame, required_columns: Sequence[str]) -> str:
    """Return the first `line` by `line_no` that lists all `required_columns`, or else those names joined by commas."""
    names = F.split(F.translate("line", '"', ""), ",")
    is_header = F.col("line").contains(required_columns[0]) & (
        F.size(F.array_except(F.lit(list(required_columns)), names)) == 0
    )
    return lines_df.filter(is_header).agg(F.min_by("line", "line_no")).first()[
        0
    ] or ",".join(required_columns)
