"""Readers for RFC 4180 CSV, where quoted fields may contain commas, doubled quotes and line breaks.

Files are first read as *records*: every field is a string, or null if empty or missing. Numeric casts happen
in a second step, so that profiling and quarantine still have access to the raw values. Each file is read
by a single task regardless of size, so parallelism is limited by the number of files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelscope.functions.columns import as_column
from reelscope.functions.text import strip_carriage_return
from reelscope.operators.column_types import apply_schema
from reelscope.operators.joins import join_lookup
from reelscope.operators.ordering import ROW_BITS, number_rows
from reelscope.sources.csv_headers import validate_headers, read_header
from reelscope.sources.tables import BYTES_PER_BATCH, MAX_FILE_AGE
from reelscope.storage.scratch import materialize_to_scratch

# Holds the raw text of a record with too few or too many fields; null otherwise.
MALFORMED_COLUMN = "malformed_record"
FILE_NAME_COLUMN = "file_name"

DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FILE_OPTIONS = {
    **DIALECT,
    "header": "true",
    "multiLine": "true",
    "recursiveFileLookup": "true",
    # When auto-detecting line endings, Spark merges records in files that mix LF and CRLF, and rewrites CRLF
    # inside quoted text. Splitting on LF leaves a trailing CR instead, which `_clean_scanned_records` removes.
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "_text",
    # The parser preallocates a slot for each possible field in a record; the default limit is only 20,480.
    "maxColumns": str(2**20),
}
FIELD_PATTERN = r'(?:"[^"]*+"?+)*+[^,]*+'
# Matches one record: quoted and unquoted segments, up to a line break outside quotes.
RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_csv_multiline(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the files under `path` as typed rows. Invalid numeric values become null.

    Without a schema, column names come from the header and types are inferred in an extra pass over all the data.
    """
    columns = schema.names if schema else read_header(spark, path)
    return apply_schema(read_csv_records(spark, path, columns), schema)


def read_csv_records(
    spark: SparkSession, path: str, columns: Sequence[str], provenance: bool = False
) -> DataFrame:
    """Read records under `path`; headers must match `columns`. `provenance` adds MALFORMED_COLUMN and FILE_NAME_COLUMN."""
    validate_headers(spark, path, columns)
    records_df = _clean_scanned_records(
        spark.read.schema(_scan_schema(columns)).options(**FILE_OPTIONS).csv(str(path)),
        columns,
    )
    return (
        records_df
        if provenance
        else records_df.drop(MALFORMED_COLUMN, FILE_NAME_COLUMN)
    )


def read_numbered_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    output_column: str = "row_no",
) -> DataFrame:
    """Read records and add non-consecutive row numbers, ordered by file path and then by position in the file."""
    listing_df = spark.read.format("binaryFile").load(
        str(path), recursiveFileLookup=True
    )
    paths_df = number_rows(
        listing_df.select(F.col("_metadata.file_path").alias(FILE_NAME_COLUMN)),
        [FILE_NAME_COLUMN],
        "_file_no",
    )
    records_df = read_csv_records(spark, path, columns, provenance=True).withColumn(
        output_column, F.monotonically_increasing_id()
    )
    row_number = F.shiftleft("_file_no", ROW_BITS) + F.col(output_column) % 2**ROW_BITS
    numbered_df = join_lookup(
        records_df, materialize_to_scratch(paths_df), [FILE_NAME_COLUMN]
    ).withColumn(output_column, row_number)
    return numbered_df.drop("_file_no", MALFORMED_COLUMN, FILE_NAME_COLUMN)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream typed rows from the files in a landing folder, adding FILE_NAME_COLUMN. Headers are not validated."""
    reader = spark.readStream.schema(_scan_schema(schema.names)).options(**FILE_OPTIONS)
    reader = reader.options(maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE)
    return apply_schema(
        _clean_scanned_records(reader.csv(str(path)), schema.names).drop(
            MALFORMED_COLUMN
        ),
        schema,
    )


def parse_csv_texts(
    files_df: DataFrame, content_column: str, columns: Sequence[str]
) -> DataFrame:
    """Parse the whole CSV files in `content_column` into records, keeping other columns and adding MALFORMED_COLUMN."""
    other_columns = [name for name in files_df.columns if name != content_column]
    raw_text = F.col("_text")
    records_df = files_df.select(
        *other_columns,
        F.posexplode(
            F.regexp_extract_all(content_column, F.lit(RECORD_PATTERN), 0)
        ).alias("_n", "_text"),
    )
    fields = expand_struct(_parse_record(raw_text, columns))
    return records_df.filter(F.col("_n") > 0).select(
        *other_columns,
        fields,
        _record_if_malformed(raw_text, columns).alias(MALFORMED_COLUMN),
    )


def extract_leading_fields(
    record: Column, field_pattern: str, num_fields: int
) -> Column:
    """Truncate a record to its first `num_fields` fields, so that extra fields never reach the parser."""
    return F.regexp_extract(
        record, rf"(?s)\A{field_pattern}(?:,{field_pattern}){{0,{num_fields - 1}}}+", 0
    )


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. Using a generator stops the optimizer from duplicating the parse in every filter."""
    return F.inline(F.array(struct))


def _parse_record(record: Column, columns: Sequence[str]) -> Column:
    return F.from_csv(
        extract_leading_fields(record, FIELD_PATTERN, len(columns)),
        text_schema(columns).toDDL(),
        DIALECT,
    )


def _record_if_malformed(record: Column, columns: Sequence[str]) -> Column:
    return F.when(
        ~record.rlike(
            rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(columns) - 1}}}+\z"
        ),
        record,
    )


def _scan_schema(columns: Sequence[str]) -> StructType:
    """Build a schema with one extra field, because Spark only populates `_text` for records that mismatch the schema."""
    return text_schema([*columns, "_surplus", "_text"])


def _clean_scanned_records(scanned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the CR of CRLF line endings, empty lines, and the repeated headers of concatenated files.

    A field's trailing CR may be quoted data or part of the line ending. Such records are reparsed from their raw
    text, which excludes the line ending. If the raw text is null, the record ends in `_surplus` instead.
    """
    fields = [as_column(name) for name in columns]
    raw_text = F.ltrim("_text", F.lit("\n"))
    needs_reparse = raw_text.isNotNull() & F.array_contains(
        F.array(*[field.endswith("\r") for field in fields]), True
    )
    reconstructed_text = F.to_csv(
        F.struct(*fields, strip_carriage_return("_surplus")), DIALECT
    )
    records_df = scanned_df.filter(~raw_text.eqNullSafe("")).select(
        expand_struct(
            F.when(needs_reparse, _parse_record(raw_text, columns)).otherwise(
                F.struct(*fields)
            )
        ),
        F.when(raw_text.isNull(), reconstructed_text)
        .otherwise(_record_if_malformed(raw_text, columns))
        .alias(MALFORMED_COLUMN),
        F.col("_metadata.file_path").alias(FILE_NAME_COLUMN),
    )
    return records_df.filter(
        ~(
            fields[0].eqNullSafe(columns[0])
            & (F.concat_ws(",", *fields) == ",".join(columns))
        )
    )
