"""Ingest movie CSV files into a typed table, and validate an export before use."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.numbers import PLAIN_DECIMAL
from reelscope.operators.column_types import apply_schema
from reelscope.plans.quality import (
    DEFAULT_LIMITS,
    ValidationLimits,
    validate_catalog,
    validation_rules,
)
from reelscope.plans.recipes import is_complete
from reelscope.plans.vocabulary import NUMERIC_COLUMNS
from reelscope.sources.csv_files import (
    MALFORMED_COLUMN,
    parse_csv_texts,
    read_csv_records,
)
from reelscope.sources.reports import show_report
from reelscope.sources.tables import RAW_MOVIE_SCHEMA
from reelscope.storage import files
from reelscope.storage.frames import write_table
from reelscope.storage.scratch import checkpoint
from reelscope.storage.versions import VersionedFolder


class IngestResult(NamedTuple):
    """The accepted and quarantine tables. Both have the typed movie columns and each record's `file_name`.

    The quarantine table adds the rejection `reason`, the `original` text of every field and, for records
    with the wrong field count, the full `malformed_record`.
    """

    accepted: DataFrame
    quarantine: DataFrame


def ingest_csv(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> IngestResult:
    """Load a folder of CSV files into a typed table and quarantine invalid records."""
    return _ingest(
        read_csv_records(spark, csv_folder, RAW_MOVIE_SCHEMA.names, provenance=True),
        output_folder,
    )


def ingest_file_table(movie_files: DataFrame, output_folder: str) -> IngestResult:
    """Ingest CSV file contents stored in a table. Like `ingest_csv`, but records also keep their `file_id`."""
    return _ingest(
        parse_csv_texts(movie_files, "content", RAW_MOVIE_SCHEMA.names), output_folder
    )


def _ingest(records: DataFrame, output_folder: str) -> IngestResult:
    """Write both tables in one pass, so that a record lands in exactly one and a rerun replaces both."""
    validated_df = records.withColumn("reason", rejection_reason(records))
    is_rejected = F.col("reason").isNotNull()
    routed_df = validated_df.withColumns(
        {
            "original": F.when(is_rejected, F.struct(*RAW_MOVIE_SCHEMA.names)),
            "table": F.when(is_rejected, "quarantine").otherwise("accepted"),
        }
    )
    with VersionedFolder(records.sparkSession, output_folder).new_version() as path:
        written_df = write_table(
            apply_schema(routed_df, RAW_MOVIE_SCHEMA),
            files.join(path, "records"),
            partition_by=["table"],
        )
    return IngestResult(
        written_df.filter(F.col("table") == "accepted").drop(
            "table", "reason", "original", MALFORMED_COLUMN
        ),
        written_df.filter(F.col("table") == "quarantine").drop("table"),
    )


def rejection_reason(records: DataFrame) -> Column:
    """Return the first defect that would cause cleaning to corrupt or silently drop a record, or null if none."""
    invalid_number_flags = [
        ~F.col(name).rlike(PLAIN_DECIMAL) for name in ("movie_id", *NUMERIC_COLUMNS)
    ]
    return (
        F.when(F.col(MALFORMED_COLUMN).isNotNull(), "field_count")
        .when(F.greatest(*invalid_number_flags), "bad_number")
        .when(F.col("movie_id").isNull(), "missing_id")
        .when(~is_complete(records), "missing_required")
    )


def run_validation(
    raw_df: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Print the violation count for each rule, and return one row per violation."""
    violations = checkpoint(validate_catalog(raw_df, limits))
    counts = violations.agg(
        *[
            F.count_if(F.col("rule") == r).alias(r)
            for r in validation_rules(raw_df, limits)
        ]
    )
    show_report(
        "Rows that break each rule",
        counts.unpivot([], counts.columns, "rule", "row_count"),
    )
    return violations
