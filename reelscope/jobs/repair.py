"""Repair multiline movie records that were split by line-based CSV reading."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.plans.vocabulary import MOVIE_COLUMNS
from reelscope.sources.csv_headers import parse_header
from reelscope.sources.csv_lines import find_header
from reelscope.sources.reports import show_report
from reelscope.sources.torn_records import reassemble_records, parse_record_fields
from reelscope.storage import files
from reelscope.storage.frames import write_table
from reelscope.storage.versions import VersionedFolder


class RepairResult(NamedTuple):
    """Intact and repaired `records` with string fields, and a `quarantine` of the raw lines of rejected records."""

    records: DataFrame
    quarantine: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per record across both tables. Quarantined records have null data columns."""
        rejected = self.quarantine.groupBy(
            "first_line_no", F.col("reason").alias("outcome")
        )
        return self.records.unionByName(
            rejected.agg(F.count("*").alias("line_count")), allowMissingColumns=True
        )


def repair_records(lines: DataFrame, output_folder: str) -> RepairResult:
    """Reassemble records from lines, publish both tables as one new version, and print counts by outcome.

    A record is rejected as `unclosed` if it has an unterminated quote, or as `field_count` if it has the wrong
    number of fields. A valid record is `repaired` if it spans multiple lines and `intact` otherwise.
    """
    header = find_header(lines, MOVIE_COLUMNS)
    column_names = parse_header(header)
    fields = F.col("_fields")
    reject_reason = F.when(~F.col("is_closed"), "unclosed").when(
        F.size(fields) != len(column_names), "field_count"
    )
    is_valid = reject_reason.isNull()
    classified_df = (
        reassemble_records(lines, header)
        .withColumn("_fields", parse_record_fields(F.col("lines")))
        .select(
            "first_line_no",
            F.size("lines").cast("bigint").alias("line_count"),
            reject_reason.when(F.size("lines") > 1, "repaired")
            .otherwise("intact")
            .alias("outcome"),
            *[
                F.when(is_valid, F.get(fields, i)).alias(name)
                for i, name in enumerate(column_names)
            ],
            F.when(~is_valid, F.col("lines")).alias("original"),
            F.when(is_valid, "records").otherwise("quarantine").alias("table"),
        )
    )
    with VersionedFolder(lines.sparkSession, output_folder).new_version() as path:
        stored_df = write_table(
            classified_df, files.join(path, "records"), partition_by=["table"]
        )

    rejected_df = stored_df.filter(F.col("table") == "quarantine")
    result = RepairResult(
        stored_df.filter(F.col("table") == "records").drop("table", "original"),
        rejected_df.select(
            "first_line_no", F.col("outcome").alias("reason"), F.inline("original")
        ),
    )
    aggregations = [F.count("*").alias("records"), F.sum("line_count").alias("lines")]
    counts_df = result.outcomes().groupBy("outcome").agg(*aggregations)
    show_report("Records and lines by outcome", counts_df.orderBy("outcome"))
    return result
