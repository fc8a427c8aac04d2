"""Restore an archived crawl to a CSV folder so that file-based jobs can reprocess it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BYTES_PER_FILE = 16 * 2**20
# Matches file content up to the end of the header, provided the header is exactly one line.
HEADER_PATTERN = r'\A\uFEFF?+(?:\r?\n)*+(?=\S)(?:"[^"\r\n]*+"|[^"\r\n]++)++(?=\r?\n|\z)'
# Matches content where quotes only enclose whole fields, so its last record cannot extend into appended content.
BALANCED_QUOTES_PATTERN = (
    r'\A\uFEFF?+(?:[^"]++|(?<=\A|\A\uFEFF|[,"\n])"[^"]*+"(?=[,"\n]|\r\n|\z))*+\z'
)


def restore_text(archive_df: DataFrame, column: str, folder: str) -> str:
    """Write a column of file contents or lines unchanged to a new `folder`, and return the folder.

    Each task concatenates its values into a single file to avoid creating millions of small files.
    The CSV readers skip the resulting repeated headers.
    """
    archive_df.select(column).write.text(folder)
    return folder


def restore_files(
    movie_files: DataFrame, folder: str, bytes_per_file: int = BYTES_PER_FILE
) -> str:
    """Write archived files to a new `folder` so that sorting records by path and position preserves file id order.

    Consecutive files with the same header are compacted into single-header files of about `bytes_per_file`. A new file
    starts when the header changes, so readers validate it, and after stray quotes, which could corrupt later records.
    """
    partitioned_df = movie_files.select("file_id", "content").repartitionByRange(
        "file_id"
    )
    files_df = partitioned_df.withColumns(
        {
            "range": F.spark_partition_id(),
            "header": F.regexp_extract("content", HEADER_PATTERN, 0),
        }
    )
    ordered_window = Window.partitionBy("range").orderBy("file_id")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    files_df = files_df.withColumn(
        "part",
        F.floor(
            F.sum(F.octet_length("content")).over(cumulative_window) / bytes_per_file
        ),
    )

    group_key = F.struct("header", "part")
    content = F.col("content")
    is_continuation = (F.col("header") != "") & group_key.eqNullSafe(
        F.lag(F.when(content.rlike(BALANCED_QUOTES_PATTERN), group_key)).over(
            ordered_window
        )
    )
    first_file_id = F.max(F.when(~F.col("continues"), F.col("file_id"))).over(
        cumulative_window
    )
    unsigned_id = F.lpad(F.hex(first_file_id.bitwiseXOR(-(2**63))), 16, "0")
    text = F.when(
        F.col("continues"), F.substr(content, F.length("header") + 1)
    ).otherwise(content)
    output_df = files_df.withColumn("continues", is_continuation).withColumns(
        {"file": unsigned_id, "text": text}
    )
    output_df.sortWithinPartitions("file", "file_id").select(
        "text", "file"
    ).write.partitionBy("file").text(folder)
    return folder
