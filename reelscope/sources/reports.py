"""Reports: titled tables that are stored in full and previewed on the console."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from reelscope.storage import files
from reelscope.storage.frames import write_table
from reelscope.storage.versions import VersionedFolder

MAX_CONCURRENT_WRITES = 8


class Report(NamedTuple):
    """A result DataFrame with its table name, display title and number of rows to print."""

    name: str
    title: str
    rows: DataFrame
    shown: int = 20


def show_report(title: str, df: DataFrame, n: int = 20) -> None:
    """Print a title and the first `n` rows without truncating values."""
    print(f"\n== {title} ==")
    df.show(n, truncate=False)


def publish_reports(reports: Sequence[Report], folder: str) -> dict[str, DataFrame]:
    """Write the reports as one new version of `folder`, print them, and return the stored tables by name.

    Writes run concurrently because the final stages of a single report are too small to saturate a cluster.
    """
    spark = reports[0].rows.sparkSession
    with VersionedFolder(spark, folder).new_version() as path, ThreadPoolExecutor(
        MAX_CONCURRENT_WRITES
    ) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_table),
                df,
                files.join(path, name),
            )
            for name, _, df, _ in reports
        }
        stored_dfs = {name: future.result() for name, future in futures.items()}
    for report in reports:
        ordered_df = stored_dfs[report.name].orderBy(
            "_metadata.file_name", "_metadata.row_index"
        )
        show_report(report.title, ordered_df, report.shown)
    return stored_dfs
