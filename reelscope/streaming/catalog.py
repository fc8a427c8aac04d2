"""Streaming jobs that maintain movie tables from incoming files and re-fetched records."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.plans.changes import latest_first_order
from reelscope.plans.recipes import clean_records, deduplicate_movies, drop_null_ids
from reelscope.plans.vocabulary import MOVIE_COLUMNS
from reelscope.sources.csv_files import FILE_NAME_COLUMN, stream_csv
from reelscope.sources.csv_headers import validate_headers
from reelscope.sources.tables import (
    BYTES_PER_BATCH,
    MOVIE_UPDATE_SCHEMA,
    RAW_MOVIE_SCHEMA,
)
from reelscope.storage.files import escape_glob
from reelscope.storage.scratch import checkpoint
from reelscope.storage.versions import VersionedTable
from reelscope.streaming.job import MergeJob
from reelscope.streaming.tables import KeyedTable


def export_as_updates(raw_df: DataFrame) -> DataFrame:
    """Return each movie's first exported row, with a null fetch time and update id so any update supersedes it."""
    null_update_columns = {
        "update_id": F.lit(None).cast("bigint"),
        "fetched_at": F.lit(None).cast("timestamp_ntz"),
    }
    return deduplicate_movies(drop_null_ids(raw_df)).withColumns(null_update_columns)


class CsvIngest(MergeJob):
    """Ingests CSV files from a landing folder, keeping the record with the lowest `row_no` for each movie."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.movies = KeyedTable(
            spark, self.path("movies"), RAW_MOVIE_SCHEMA, "movie_id", ["row_no"]
        )

    def watch(
        self, landing_folder: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Return the CSV source stream for this job."""
        return stream_csv(self.spark, landing_folder, RAW_MOVIE_SCHEMA, bytes_per_batch)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate headers and merge the batch. Fail before merging if any file's columns are out of order."""
        df = checkpoint(batch_df)
        if source_paths := [
            escape_glob(unquote(row[0]))
            for row in df.select(FILE_NAME_COLUMN).distinct().collect()
        ]:
            validate_headers(self.spark, source_paths, RAW_MOVIE_SCHEMA.names)
        self.merge(df)

    def merge(self, df: DataFrame) -> None:
        self.movies.merge(drop_null_ids(df))
        self.movies.compact_if_due()

    def read(self) -> DataFrame:
        return self.movies.read()


class CleanCatalog(MergeJob):
    """The cleaned latest record of every re-fetched movie.

    An incomplete record acts as a tombstone for its movie. It is stored but filtered out on read, so that
    an older complete record that arrives late cannot restore the movie.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.movies = KeyedTable(
            spark,
            self.path("movies"),
            MOVIE_UPDATE_SCHEMA,
            "movie_id",
            latest_first_order(),
        )

    def merge(self, df: DataFrame) -> None:
        self.movies.merge(drop_null_ids(df))
        self.movies.compact_if_due()

    def read(self) -> DataFrame:
        return clean_records(self.movies.read()).select(
            *MOVIE_COLUMNS, "update_id", "fetched_at"
        )


class UpsertedCatalog(MergeJob):
    """A full export with updates upserted into it. A movie's `action` is `kept`, `updated` or `inserted`.

    Uses merge-on-read: batches are written only to the updates table, which is applied to the export on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.export = VersionedTable(spark, self.path("export"), MOVIE_UPDATE_SCHEMA)
        self.updates = KeyedTable(
            spark,
            self.path("updates"),
            MOVIE_UPDATE_SCHEMA,
            "movie_id",
            latest_first_order(),
        )

    def needs_export(self) -> bool:
        return not self.export.latest()

    def load_export(self, raw_df: DataFrame) -> None:
        """Store the initial catalog. Later calls are no-ops, so a rerun does not undo any update."""
        if self.needs_export():
            self.export.replace(export_as_updates(raw_df))

    def merge(self, df: DataFrame) -> None:
        self.updates.merge(drop_null_ids(df))
        self.updates.compact_if_due()

    def read(self) -> DataFrame:
        export_df = self.export.read()
        updates_df = self.updates.read()
        updated_ids = self.updates.files.read().select("movie_id")
        unchanged_df = export_df.join(updated_ids, "movie_id", "left_anti").withColumn(
            "action", F.lit("kept")
        )
        matched_ids = export_df.select("movie_id").join(
            updated_ids, "movie_id", "left_semi"
        )
        matched_ids = matched_ids.withColumn("action", F.lit("updated"))
        upserted_df = updates_df.join(matched_ids, "movie_id", "left").fillna(
            {"action": "inserted"}
        )
        return unchanged_df.unionByName(upserted_df).select(
            *MOVIE_COLUMNS, "update_id", "action"
        )
