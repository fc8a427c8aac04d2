"""Base classes and helpers for streaming jobs: storage paths, query startup and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelscope.storage import files

# Use RocksDB because deduplication state holds every id seen, which does not fit on an executor's heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all under one folder on shared storage.

    To resume after a stop, create the job on the same folder and start it again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def needs_export(self) -> bool:
        """Return whether the job still has to be initialized from a full export with `load_export`."""
        return False

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that Spark runs incrementally."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `prepare`'s output. Spark replays the same batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last stored batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, passing `trigger` to `DataStreamWriter.trigger`."""
        if self.needs_export():
            raise RuntimeError(
                f"{type(self).__name__} needs load_export before its first batch"
            )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        with _use_state_store_defaults(stream.sparkSession):
            return writer.option("checkpointLocation", self.path("checkpoint")).start()

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> DataFrame:
        """Process all available data and return the result, or keep running if `trigger_interval` is set."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self.start(stream, **trigger).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        return files.join(self.folder, name)


class MergeJob(StreamJob):
    """A job whose merge is idempotent, so it does not need batch ids."""

    @abstractmethod
    def merge(self, df: DataFrame) -> None:
        """Merge one batch. A scheduled job can call this directly, without a stream."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge(batch_df)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by `keys`, emitting one row per key in the batch where it first appears.

    There is no watermark, because arbitrarily late rows must be counted. State therefore retains every key.
    """
    return stream.dropDuplicates(list(keys))


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the `STATE_STORE_CONF` keys the session has not set. A query copies its config at startup."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONF[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
