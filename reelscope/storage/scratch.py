"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelscope.storage import files
from reelscope.storage.frames import write_table

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scope: ContextVar[files.TempFolderManager | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach."
        )
    return Path(_local_temp_dir().name).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named folder under the shared folder and return its path."""
    path = files.join(get_shared_folder(spark), f"reelscope-{label}-{uuid.uuid4().hex}")
    return (_scope.get() or files.TempFolderManager()).create(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Wrap a whole job and, on exit, delete the scratch folders and checkpoints created inside the block."""
    shared_folder = get_shared_folder(spark)
    folder_manager = files.TempFolderManager()
    token = _scope.set(folder_manager)
    spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
    try:
        yield
    finally:
        spark.sparkContext.setCheckpointDir(shared_folder)
        _scope.reset(token)
        folder_manager.discard_all(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that it can be reused without recomputation. Partitions and row order are preserved."""
    spark_context = df.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and read it back.

    A checkpoint inherits its plan's size estimate, whereas a table has accurate size statistics. Iterative jobs
    need these because estimates multiply with every join until query planning takes longer than execution.
    """
    return write_table(
        df, files.join(create_scratch_folder(df.sparkSession, "table"), "rows")
    )


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="reelscope-", ignore_cleanup_errors=True)
