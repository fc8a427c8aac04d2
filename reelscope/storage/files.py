"""File operations missing from the DataFrame API, implemented with the Hadoop FileSystem API."""

import re

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so that every machine and client resolves it identically."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def folders_holding(spark: SparkSession, folder: str, file_name: str) -> list[str]:
    """Return the names of the subfolders of `folder` that contain a file called `file_name`."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, join(escape_glob(folder), "*", file_name)
    )
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(glob_path) or []
    ]


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the entries in `folder` that match a glob pattern."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    return [
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


class TempFolderManager:
    """Creates and tracks temporary folders, and deletes only those it created."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def create(self, spark: SparkSession, path: str) -> str:
        """Create a folder and return its path. Raise FileExistsError if it already exists."""
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(path)
        file_system.mkdirs(hadoop_path)
        self._paths.add(path)
        return path

    def discard(self, spark: SparkSession, path: str) -> None:
        """Delete `path` if this manager created it; otherwise do nothing."""
        if path in self._paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.remove(path)

    def discard_all(self, spark: SparkSession) -> None:
        for path in list(self._paths):
            self.discard(spark, path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
