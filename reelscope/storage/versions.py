"""Versioned output folders with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a job that fails midway
leaves nothing to read. Here each write goes to its own subfolder, and becomes visible only once a
commit marker has been written to it:

    catalog/v000007-from0-1f0c9a2e/_COMMITTED     covers versions 0 to 7, so it is a full overwrite
    catalog/v000008-from8-77b03d41/_COMMITTED     covers only itself, so it is an append
    catalog/v000009-from9-c2e85b10/               uncommitted, so it is ignored

Later versions are grouped into buckets of 100: `since000100/` and so on. Resolving the live versions
therefore lists only a few buckets, however long the history is. A folder supports one writer at a time
and any number of readers.
"""

import functools
import math
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscope.storage import files
from reelscope.storage.frames import create_local_df

COMMIT_MARKER = "_COMMITTED"
VERSION_NAME_PATTERN = re.compile(r"v(\d+)-from(\d+)-[0-9a-f]+")
VERSIONS_PER_BUCKET = 100


class Version(NamedTuple):
    """A committed subfolder that covers the version numbers from `first` to `number`, inclusive."""

    number: int
    first: int
    path: str


VersionFinder = Callable[[float], Version | None]


class VersionedFolder:
    """A folder of versioned outputs in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._own_folders = files.TempFolderManager()
        self._own_versions: list[Version] = []

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first. Unlike the other methods, this lists the full history."""
        return [
            version for bucket in self._shelves() for version in self._on_shelf(bucket)
        ]

    def latest(self) -> Version | None:
        return self._finder()(math.inf)

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0 before the first commit."""
        latest = self.latest()
        return latest.number if latest else 0

    def live(self, as_of: int | None = None) -> list[Version]:
        """Return the versions in the current snapshot, or in the snapshot at version `as_of`, oldest first."""
        return _resolve_live_versions(
            self._finder(), math.inf if as_of is None else as_of
        )

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        live = self.live()
        if not live:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return live[-1].path

    @contextmanager
    def new_version(self, number: int | None = None, first: int = 0) -> Iterator[str]:
        """Yield an empty folder to write to, and commit it if the block exits without an error."""
        number = self.latest_number() + 1 if number is None else number
        name = f"v{number:06d}-from{first}-{uuid.uuid4().hex[:8]}"
        path = self._own_folders.create(
            self.spark,
            files.join(self._shelf_path(number - number % VERSIONS_PER_BUCKET), name),
        )
        yield path
        files.touch(self.spark, files.join(path, COMMIT_MARKER))
        self._own_versions.append(Version(number, first, path))

    def obsolete(self, keep: int = 1) -> list[Version]:
        """Return the versions that are no longer needed to read the last `keep` snapshots."""
        return self._obsolete_among(self.versions(), keep)

    def prune(self, keep: int) -> None:
        """Delete the obsolete versions written by this instance. Versions from earlier runs are left in place."""
        for version in self._obsolete_among(self._own_versions, keep):
            self._own_folders.discard(self.spark, version.path)
            self._own_versions.remove(version)

    def _obsolete_among(self, versions: list[Version], keep: int) -> list[Version]:
        find_version, retained, oldest_snapshot = self._finder(), set(), math.inf
        for _ in range(keep):
            if live := _resolve_live_versions(find_version, oldest_snapshot - 1):
                retained, oldest_snapshot = retained | set(live), live[-1].number
        return [
            version
            for version in versions
            if version not in retained and version.number < oldest_snapshot
        ]

    def _finder(self) -> VersionFinder:
        """Return a lookup for the latest version at or before a number. Bucket listings are lazy and cached."""
        buckets = self._shelves()
        list_bucket = functools.cache(self._on_shelf)

        def find_version(as_of: float) -> Version | None:
            candidates = (
                version
                for bucket in buckets[::-1]
                if bucket <= as_of
                for version in list_bucket(bucket)[::-1]
            )
            return next(
                (version for version in candidates if version.number <= as_of), None
            )

        return find_version

    def _shelves(self) -> list[int]:
        names = files.list_matching_names(self.spark, self.path, "since[0-9]*")
        return [
            0,
            *sorted(
                int(match[1])
                for name in names
                if (match := re.fullmatch(r"since(\d+)", name))
            ),
        ]

    def _shelf_path(self, bucket: int) -> str:
        return files.join(self.path, f"since{bucket:06d}") if bucket else self.path

    def _on_shelf(self, bucket: int) -> list[Version]:
        folder = self._shelf_path(bucket)
        matches = filter(
            None,
            map(
                VERSION_NAME_PATTERN.fullmatch,
                files.folders_holding(self.spark, folder, COMMIT_MARKER),
            ),
        )
        versions = [
            Version(int(m[1]), int(m[2]), files.join(folder, m[0])) for m in matches
        ]
        return sorted(
            versions, key=lambda version: (version.number, -version.first, version.path)
        )


class VersionedTable(VersionedFolder):
    """A versioned folder that holds one Parquet table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path)
        self.schema = schema.toNullable()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one at version `as_of`. The table is empty before the first commit."""
        return self.read_versions(self.live(as_of))

    def read_versions(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[version.path for version in versions]
        )

    def replace(self, df: DataFrame, number: int | None = None, first: int = 0) -> None:
        """Commit `df`, replacing the versions from `first` onward (by default, all of them)."""
        with self.new_version(number, first) as path:
            df.to(self.schema).write.mode("append").parquet(path)

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append `df`. If a version number is written twice, e.g. by a replayed batch, only one copy is read."""
        number = self.latest_number() + 1 if number is None else number
        self.replace(df, number, first=number)

    def parts_to_compact(self, max_parts: int) -> list[Version]:
        """Return the newer parts to compact into one, or an empty list if there are at most `max_parts`.

        An old part is skipped until the parts after it total at least half its size, so that small batches
        do not trigger a rewrite of a large table.
        """
        parts = self.live()
        if len(parts) <= max_parts:
            return []
        sizes = [files.size_in_bytes(self.spark, part.path) for part in parts]
        while len(parts) > 2 and sizes[0] > 2 * sum(sizes[1:]):
            parts, sizes = parts[1:], sizes[1:]
        return parts


def _resolve_live_versions(find_version: VersionFinder, as_of: float) -> list[Version]:
    live_versions = []
    while version := find_version(as_of):
        live_versions.append(version)
        as_of = version.first - 1
    return live_versions[::-1]
