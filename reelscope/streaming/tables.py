"""Keyed tables and running totals with idempotent batch writes."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.functions.columns import ColumnOrName
from reelscope.operators.duplicates import dedup_by_key
from reelscope.storage.versions import VersionedTable

# Number of versions kept readable for queries that started before the latest commit.
RETAINED_VERSIONS = 10
MAX_PARTS = 32
# Push up to this many of a batch's keys down to Parquet, in IN lists short enough to be checked key by key.
MAX_PUSHED_KEYS, KEYS_PER_LIST = 500, 10


class KeyedTable:
    """A merge-on-read table with one row per key: the first by `order_by` among all rows ever merged.

    A merge writes only its own batch, and a read deduplicates across the parts. The result does not
    depend on merge order or duplicates, so late or replayed batches are safe.
    Loaded and compacted parts are sorted by key across their files, so a key is in one row group per part.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        order_by: Sequence[ColumnOrName],
        max_parts: int = MAX_PARTS,
    ) -> None:
        self.files = VersionedTable(spark, path, schema)
        self.key = key
        self.order_by = order_by
        self.max_parts = max_parts

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have unique keys."""
        self.files.replace(df.orderBy(self.key))

    def merge(self, df: DataFrame) -> None:
        self.files.append(self._winners(df))

    def read(self) -> DataFrame:
        """Return the current rows. The large base part is deduplicated only for keys found in later parts."""
        parts = self.files.live()
        if len(parts) <= 1:
            return self.files.read_versions(parts)
        base_df = self.files.read_versions(parts[:1])
        delta_df = self.files.read_versions(parts[1:])
        merged_df = self._winners(
            base_df.join(delta_df, self.key, "left_semi").unionByName(delta_df)
        )
        return (
            base_df.join(delta_df, self.key, "left_anti")
            .unionByName(merged_df)
            .select(base_df.columns)
        )

    def changes(self, since: int) -> DataFrame:
        """Return the changelog after version `since`: retracted rows (`sign` -1) and added rows (+1).

        Previous rows are compared only for the merged keys. For a small batch, predicate pushdown on Parquet
        statistics skips most of the others. A row that was not superseded appears with both signs.
        """
        delta_df = self.files.read_versions(
            [part for part in self.files.live() if part.number > since]
        )
        previous_df = self.files.read(as_of=since)
        keys_df = delta_df.select(self.key)
        if (
            len(key_values := [row[0] for row in keys_df.head(MAX_PUSHED_KEYS + 1)])
            <= MAX_PUSHED_KEYS
        ):
            in_filters = [
                F.col(self.key).isin(*chunk)
                for chunk in batched(key_values, KEYS_PER_LIST)
            ]
            previous_df = previous_df.filter(reduce(or_, in_filters, F.lit(False)))
        before_df = self._winners(previous_df.join(keys_df, self.key, "left_semi"))
        after_df = self._winners(before_df.unionByName(delta_df))
        return after_df.withColumn("sign", F.lit(1)).unionByName(
            before_df.withColumn("sign", F.lit(-1))
        )

    def compact_if_due(self) -> None:
        """Compact the newer parts into one if the table has more than `max_parts`."""
        if parts := self.files.parts_to_compact(self.max_parts):
            compacted_df = self._winners(
                self.files.read_versions(parts).repartitionByRange(self.key)
            )
            self.files.replace(compacted_df, parts[-1].number, parts[0].first)
            self.files.prune(RETAINED_VERSIONS)

    def _winners(self, df: DataFrame) -> DataFrame:
        return dedup_by_key(df, [self.key], self.order_by)


class RunningTotals:
    """Per-key aggregates, updated by versioned batches of increments.

    Version n is always version n - 1 plus the increments, so rewriting it is idempotent.
    Columns are summed unless `agg_overrides` maps them to another aggregate function.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        agg_overrides: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> None:
        self.files = VersionedTable(
            spark, path, StructType.fromDDL(f"{schema}, changed_in bigint")
        )
        self.keys = keys
        self.combine = {**(agg_overrides or {}), "changed_in": F.max}

    def add(self, increments: DataFrame, version: int) -> None:
        if version < self.files.latest_number():
            raise ValueError(
                f"{self.files.path} is already past version {version}. Was its checkpoint lost?"
            )
        # Put the stored table first in the union so the write runs in its session. A stateful stream's session
        # has adaptive query execution disabled, and would write a small file for every shuffle partition.
        combined_df = self.files.read(as_of=version - 1).unionByName(
            increments.withColumn("changed_in", F.lit(version))
        )
        value_columns = [
            name for name in self.files.schema.names if name not in self.keys
        ]
        totals = combined_df.groupBy(*self.keys).agg(
            *[self.combine.get(c, F.sum)(c).alias(c) for c in value_columns]
        )
        self.files.replace(totals, version)
        self.files.prune(RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        return self.files.read().drop("changed_in")

    def changed_since(self, version: int) -> DataFrame:
        """Return current totals for keys updated after `version`, with their last update's version (`changed_in`)."""
        return self.files.read().filter(F.col("changed_in") > version)
