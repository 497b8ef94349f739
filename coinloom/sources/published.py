"""Parquet tables with atomic writes, so readers never see partial data.

Each write goes to its own folder, which becomes visible only after Spark commits it. An interrupted
write therefore leaves the previous data intact, and writes are idempotent. Superseded folders are
retained for readers that are still using them.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinloom.sources.filesystem import is_committed, list_folder
from coinloom.sources.tables import literal_table
from coinloom.sources.workspace import store

_VERSION_PATTERN = re.compile(r"version-(\d+)")
_BATCH_RANGE_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as versioned full snapshots; the latest committed version is current."""

    spark: SparkSession
    path: str
    schema: str

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write a snapshot as ``version`` (by default the next one) and read it back."""
        return store(
            df, self._folder(self.next_version() if version is None else version)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally below version ``before``; empty if none exists."""
        version = self.latest_version(before)
        folders = [] if version is None else [self._folder(version)]
        return _read_folders(self.spark, folders, self.schema)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, optionally among those below ``before``."""
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, list_folder(self.spark, self.path))
        )
        for version in sorted((int(match[1]) for match in matches), reverse=True):
            in_range = before is None or version < before
            if in_range and is_committed(self.spark, self._folder(version)):
                return version
        return None

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:010d}"


@dataclass(frozen=True)
class BatchTable:
    """A streaming append or upsert table whose write cost scales with batch size, not table size.

    ``merge`` is a merge-on-read function that reduces rows from multiple batches to one per key;
    rows within a batch must already be merged. Without it the table is append-only. Every
    ``fan_in`` batches are compacted into one folder, and those folders are compacted in turn, so
    the number of folders to read is logarithmic in the number of batches. Filters on the
    ``partition_by`` column benefit from partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 16
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and read it back."""
        stored_df = self._store(df, self._folder(batch_id, batch_id))
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.fan_in) == 0:
            num_batches *= self.fan_in
        if num_batches > 1:
            first_id = batch_id + 1 - num_batches
            folders = [
                *self._cover(first_id, batch_id),
                self._folder(batch_id, batch_id),
            ]
            self._store(self._merged(folders), self._folder(first_id, batch_id))
        return stored_df

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._merged(self._cover(0, None))

    def entries(self, before: int) -> DataFrame:
        """Read the batches with IDs below ``before``, unmerged so callers can filter first."""
        return self._read(self._cover(0, before))

    def _store(self, df: DataFrame, folder: str) -> DataFrame:
        df = df.hint("rebalance", self.partition_by) if self.partition_by else df
        return store(df.select(*self.columns), folder, self.partition_by)

    def _read(self, folders: list[str]) -> DataFrame:
        # Spark's partition discovery supports only one root folder per read.
        groups = (
            [[folder] for folder in folders]
            if self.partition_by and folders
            else [folders]
        )
        return reduce(
            DataFrame.union, (_read_folders(self.spark, g, self.schema) for g in groups)
        )

    def _merged(self, folders: list[str]) -> DataFrame:
        df = self._read(folders)
        return self.merge(df) if self.merge and len(folders) > 1 else df

    def _cover(self, start: int, stop: int | None) -> list[str]:
        """Return the most compacted committed folders covering ``[start, stop)`` exactly once."""
        matches = filter(
            None,
            map(_BATCH_RANGE_PATTERN.fullmatch, list_folder(self.spark, self.path)),
        )
        batch_ranges = [(int(match[1]), int(match[2])) for match in matches]
        folders = []
        for first_id, last_id in sorted(
            batch_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            in_range = first_id >= start and (stop is None or last_id < stop)
            if in_range and is_committed(self.spark, self._folder(first_id, last_id)):
                folders.append(self._folder(first_id, last_id))
                start = last_id + 1
        return folders

    def _folder(self, first_id: int, last_id: int) -> str:
        return f"{self.path}/batches-{first_id:010d}-{last_id:010d}"


def _read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)
