"""Incremental merge-on-read Parquet tables whose write cost scales with the size of the changes.

Each batch writes one folder, and readers merge the folders. Writes are idempotent: a batch that is
replayed after a restart overwrites its own folder. Once the folder count reaches a threshold, a
batch compacts the recent folders into its own. Older, larger folders are compacted progressively
less often, so a row is rewritten only about once each time the batch count doubles. Files are
sorted by key and use small pages, so a filter on the first key column skips most pages.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import files

COMPACTION_THRESHOLD = 24

# Keep dictionaries small too, since reading any page loads the column's entire dictionary.
_PAGE_SKIPPING_OPTIONS = {
    "parquet.page.row.count.limit": 2_000,
    "parquet.dictionary.page.size": 1 << 14,
}

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-from-(\d+)")


class _BatchRange(NamedTuple):
    """A folder containing the changes from batches `first` through `last`, inclusive."""

    first: int
    last: int
    path: str


class IncrementalTable(ABC):
    """Base class for tables with one row per distinct value of `keys`. `schema` is a DDL string."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = f"{schema}, removed boolean, batch long"
        self._fold_after = fold_after
        self._own_folders: dict[str, files.ManagedFolder] = {}

    @abstractmethod
    def _combine(self, changes: DataFrame) -> DataFrame:
        """Merge changes across batches into one row per key, with `removed` but without `batch`."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. Pass the latest batch ID as `before` to read the state preceding it."""
        return self._rows(self._changes(self._current_folders(before)))

    def read_matching(
        self,
        lookup_keys: DataFrame,
        before: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Like `read`, but return only rows whose key columns match a row in `lookup_keys`.

        `where` is applied to the stored changes before merging to allow predicate pushdown. If it
        is true for one change to a key, it must be true for all later changes to that key.
        """
        changes = self._changes(self._current_folders(before)).join(
            lookup_keys, lookup_keys.columns, "semi"
        )
        return self._rows(changes if where is None else changes.filter(where))

    def next_batch(self) -> int:
        folders = self._current_folders()
        return folders[-1].last + 1 if folders else 0

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write a batch of changes. `rows` must contain at most one row per key."""
        folders = self._current_folders()
        if folders and folders[-1].last > batch:
            raise ValueError(
                f"{self.path} is past batch {batch}: it belongs to another checkpoint"
            )
        if folders and folders[-1].last == batch:
            folders = self._current_folders(before=batch)

        changes = _with_change_metadata(rows, batch)
        first_batch = batch
        if folders_to_compact := self._to_fold(folders, batch):
            # Tombstones are only needed while older folders remain, so a full compaction drops them.
            combine = self._rows if folders_to_compact == folders else self._combine
            changes = _with_change_metadata(
                combine(self._changes(folders_to_compact).unionByName(changes)), batch
            )
            first_batch = folders_to_compact[0].first

        path = files.join(self.path, f"{batch:010d}-from-{first_batch}")
        if not files.exists(self.spark, path):
            self._own_folders[path] = files.ManagedFolder(self.spark, path)
        files.write_parquet(
            changes.sortWithinPartitions(self.keys),
            path,
            "overwrite",
            **_PAGE_SKIPPING_OPTIONS,
        )
        if folders_to_compact:
            # Keep the folders just compacted until the next compaction, for in-flight readers.
            for stale_path in self._own_folders.keys() - {
                path,
                *(folder.path for folder in folders),
            }:
                self._own_folders.pop(stale_path).remove()

    def _to_fold(self, folders: list[_BatchRange], batch: int) -> list[_BatchRange]:
        """Select the newest folders for compaction once the threshold is reached.

        Scan from newest to oldest, stopping before the first folder that spans more than twice as
        many batches as have followed it.
        """
        if len(folders) < self._fold_after:
            return []
        folders_to_compact = []
        for folder in reversed(folders):
            if folder.last - folder.first + 1 > 2 * (batch - folder.last):
                break
            folders_to_compact.insert(0, folder)
        return folders_to_compact

    def _current_folders(self, before: int | None = None) -> list[_BatchRange]:
        """Return the committed folders not superseded by a later compaction, oldest first."""
        active_folders = []
        for name in reversed(files.list_names(self.spark, self.path)):
            match = _FOLDER_NAME_PATTERN.fullmatch(name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            folder = _BatchRange(
                int(match[2]), int(match[1]), files.join(self.path, name)
            )
            if files.is_complete(self.spark, folder.path):
                active_folders.insert(0, folder)
                before = folder.first
        return active_folders

    def _changes(self, folders: Sequence[_BatchRange]) -> DataFrame:
        changes = self.spark.read.schema(self._schema).parquet(
            *(folder.path for folder in folders)
        )
        return changes if folders else changes.limit(0)

    def _rows(self, changes: DataFrame) -> DataFrame:
        return self._combine(changes).filter(~F.col("removed")).drop("removed")


def _with_change_metadata(rows: DataFrame, batch: int) -> DataFrame:
    removed = F.col("removed") if "removed" in rows.columns else F.lit(False)
    return rows.withColumns({"removed": removed, "batch": F.lit(batch).cast("long")})


class UpsertTable(IncrementalTable):
    """A table that keeps the latest row per key. A tombstone (`removed` true) deletes its key."""

    def _combine(self, changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes.columns if name not in (*self.keys, "batch")
        ]
        return changes.groupBy(*self.keys).agg(
            *(F.max_by(name, "batch").alias(name) for name in value_columns)
        )


class AggregateTable(IncrementalTable):
    """A table aggregated by key. `aggregations` maps each non-key column to sum, min or max."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]],
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, schema, keys, fold_after)
        self._merges = aggregations

    def _combine(self, changes: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self._merges.items()
        ]
        return (
            changes.groupBy(*self.keys)
            .agg(*agg_exprs)
            .withColumn("removed", F.lit(False))
        )
