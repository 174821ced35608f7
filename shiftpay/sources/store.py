"""Parquet tables that persist between job runs and are updated in atomic batches.

A batch writes new folders, then publishes a small JSON manifest listing the active folders.
Readers use the latest manifest, so an interrupted batch has no visible effect on any table
and can safely be retried. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shiftpay.toolkit.filesystem import FileSystem
from shiftpay.toolkit.frames import extend, null_safe_join, empty_dataframe
from shiftpay.toolkit.scratch import materialize_with, scratch_scope
from shiftpay.toolkit.skew import estimated_bytes, is_broadcastable

BATCH = "batch"
DELETED = "deleted"
_ATTEMPT = "attempt"
_TABLE = "dataset"


@dataclass(frozen=True)
class Table:
    """A table definition. With a ``key``, the row from the latest batch supersedes earlier ones.

    If ``grouped_by`` is set, partitions are nested under that column. Spark starts a listing job
    for any folder with over 32 entries; grouping dates by month stays below that threshold.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    grouped_by: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


@dataclass
class _Commit:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Store:
    """A set of tables under one path. If two batches are open concurrently, only one can commit."""

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 30) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_after = compact_after
        self.files = FileSystem(spark, self.path)
        manifests = [
            name
            for name in self.files.names(f"{self.path}/_commits")
            if name.endswith(".json")
        ]
        self._known = (
            self._load(int(manifests[-1].removesuffix(".json")))
            if manifests
            else _Commit()
        )

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed along with the tables, such as completed loads."""
        return self._latest().notes

    def has(self, table: Table) -> bool:
        """Return whether any committed batch has written to the table."""
        return table.name in self._latest().folders

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``."""
        return self._contents(table).current(matching)

    def versions(
        self, table: Table, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Return all row versions with their ``batch`` number, optionally filtered by partition."""
        versions_df = self._contents(table).versions()
        if partitions is None:
            return versions_df
        return versions_df.filter(col(table.partition_by).isin(list(partitions)))

    def stage(self, table: Table, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the incoming rows and the stored ``versions`` they may affect.

        If a partitioned table is too large to broadcast, the incoming rows are first materialized
        to scratch storage to collect the values needed for partition pruning.
        """
        stored_df = self.versions(table)
        if not table.partition_by or not self.has(table) or is_broadcastable(stored_df):
            return df, stored_df
        staged_df, metrics = materialize_with(
            df, partitions=f"collect_set({table.partition_by})"
        )
        return staged_df, stored_df.filter(
            col(table.partition_by).isin(metrics["partitions"])
        )

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Open a batch and commit it if the block exits without an error."""
        commit = deepcopy(self._latest())
        commit.number += 1
        with scratch_scope(self.spark):
            yield Batch(self, commit)
        temp_path = f"{self.path}/_commits/{uuid4().hex}.draft"
        self.files.write_text(temp_path, json.dumps(asdict(commit)))
        self.files.rename(temp_path, self._commit_path(commit.number))

    def _contents(self, table: Table) -> _TableSnapshot:
        return _TableSnapshot(self, table, self._latest().folders.get(table.name, []))

    def _latest(self) -> _Commit:
        commit = self._known
        while self.files.exists(self._commit_path(commit.number + 1)):
            commit = self._load(commit.number + 1)
        self._known = commit
        return commit

    def _load(self, commit_number: int) -> _Commit:
        return _Commit(
            **json.loads(self.files.read_text(self._commit_path(commit_number)))
        )

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:012d}.json"


class Batch:
    """An atomic set of changes to a store. Reads see the previous state until it commits.

    Each write returns the rows it wrote.
    """

    def __init__(self, store: Store, commit: _Commit) -> None:
        self.store = store
        self.notes = commit.notes
        self._commit = commit

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table."""
        folder = self._folder(uuid4().hex)
        columns = [*table.columns, DELETED] if DELETED in df.columns else table.columns
        path = f"{_table_path(self.store, table)}/{folder}"
        df = df.selectExpr(*columns)
        if table.partition_by:
            # Without a rebalance, every task would write a small file to every partition.
            df = df.hint("rebalance", table.partition_by)
        df.write.parquet(
            path, partitionBy=list(filter(None, [table.grouped_by, table.partition_by]))
        )
        return self._record(table, folder)

    def distribute(
        self, df: DataFrame, conditions: Mapping[Table, str]
    ) -> dict[Table, DataFrame]:
        """Append each row to every unpartitioned table whose condition it meets, in one pass."""
        attempt_id = uuid4().hex
        columns = dict.fromkeys(name for table in conditions for name in table.columns)
        targets = ", ".join(
            f"if({cond}, '{table.name}', null)" for table, cond in conditions.items()
        )
        routed_df = (
            df.filter(" OR ".join(f"({cond})" for cond in conditions.values()))
            .selectExpr(
                *columns,
                f"explode(array({targets})) AS {_TABLE}",
                f"{self._commit.number} AS {BATCH}",
                f"'{attempt_id}' AS {_ATTEMPT}",
            )
            .filter(f"{_TABLE} IS NOT NULL")
        )
        routed_df.write.parquet(
            self.store.path, "append", partitionBy=[_TABLE, BATCH, _ATTEMPT]
        )
        return {
            table: self._record(table, self._folder(attempt_id)) for table in conditions
        }

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._commit.folders[table.name] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with the given rows."""
        self.clear(table)
        return self.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert one row per key, or delete the key where the ``deleted`` column is true."""
        if not table.key:
            raise ValueError(f"the table {table.name} has no key")
        return self.append(table, df)

    def delete(self, table: Table, matching: DataFrame) -> None:
        """Delete matching rows from an unkeyed table by rewriting the folders that contain them."""
        folders = self._commit.folders.get(table.name, [])
        matched_df = null_safe_join(
            _TableSnapshot(self.store, table, folders).versions(),
            matching,
            matching.columns,
            "semi",
        )
        attempt_ids = tuple(
            row[_ATTEMPT] for row in matched_df.select(_ATTEMPT).distinct().collect()
        )
        if attempt_ids:
            affected = _TableSnapshot(
                self.store,
                table,
                [name for name in folders if name.endswith(attempt_ids)],
            )
            folders[:] = [name for name in folders if name not in affected.folders]
            self.append(
                table,
                null_safe_join(affected.versions(), matching, matching.columns, "anti"),
            )

    def _folder(self, attempt_id: str) -> str:
        return f"{BATCH}={self._commit.number}/{_ATTEMPT}={attempt_id}"

    def _record(self, table: Table, folder: str) -> DataFrame:
        new_folders = (
            [folder]
            if self.store.files.exists(f"{_table_path(self.store, table)}/{folder}")
            else []
        )
        folders = self._commit.folders.setdefault(table.name, [])
        folders.extend(new_folders)
        if len(folders) > self.store.compact_after:
            self._compact(table, folders)
        return (
            _TableSnapshot(self.store, table, new_folders)
            .versions()
            .selectExpr(*table.columns)
        )

    def _compact(self, table: Table, folders: list[str]) -> None:
        """Compact folders so that reads do not slow down as the table's history grows.

        Leading folders that are larger than all later ones combined are skipped, so small batches
        never trigger a rewrite of a large table.
        """
        sizes = [
            self.store.files.size(f"{_table_path(self.store, table)}/{folder}")
            for folder in folders
        ]
        start = 0
        while start < self.store.compact_after - 1 and sizes[start] > sum(
            sizes[start + 1 :]
        ):
            start += 1
        df = _TableSnapshot(self.store, table, folders[start:]).versions()
        if table.key:
            df = _newest(df, table.key)
        del folders[start:]
        self.append(table, df if start else df.filter(f"{DELETED} IS NOT TRUE"))


@dataclass
class _TableSnapshot:
    """A view of a table over the given folders, ordered oldest first."""

    store: Store
    table: Table
    folders: Sequence[str]

    def versions(self, folder_slice: slice = slice(None)) -> DataFrame:
        spark = self.store.spark
        root = _table_path(self.store, self.table)
        schema = (
            f"{self.table.schema}, {DELETED} boolean, {BATCH} int, {_ATTEMPT} string"
        )
        paths = [f"{root}/{folder}" for folder in self.folders[folder_slice]]
        if not paths:
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        key = self.table.key
        if matching is not None:
            df = _newest(null_safe_join(self.versions(), matching, key, "semi"), key)
        elif key and len(self.folders) > 1:
            df = _upsert(self.versions(slice(1)), self.versions(slice(1, None)), key)
        else:
            df = self.versions()
        return df.filter(f"{DELETED} IS NOT TRUE").selectExpr(*self.table.columns)


def _table_path(store: Store, table: Table) -> str:
    return f"{store.path}/{_TABLE}={table.name}"


def _upsert(base_df: DataFrame, updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    if estimated_bytes(base_df) <= estimated_bytes(updates_df):
        return _newest(base_df.unionByName(updates_df), key)
    # The anti join avoids shuffling a large base as long as the updated keys can be broadcast.
    return null_safe_join(base_df, updates_df.select(*key), key, "anti").unionByName(
        _newest(updates_df, key)
    )


def _newest(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_batch = F.max(BATCH).over(Window.partitionBy(*key))
    return (
        extend(versions_df, _newest=latest_batch)
        .filter(f"{BATCH} = _newest")
        .drop("_newest")
    )
