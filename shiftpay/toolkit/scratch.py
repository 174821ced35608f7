"""Intermediate tables stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shiftpay.toolkit.filesystem import ManagedFolder
from shiftpay.toolkit.frames import observe

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"file://{_create_local_folder().name}"


@cache
def _create_local_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="shiftpay-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, cleaned up when Spark or the enclosing ``scratch_scope`` exits."""
    return f"{_scope.get() or _get_application_folder(spark)}/{purpose}-{uuid4().hex}"


def new_run_folder(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    """Return a unique path for one run's tables, so a job can be rerun with the same ``output_dir``.

    Folder names sort chronologically. If ``output_dir`` is None, return a scratch path instead.
    """
    if output_dir is None:
        return new_scratch_path(spark, purpose)
    return f"{output_dir}/run={datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    with ManagedFolder(spark, _get_application_folder(spark), "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = spark.sparkContext.applicationId, get_checkpoint_folder(spark)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = ManagedFolder(
            spark, cache_key[1], "shiftpay"
        ).keep_until_exit()
    return _application_folders[cache_key]


def save(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write rows to a new Parquet table and read them back. Fail if the path already exists."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage, avoids recomputation across consumers and gives the optimizer
    accurate size statistics.
    """
    return save(rows, new_scratch_path(rows.sparkSession, "table"), partition_by)


def materialize_with(
    rows: DataFrame, partition_by: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute global aggregates in the same pass."""
    observed, observation = observe(rows, **aggregates)
    return materialize(observed, partition_by), observation.get
