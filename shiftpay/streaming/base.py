"""Base classes and helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.sources.store import Batch, Store

_LAST_BATCH = "last_micro_batch"


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as one store batch.

    The micro-batch ID is committed with the tables, which makes writes idempotent: when Spark
    replays a micro-batch after a restart, it is skipped if it was already committed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    @abstractmethod
    def apply(self, df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the tables."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job's queries, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = with_trigger(
            stream_df.writeStream.foreachBatch(self._apply_once), trigger
        )
        checkpoint_path = f"{self.store.path}/_checkpoint"
        return [writer.start(outputMode="update", checkpointLocation=checkpoint_path)]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _apply_once(self, df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.notes.get(_LAST_BATCH, -1):
            # Spark's state store only advances when the micro-batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        with self.store.batch() as batch:
            batch.notes[_LAST_BATCH] = batch_id
            self.apply(df, batch)


class PayStreamJob(StreamJob):
    """A streaming job that applies a pay policy, which must stay the same between runs."""

    def __init__(
        self, spark: SparkSession, path: str, policy: PayPolicy = STANDARD_POLICY
    ) -> None:
        super().__init__(spark, path)
        self.policy = policy


def with_trigger(writer: DataStreamWriter, trigger: dict[str, Any]) -> DataStreamWriter:
    """Set a trigger, or keep Spark's default if none is given."""
    return writer.trigger(**trigger) if trigger else writer


def advance_high_water_mark(batch: Batch, key: str, observed: int | None) -> int | None:
    """Advance a stored high-water mark to ``observed`` if higher. Return it, or None if unset."""
    marks = [mark for mark in (batch.notes.get(key), observed) if mark is not None]
    batch.notes[key] = max(marks, default=None)
    return batch.notes[key]


def before(expr: str, high_water_mark: int | None) -> str:
    """Build the SQL predicate ``expr < high_water_mark``, which is false if either is null."""
    return (
        "false"
        if high_water_mark is None
        else f"coalesce({expr} < {high_water_mark}L, false)"
    )
