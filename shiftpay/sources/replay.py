"""Replay a stored table through a streaming job to backfill it or rebuild its state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftpay.functions.clock import to_micros
from shiftpay.toolkit.filesystem import FileSystem, ManagedFolder
from shiftpay.toolkit.frames import extend

_MIN_ROWS_PER_FILE = 32_768


class Feed:
    """A table split into similarly sized batches (deliveries), ordered by a timestamp column.

    ``stream`` is a file stream with the table's schema that emits the rows unchanged as they are
    delivered. Deliveries are persisted in ``folder``, so a later feed can resume from there.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        order_by: str = "received_at",
        num_deliveries: int = 3,
    ) -> None:
        spark = rows.sparkSession
        self.deliveries = num_deliveries
        self._files = FileSystem(spark, folder)
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        if not self._files.exists(self._waiting):
            with ManagedFolder(spark, folder, "staging") as staging_dir:
                _write_deliveries(
                    rows, order_by, num_deliveries, f"{staging_dir}/deliveries"
                )
                self._files.rename(f"{staging_dir}/deliveries", self._waiting)
        self._files.make_folder(self._inbox)
        self.stream = spark.readStream.schema(rows.schema).parquet(
            self._inbox, recursiveFileLookup=True
        )

    def deliver(self, index: int) -> None:
        """Publish the delivery at a zero-based index to the stream, unless already published."""
        delivery_path = f"{self._waiting}/delivery={index}"
        if self._files.exists(delivery_path):
            self._files.rename(delivery_path, f"{self._inbox}/{index}")


def replay(catch_up: Callable[..., None], *feeds: Feed) -> None:
    """Publish deliveries in order, calling ``catch_up`` with the streams after each round."""
    for index in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(index)
        catch_up(*(feed.stream for feed in feeds))


def _write_deliveries(
    rows: DataFrame, order_by: str, num_deliveries: int, path: str
) -> None:
    """Write one partition per delivery without a shuffle, with enough files to use all cores."""
    fractions = ", ".join(
        str(index / num_deliveries) for index in range(1, num_deliveries + 1)
    )
    quantiles_expr = (
        f"percentile_approx({to_micros(order_by)}, array({fractions}), 100)"
    )
    row_count, bounds = rows.selectExpr("count(*)", quantiles_expr).first()
    above_bound_exprs = (
        f"int({to_micros(order_by)} > {bound}L)" for bound in (bounds or [])[:-1]
    )
    indexed_df = extend(
        rows, delivery=f"coalesce({' + '.join(['0', *above_bound_exprs])}, 0)"
    )
    rows_per_core = row_count // (
        num_deliveries * rows.sparkSession.sparkContext.defaultParallelism
    )
    writer = indexed_df.write.option(
        "maxRecordsPerFile", max(rows_per_core, _MIN_ROWS_PER_FILE)
    )
    writer.parquet(path, partitionBy="delivery")
