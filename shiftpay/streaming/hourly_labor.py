"""Aggregate minutes worked per site and clock hour, with a cutoff for late data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftpay.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    to_micros,
    from_micros,
    whole,
)
from shiftpay.operators.intervals import split_into_slots
from shiftpay.operators.shifts import PERSON, read_shifts
from shiftpay.sources.store import Batch, Table
from shiftpay.sources.tables import PERSON_SCHEMA
from shiftpay.streaming.base import StreamJob, with_trigger
from shiftpay.toolkit.frames import extend, summarize, sum_exprs

ALLOWED_LATENESS = 7 * DAY

TOTALS = Table(
    "totals",
    """site_id bigint, hour_start timestamp_ntz, event_time timestamp_ltz, shifts bigint,
    worked_minutes bigint""",
    key=("site_id", "hour_start", "event_time"),
)

_IS_LATE = f"{to_micros('received_at')} - end_us > {ALLOWED_LATENESS}L"
_LATE_COLUMNS = ("entry_id", *PERSON, "site_id", "start_ts", "end_ts", "received_at")
_LATE_SCHEMA = f"""entry_id bigint, {PERSON_SCHEMA}, site_id bigint, start_ts timestamp_ntz,
    end_ts timestamp_ntz, received_at timestamp_ntz"""

# A shift's first hourly slot starts less than 25 hours before the shift ends.
_WATERMARK_DELAY = f"{ALLOWED_LATENESS // HOUR + 25} hours"


class HourlyLaborStream(StreamJob):
    """A streaming aggregation over timesheet rows that arrive in ``received_at`` order.

    Only the allowed lateness determines which shifts count; the watermark just evicts state for
    hours that no on-time shift can still update. Event time is the hour worked, capped at the
    hour received, so a future-dated shift cannot advance the watermark past open hours.
    """

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        shifts_df = read_shifts(stream_df)
        late_writer = shifts_df.filter(_IS_LATE).select(*_LATE_COLUMNS).writeStream
        late_query = with_trigger(late_writer, trigger).start(
            self._late_path,
            "parquet",
            checkpointLocation=f"{self.store.path}/_late_checkpoint",
        )
        return [
            late_query,
            *super().start(
                _aggregate_hourly_totals(shifts_df.filter(f"NOT {_IS_LATE}")), **trigger
            ),
        ]

    def apply(self, df: DataFrame, batch: Batch) -> None:
        batch.upsert(TOTALS, extend(df, hour_start=from_micros("slot_us")))

    def hours(self) -> DataFrame:
        """Return the shift count and minutes worked per site and hour."""
        totals_df = self.store.read(TOTALS)
        return summarize(
            totals_df,
            ["site_id", "hour_start"],
            **sum_exprs(["shifts", "worked_minutes"]),
        )

    def late_shifts(self) -> DataFrame:
        """Return the shifts received more than seven days after they ended."""
        return self.store.spark.read.schema(_LATE_SCHEMA).parquet(self._late_path)

    @property
    def _late_path(self) -> str:
        return f"{self.store.path}/late_shifts"


def _aggregate_hourly_totals(shifts_df: DataFrame) -> DataFrame:
    received_hour = floor_to(to_micros("received_at"), HOUR)
    # Spark's watermark starts at the Unix epoch and would drop events at or before it.
    event_time = f"timestamp_micros(greatest(least(slot_us, {received_hour}), {HOUR}L))"
    slots_df = extend(split_into_slots(shifts_df, HOUR), event_time=event_time)
    return summarize(
        slots_df.withWatermark("event_time", _WATERMARK_DELAY),
        ["site_id", "slot_us", "event_time"],
        shifts="count(*)",
        worked_minutes=f"sum({whole('to_us - from_us', MINUTE)})",
    )
