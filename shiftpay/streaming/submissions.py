"""Streaming deduplication of resubmitted shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.operators.bands import shift_quarters
from shiftpay.operators.shifts import (
    PERSON_DAY,
    assign_pay_month,
    read_shifts,
    with_timestamps,
)
from shiftpay.sources.store import Batch, Table
from shiftpay.sources.tables import PERSON_SCHEMA
from shiftpay.streaming.base import StreamJob
from shiftpay.toolkit.frames import null_safe_join, summarize
from shiftpay.toolkit.skew import prefilter_by_keys

SUBMISSIONS = Table(
    "submissions",
    f"""{PERSON_SCHEMA}, start_ts timestamp_ntz, end_ts timestamp_ntz, shift_q bigint,
    entry_id bigint, pay_month date, work_date date""",
    partition_by="work_date",
    grouped_by="pay_month",
)

_DEDUP_KEYS = (*PERSON_DAY, "start_ts", "end_ts")


class FirstSubmissionStream(StreamJob):
    """Deduplicate a stream of timesheet rows, keeping the first submission of each shift.

    Duplicates can arrive arbitrarily late, so the output table also serves as deduplication state.
    Duplicates within a micro-batch are combined by partial aggregation before the shuffle.
    """

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        shifts = read_shifts(batch_df)
        deduplicated = summarize(
            shifts, [*PERSON_DAY, "start_us", "end_us"], entry_id="min(entry_id)"
        )
        enriched = with_timestamps(shift_quarters(deduplicated)).drop(
            "start_us", "end_us"
        )
        incoming, existing = self.store.stage(SUBMISSIONS, assign_pay_month(enriched))
        candidate_matches = prefilter_by_keys(existing, incoming, _DEDUP_KEYS)
        batch.append(
            SUBMISSIONS,
            null_safe_join(incoming, candidate_matches, _DEDUP_KEYS, "anti"),
        )

    def shifts(self) -> DataFrame:
        """Return the distinct shifts, each with the smallest ``entry_id`` from its first micro-batch."""
        return self.store.read(SUBMISSIONS).drop("pay_month", "work_date")
