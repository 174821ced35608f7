"""Pair a stream of clock punches into shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.clock import HOUR, to_micros
from shiftpay.operators.punches import (
    MAX_SHIFT_DURATION,
    PUNCH_COLUMNS,
    UNUSABLE_REASON,
    pair_punches,
)
from shiftpay.sources.store import Batch, Table
from shiftpay.sources.tables import SCHEMAS
from shiftpay.streaming.base import StreamJob, advance_high_water_mark, before
from shiftpay.toolkit.frames import extend
from shiftpay.toolkit.scratch import materialize_with

MAX_DELAY = 48 * HOUR

PAIRS = Table(
    "pairs",
    """punch_id bigint, person_id string, status string, punched_at timestamp_ntz,
    out_punch_id bigint, out_at timestamp_ntz""",
)
WAITING = Table("waiting", f"{PAIRS.schema}, direction string")
SET_ASIDE = Table("set_aside", f"{SCHEMAS['clock_punches']}, reason string")

_HORIZON = "horizon_us"


class PunchPairStream(StreamJob):
    """Emit paired and unmatched punches from a stream ordered by ``received_at``.

    Punches may arrive up to 48 hours from their event time, so data is complete before the
    *watermark*, 48 hours behind the latest ``received_at``. A row is appended once no punch past
    the watermark could change it. Other rows are buffered and paired again in the next
    micro-batch. Unlike keyed state, this spreads a shared badge (a hot key) across many tasks.
    """

    def apply(self, df: DataFrame, batch: Batch) -> None:
        punched_us = to_micros("punched_at")
        received_us = to_micros("received_at")
        reason_expr = f"""CASE
            WHEN abs({received_us} - {punched_us}) > {MAX_DELAY}L THEN 'late'
            WHEN {before(punched_us, batch.notes.get(_HORIZON))} THEN 'out_of_order'
            ELSE {UNUSABLE_REASON}
        END"""
        watermark_expr = f"max({received_us}) - {MAX_DELAY}L"
        validated_df, metrics = materialize_with(
            extend(df, reason=reason_expr), horizon=watermark_expr
        )
        batch.append(SET_ASIDE, validated_df.filter("reason IS NOT NULL"))
        accepted_df = validated_df.filter("reason IS NULL")

        pairs_df = pair_punches(
            self._waiting().union(accepted_df.select(*PUNCH_COLUMNS))
        )
        final_at_us = f"if(direction = 'out', at_us, least(next_us, at_us + {MAX_SHIFT_DURATION}L))"
        is_final = before(
            final_at_us, advance_high_water_mark(batch, _HORIZON, metrics["horizon"])
        )
        batch.clear(WAITING)
        batch.distribute(pairs_df, {PAIRS: is_final, WAITING: f"NOT {is_final}"})

    def close(self) -> None:
        """Flush pending rows. Call only after the stream has ended permanently."""
        with self.store.batch() as batch:
            batch.append(PAIRS, self.store.read(WAITING))
            batch.clear(WAITING)

    def pairs(self) -> DataFrame:
        """Return the finalized rows, with status 'shift', 'lone_in' or 'lone_out'."""
        return self.store.read(PAIRS)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated late and invalid punches with their rejection reasons."""
        return self.store.read(SET_ASIDE).distinct()

    def _waiting(self) -> DataFrame:
        pending_df = self.store.read(WAITING)
        paired_df = pending_df.filter("status = 'shift'")
        return pending_df.select(*PUNCH_COLUMNS).union(
            paired_df.selectExpr("out_punch_id", "person_id", "'out'", "out_at")
        )
