"""Detect planned shifts with no matching clock-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.functions.clock import HOUR, to_micros
from shiftpay.operators.intervals import with_covered_time, merge_spans
from shiftpay.operators.roster import validate_plans
from shiftpay.operators.shifts import readable
from shiftpay.sources.store import Batch, Table
from shiftpay.streaming.base import StreamJob, advance_high_water_mark, before
from shiftpay.toolkit.frames import extend
from shiftpay.toolkit.scratch import materialize_with
from shiftpay.toolkit.skew import lookup_join

TOLERANCE = 2 * HOUR
DEADLINE = 24 * HOUR

NO_SHOWS = Table(
    "no_shows",
    "plan_id bigint, person_id string, site_id bigint, start_ts timestamp_ntz",
)
WAITING = Table("waiting", NO_SHOWS.schema)
OUT_OF_ORDER = Table("out_of_order", NO_SHOWS.schema)
ANSWERED_STARTS = Table(
    "answered_starts",
    "person_id string, site_id bigint, start_us bigint, end_us bigint",
)

_MATCH_KEYS = ("person_id", "site_id")
_PLAN_COLUMNS = ("plan_id", *_MATCH_KEYS, "start_ts")
_PLANS_UNTIL = "plans_until_us"
_PUNCHES_UNTIL = "punches_until_us"


def union_streams(plans_df: DataFrame, punches_df: DataFrame) -> DataFrame:
    """Union the roster and punch streams into the single input for ``NoShowStream``."""
    return plans_df.unionByName(punches_df, allowMissingColumns=True)


class NoShowStream(StreamJob):
    """Detect no-shows from plans ordered by ``start_ts`` and punches ordered by ``received_at``.

    An 'in' punch matches plans for the same person ID and site that start within two hours of it,
    provided it was received at most 24 hours after that start. Each punch thus covers an interval
    of start times, and a badge's intervals merge into a few, which avoids a pairwise join of plans
    and punches. Either stream may run ahead of the other.
    """

    def __init__(self, spark: SparkSession, path: str, sites: DataFrame) -> None:
        super().__init__(spark, path)
        self._clock_sites = sites.filter("has_clock").select("site_id")

    def apply(self, df: DataFrame, batch: Batch) -> None:
        start_us = to_micros("start_ts")
        plan_watermark = batch.notes.get(_PLANS_UNTIL)
        incoming_df, metrics = materialize_with(
            df,
            last_start=f"max({start_us})",
            last_receipt=f"max({to_micros('received_at')})",
            out_of_order=f"count_if({before(start_us, plan_watermark)})",
        )
        valid_df = readable(validate_plans(incoming_df.filter("plan_id IS NOT NULL")))
        plans_df = lookup_join(valid_df, self._clock_sites, ["site_id"], "semi").select(
            *_PLAN_COLUMNS
        )
        if metrics["out_of_order"]:
            batch.append(
                OUT_OF_ORDER, plans_df.filter(before(start_us, plan_watermark))
            )

        unexpired_df = self.store.read(ANSWERED_STARTS).filter(
            f"NOT {before('end_us', plan_watermark)}"
        )
        intervals_df = merge_spans(
            unexpired_df.unionByName(_build_match_intervals(incoming_df)), _MATCH_KEYS
        )
        pending_df = (
            self.store.read(WAITING)
            .union(plans_df.filter(f"NOT {before(start_us, plan_watermark)}"))
            .distinct()
        )
        plan_starts_df = extend(pending_df, start_us=start_us, end_us=f"{start_us} + 1")
        coverage_df = with_covered_time(
            plan_starts_df, batch.replace(ANSWERED_STARTS, intervals_df), _MATCH_KEYS
        )

        is_behind_watermark = before(
            "start_us",
            advance_high_water_mark(batch, _PLANS_UNTIL, metrics["last_start"]),
        )
        punch_watermark = advance_high_water_mark(
            batch, _PUNCHES_UNTIL, metrics["last_receipt"]
        )
        is_final = f"{is_behind_watermark} AND {before(f'start_us + {DEADLINE}L', punch_watermark)}"
        batch.clear(WAITING)
        batch.distribute(
            coverage_df.filter("covered_us = 0"),
            {NO_SHOWS: is_final, WAITING: f"NOT ({is_final})"},
        )

    def close(self) -> None:
        """Flush pending plans as no-shows. Call only after both streams have ended permanently."""
        with self.store.batch() as batch:
            batch.append(NO_SHOWS, self.store.read(WAITING))
            batch.clear(WAITING)

    def no_shows(self) -> DataFrame:
        """Return one row per plan with no matching punch."""
        return self.store.read(NO_SHOWS)

    def out_of_order(self) -> DataFrame:
        """Return out-of-order plans, which are skipped as their punches may have been evicted."""
        return self.store.read(OUT_OF_ORDER)


def _build_match_intervals(df: DataFrame) -> DataFrame:
    punched_us = to_micros("punched_at")
    received_us = to_micros("received_at")
    intervals_df = df.filter("direction = 'in' AND person_id IS NOT NULL").selectExpr(
        *_MATCH_KEYS,
        f"greatest({punched_us} - {TOLERANCE}L, {received_us} - {DEADLINE}L) AS start_us",
        f"{punched_us} + {TOLERANCE}L + 1 AS end_us",
    )
    return intervals_df.filter("start_us < end_us")
