"""Reconcile timesheet shifts with time clock punches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    to_micros,
    slots,
    whole,
)
from shiftpay.operators.intervals import with_covered_time, merge_spans
from shiftpay.operators.punches import pair_punches, pairs_to_shifts
from shiftpay.operators.shifts import with_timestamps
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import HotKeys, lookup_join

_WEEK = 7 * DAY
_PUNCH_JOIN_KEY = ("person_id", "site_id", "week_us")


def reconcile_punches(
    shifts: DataFrame, punches: DataFrame, sites: DataFrame, tolerance: int = 2 * HOUR
) -> DataFrame:
    """Match each shift's start and end to the nearest 'in' and 'out' punch, at sites with a clock.

    A punch must have the shift's person ID and site and lie within ``tolerance`` microseconds. Ties
    are broken by earlier time, then smaller ``punch_id``. Shifts must start and end on whole
    minutes, as timesheet shifts do.

    To avoid a range join, shift endpoints and punches are unioned and sorted in a window per person,
    site, week and direction. Each endpoint is compared only with the previous and next punch.
    Endpoints with hot keys are salted.
    """
    clock_site_shifts = lookup_join(
        shifts, sites.filter("has_clock").select("site_id"), ["site_id"], "semi"
    )
    endpoints = extend(
        clock_site_shifts, week_us=floor_to("start_us", _WEEK)
    ).selectExpr(
        *_PUNCH_JOIN_KEY,
        "entry_id",
        "stack(2, true, start_us, false, end_us) AS (is_in, at_us)",
    )
    candidates = _bucket_by_week(punches, tolerance)
    hot_keys = HotKeys.find(endpoints, _PUNCH_JOIN_KEY) | HotKeys.find(
        candidates, _PUNCH_JOIN_KEY
    )
    if hot_keys:
        non_skewed = candidates.filter(f"NOT {hot_keys.test}")
        candidates = non_skewed.unionByName(
            _prune_punches(candidates.filter(hot_keys.test))
        )
    events = hot_keys.scatter(endpoints).unionByName(
        hot_keys.replicate(candidates), allowMissingColumns=True
    )

    window_spec = f"PARTITION BY {', '.join(hot_keys.salted_keys)}, is_in ORDER BY at_us, punch_id"
    # Invert the ID so that max() picks the smaller ID when two punches have the same timestamp.
    punch_struct = "if(punch_id IS NULL, null, struct(at_us, ~punch_id AS inverted_id))"
    with_neighbours = extend(
        extend(events.repartition(*hot_keys.salted_keys), punch=punch_struct),
        earlier=f"max(punch) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
        later=f"lead(punch) IGNORE NULLS OVER ({window_spec})",
    ).filter("punch_id IS NULL")
    nearest = extend(
        with_neighbours,
        punch="if(earlier IS NULL OR later.at_us - at_us < at_us - earlier.at_us, later, earlier)",
    )

    agg_exprs = {}
    for direction, condition in (("in", "is_in"), ("out", "NOT is_in")):
        filter_clause = (
            f"FILTER (WHERE {condition} AND abs(punch.at_us - at_us) <= {tolerance}L)"
        )
        agg_exprs[f"{direction}_punch_id"] = f"max(~punch.inverted_id) {filter_clause}"
        agg_exprs[f"{direction}_offset_seconds"] = (
            f"max({whole('punch.at_us - at_us', SECOND)}) {filter_clause}"
        )
    return summarize(nearest, [*hot_keys.salted_keys, "entry_id"], **agg_exprs).drop(
        *hot_keys.salted_keys
    )


def find_unclaimed_work(
    shifts: DataFrame, punches: DataFrame, min_minutes: int = 60
) -> DataFrame:
    """Return punched shifts with at least ``min_minutes`` not covered by that ID's timesheet shifts.

    This work was recorded by the time clock but is unpaid.
    """
    claimed = merge_spans(shifts.filter("person_id IS NOT NULL"), ["person_id"])
    punched = pairs_to_shifts(pair_punches(punches)).select(
        "punch_id", "person_id", "start_us", "end_us"
    )
    coverage = with_timestamps(
        with_covered_time(materialize(punched), claimed, ["person_id"])
    ).selectExpr(
        "punch_id",
        "person_id",
        "start_ts",
        "end_ts",
        f"{whole('end_us - start_us', MINUTE)} AS punched_minutes",
        f"{whole('end_us - start_us - covered_us', MINUTE)} AS unclaimed_minutes",
    )
    return coverage.filter(f"unclaimed_minutes >= {min_minutes}")


def _bucket_by_week(punches: DataFrame, tolerance: int) -> DataFrame:
    """Explode each punch into one row per week in which a matching shift could start."""
    valid_punches = punches.filter(
        "person_id IS NOT NULL AND direction IN ('in', 'out')"
    ).selectExpr(
        "person_id",
        "site_id",
        "direction = 'in' AS is_in",
        f"{to_micros('punched_at')} AS at_us",
        "punch_id",
    )
    weeks = slots(
        f"at_us - {tolerance}L - if(is_in, 0, {DAY}L)", f"at_us + {tolerance}L", _WEEK
    )
    return extend(valid_punches, week_us=f"explode({weeks})")


def _prune_punches(punches: DataFrame) -> DataFrame:
    """Keep the first and last punch of each minute, per join key and direction.

    Shift endpoints fall on whole minutes, so no other punch can be the nearest.
    """
    minute_bounds = summarize(
        extend(punches, minute_us=floor_to("at_us", MINUTE)),
        [*_PUNCH_JOIN_KEY, "is_in", "minute_us"],
        first="min(struct(at_us, punch_id))",
        last="min_by(struct(at_us, punch_id), struct(-at_us, punch_id))",
    )
    return minute_bounds.selectExpr(
        *_PUNCH_JOIN_KEY, "is_in", "inline(array(first, last))"
    )
