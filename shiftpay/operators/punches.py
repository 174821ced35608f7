"""Pair clock punches into shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.clock import DAY, to_micros, from_micros
from shiftpay.operators.shifts import assign_work_date
from shiftpay.toolkit.frames import extend
from shiftpay.toolkit.groups import Groups, apply_per_group

PUNCH_COLUMNS = ("punch_id", "person_id", "direction", "punched_at")
MAX_SHIFT_DURATION = DAY

UNUSABLE_REASON = """CASE
    WHEN person_id IS NULL THEN 'no_id'
    WHEN direction IS NULL OR direction NOT IN ('in', 'out') THEN 'bad_direction'
END"""


def pair_punches(punches: DataFrame) -> DataFrame:
    """Return one row per pair of valid punches and one per unmatched valid punch.

    Punches are deduplicated and ordered by time and ``punch_id`` within each ``person_id``. An
    'in' immediately followed by a later 'out' within 24 hours gets ``status`` 'shift', with the
    'out' punch in ``out_punch_id`` and ``out_at``. Unmatched punches get 'lone_in' or 'lone_out'.
    ``at_us`` is the time of the row's own punch and ``next_us`` is that of the ID's next punch.
    """
    valid_punches = punches.filter(f"{UNUSABLE_REASON} IS NULL").selectExpr(
        "punch_id", "person_id", "direction", f"{to_micros('punched_at')} AS at_us"
    )
    return apply_per_group(valid_punches, ["person_id"], _pair_adjacent_punches)


def _pair_adjacent_punches(punches: DataFrame, badges: Groups) -> DataFrame:
    with_neighbours = badges.neighbours(
        punches.distinct(), ["at_us", "punch_id", "direction"]
    )
    starts_shift = _is_pair("", "following.")
    ends_shift = _is_pair("previous.", "")
    return with_neighbours.filter(f"{ends_shift} IS NOT TRUE").selectExpr(
        "punch_id",
        "person_id",
        "direction",
        f"if({starts_shift}, 'shift', concat('lone_', direction)) AS status",
        f"{from_micros('at_us')} AS punched_at",
        f"if({starts_shift}, following.punch_id, null) AS out_punch_id",
        f"if({starts_shift}, {from_micros('following.at_us')}, null) AS out_at",
        "at_us",
        "following.at_us AS next_us",
    )


def _is_pair(in_prefix: str, out_prefix: str) -> str:
    in_then_out = f"{in_prefix}direction = 'in' AND {out_prefix}direction = 'out'"
    return f"({in_then_out} AND {out_prefix}at_us - {in_prefix}at_us BETWEEN 1 AND {MAX_SHIFT_DURATION}L)"


def pairs_to_shifts(pairs: DataFrame) -> DataFrame:
    """Convert the matched pairs from ``pair_punches`` to shifts."""
    shifts = extend(
        pairs.filter("status = 'shift'"),
        start_us="at_us",
        end_us="next_us",
        start_ts="punched_at",
        end_ts="out_at",
    )
    return assign_work_date(shifts)
