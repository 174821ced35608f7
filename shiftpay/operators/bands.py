"""Split shifts into daytime and evening quarter-hours and aggregate them per person and day."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, starmap

from pyspark.sql import DataFrame

from shiftpay.functions import clock, pay_rules
from shiftpay.functions.pay_rules import (
    BANDS,
    END,
    MIDNIGHT,
    SHIFT_SEGMENTS,
    START,
    ShiftSegments,
    quarters_between,
)
from shiftpay.operators.shifts import PERSON
from shiftpay.policy import STANDARD_POLICY, Policy
from shiftpay.toolkit.frames import (
    extend,
    extend_once,
    propagate_nulls,
    summarize,
    sum_exprs,
)

_ENDPOINT_COLUMNS = ("start_us", "end_us")


def band_boundaries(shifts: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the daytime start and end timestamps for the work date and the following day."""
    boundaries = pay_rules.marks(policy)._asdict().items()
    return extend(
        shifts,
        **{
            name: clock.from_micros(f"{MIDNIGHT} + {offset}")
            for name, offset in boundaries
        },
    )


def shift_quarters(shifts: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``shift_q``, the shift's duration in whole quarter-hours."""
    zone = _time_zone_expr(policy)
    duration = quarters_between(
        *(clock.to_utc_micros(col, zone) if zone else col for col in _ENDPOINT_COLUMNS)
    )
    return extend(shifts, **propagate_nulls(_ENDPOINT_COLUMNS, {"shift_q": duration}))


def classify_shift(shifts: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``shift_case``, a category from 1 to 9.

    Cases 1-3 start before daytime, 4-6 during it and 7-9 after it. Within each group the shift
    crosses zero, one or two band boundaries; ending on a boundary does not count as crossing it.
    """
    boundaries = pay_rules.marks(policy)
    start_band = " + ".join(f"int({boundary} <= {START})" for boundary in boundaries)
    num_crossed = " + ".join(
        f"int({START} < {boundary} AND {boundary} < {END})" for boundary in boundaries
    )
    return extend(shifts, shift_case=f"3 * ({start_band}) + {num_crossed} + 1")


def split_into_pieces(
    shifts: DataFrame, policy: Policy = STANDARD_POLICY, zone: str | None = None
) -> DataFrame:
    """Add the five ``ShiftSegments`` columns, measured as elapsed time between local timestamps.

    ``zone`` is a SQL expression for a per-row time zone that overrides the policy's.
    """
    zone = zone or _time_zone_expr(policy)
    if zone is None:
        return extend_once(
            shifts,
            **propagate_nulls(_ENDPOINT_COLUMNS, pay_rules.pieces(policy)._asdict()),
        )
    clamped_boundaries = {
        f"_{name}": f"""CASE WHEN {boundary} <= {START} THEN _from WHEN {boundary} >= {END} THEN _to
            ELSE {clock.to_utc_micros(f"{MIDNIGHT} + {boundary}", zone)} END"""
        for name, boundary in pay_rules.marks(policy)._asdict().items()
    }
    start, end = (clock.to_utc_micros(col, zone) for col in _ENDPOINT_COLUMNS)
    boundary_cols = ["_from", *clamped_boundaries, "_to"]
    segments = ShiftSegments(*starmap(quarters_between, pairwise(boundary_cols)))
    utc_df = extend_once(
        extend_once(shifts, _from=start, _to=end), **clamped_boundaries
    )
    return extend_once(
        utc_df, **propagate_nulls(_ENDPOINT_COLUMNS, segments._asdict())
    ).drop(*boundary_cols)


def split_bands(shifts: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the shift's quarter-hours in the daytime band and the evening bands before and after it."""
    bands = pay_rules.bands(SHIFT_SEGMENTS, policy)
    return extend(split_into_pieces(shifts, policy), **bands._asdict()).drop(
        *SHIFT_SEGMENTS
    )


def daily_bands(
    banded: DataFrame, by: Sequence[str] = PERSON, **aggregates: str
) -> DataFrame:
    """Count shifts and sum their bands, grouped by the ``by`` columns and work date.

    Duplicate and overlapping shifts count in full. Spark partially aggregates before the
    shuffle, so each person-day shuffles one row per task regardless of its number of shifts.
    """
    return summarize(
        banded, [*by, "work_date"], shifts="count(*)", **sum_exprs(BANDS), **aggregates
    )


def person_days(
    shifts: DataFrame, policy: Policy = STANDARD_POLICY, by: Sequence[str] = PERSON
) -> DataFrame:
    """Apply ``split_bands`` and then ``daily_bands`` to get the totals needed to calculate daily pay."""
    return daily_bands(split_bands(shifts, policy), by)


def _time_zone_expr(policy: Policy) -> str | None:
    """Return the policy's time zone as a SQL literal, or None for UTC, which needs no conversion."""
    return None if policy.timezone == "UTC" else f"'{policy.timezone}'"
