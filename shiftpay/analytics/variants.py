"""Compute pay for the same shifts under alternative interpretations of the pay rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from shiftpay.functions import pay_rules
from shiftpay.functions.clock import DAY, to_utc_micros, midnight
from shiftpay.functions.pay_rules import (
    BANDS,
    SHIFT_SEGMENTS,
    Bands,
    Hours,
    cents,
    compute_day_pay,
    exact,
    round_to_cents,
)
from shiftpay.operators.bands import split_into_pieces
from shiftpay.operators.report import wage_sums
from shiftpay.operators.shifts import PERSON, PERSON_DAY
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, extend_once, summarize, sum_exprs
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import lookup_join

# Time zone conversion is slow, so within this range it only runs near a UTC offset transition.
_TRANSITION_DATE_RANGE = ("DATE '2010-01-01'", "DATE '2039-12-31'")


def compute_corrected_wages(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute corrected-mode wages, with the days affected and amount overpaid by standard mode's defects."""
    standard_policy = replace(policy, mode="standard")
    corrected_policy = replace(policy, mode="corrected")
    corrected_bands = Bands.prefixed("corrected")
    daily_totals = summarize(
        split_into_pieces(shifts, policy),
        PERSON_DAY,
        **sum_exprs(BANDS, pay_rules.bands(SHIFT_SEGMENTS, standard_policy)),
        **sum_exprs(corrected_bands, pay_rules.bands(SHIFT_SEGMENTS, corrected_policy)),
    )
    standard_pay = compute_day_pay(standard_policy)
    corrected_pay = compute_day_pay(corrected_policy, corrected_bands)
    return summarize(
        daily_totals,
        PERSON,
        **wage_sums(corrected_pay),
        affected_days=f"count_if({standard_pay.total} != {corrected_pay.total})",
        overpaid=round_to_cents(
            f"{cents(f'sum({standard_pay.total})')} - {cents(f'sum({corrected_pay.total})')}"
        ),
    )


def compute_chronological_pay(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute daily pay with the earliest quarter-hours as regular time, and the resulting ``difference``.

    All shifts of a day are split at the same boundaries, so the segment totals are already in
    chronological order and individual quarter-hours need no sorting.
    """
    daily_totals = summarize(
        split_into_pieces(shifts, policy),
        PERSON_DAY,
        **sum_exprs(SHIFT_SEGMENTS),
        **sum_exprs(BANDS, pay_rules.bands(SHIFT_SEGMENTS, policy)),
    )

    def count_regular_quarters(segment: str) -> str:
        preceding_total = " + ".join(SHIFT_SEGMENTS[: SHIFT_SEGMENTS.index(segment)])
        return (
            f"least({segment}, greatest({policy.regular_q} - ({preceding_total}), 0))"
        )

    normal_q = f"({count_regular_quarters(SHIFT_SEGMENTS.first_day_q)} + {count_regular_quarters(SHIFT_SEGMENTS.second_day_q)})"
    evening_q = f"(least({SHIFT_SEGMENTS.total}, {policy.regular_q}) - {normal_q})"
    tiers = pay_rules.split_into_tiers(SHIFT_SEGMENTS.total, policy)
    total_pay = pay_rules.compute_pay(Hours(normal_q, evening_q, *tiers), policy).total
    return daily_totals.selectExpr(
        *PERSON_DAY,
        f"{normal_q} AS normal_q",
        f"{evening_q} AS evening_q",
        f"{' + '.join(tiers)} AS overtime_q",
        f"{exact(total_pay)} AS total_pay",
        f"{exact(f'{total_pay} - {compute_day_pay(policy).total}')} AS difference",
    )


def compute_local_time_wages(
    shifts: DataFrame, sites: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute wages from elapsed time in each site's time zone, falling back to the policy's.

    ``changed_shifts`` counts shifts lengthened or shortened by a UTC offset transition, such as DST.
    """
    site_zones = sites.select("site_id", "time_zone")
    with_zones = lookup_join(
        lookup_join(shifts, site_zones, ["site_id"]),
        _find_transition_dates(site_zones),
        ["time_zone"],
    )
    can_skip_conversion = f"work_date BETWEEN {' AND '.join(_TRANSITION_DATE_RANGE)} AND NOT array_contains(changes, work_date)"
    zone = f"if({can_skip_conversion}, null, coalesce(time_zone, '{policy.timezone}'))"
    elapsed_segments = split_into_pieces(
        extend_once(with_zones, zone=zone), policy, zone="zone"
    )
    wall_clock_segments = pay_rules.pieces(policy)
    is_changed = " OR ".join(
        f"{a} != {b}" for a, b in zip(SHIFT_SEGMENTS, wall_clock_segments, strict=True)
    )
    daily_totals = summarize(
        elapsed_segments,
        PERSON_DAY,
        **sum_exprs(BANDS, pay_rules.bands(SHIFT_SEGMENTS, policy)),
        changed_shifts=f"count_if({is_changed})",
    )
    return summarize(
        daily_totals,
        PERSON,
        **wage_sums(compute_day_pay(policy)),
        **sum_exprs(["changed_shifts"]),
    )


def _find_transition_dates(zones: DataFrame) -> DataFrame:
    """Find each zone's work dates in ``_TRANSITION_DATE_RANGE`` whose shifts can span an offset transition.

    The result is materialized so that the broadcast size check sees the arrays' actual size.
    """
    start_utc, end_utc = (
        to_utc_micros(f"{midnight('day')} + {days * DAY}L", "time_zone")
        for days in (0, 2)
    )
    transition_dates = f"filter(sequence({', '.join(_TRANSITION_DATE_RANGE)}), day -> {end_utc} - {start_utc} != {2 * DAY}L)"
    return materialize(
        extend(zones.select("time_zone").dropna().distinct(), changes=transition_dates)
    )
