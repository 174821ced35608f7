"""Reduce planned overtime by reassigning shifts to colleagues who have the day off.

The calendar, availability and offer DataFrames grow with headcount, but compress so well that
their size on disk makes them look small enough to broadcast. They always use sort-merge joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, xxhash64

from shiftpay.functions.clock import DAY, HOUR, QUARTER, date_of, midnight, from_micros
from shiftpay.functions.pay_rules import BANDS, Bands, compute_day_pay, exact
from shiftpay.operators.bands import split_bands
from shiftpay.operators.roster import valid_plans, validate_plans
from shiftpay.operators.shifts import PERSON_DAY
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, extend_once, summarize, sum_exprs
from shiftpay.toolkit.groups import Groups, with_row_number, apply_per_group
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import lookup_join, shuffle_partitions

_SITE_DAY_KEY = ("site_id", "work_date")
_WHOLE_DAY_BANDS = Bands.prefixed("whole")
_CALENDAR_ENTRY = f"struct(work_date AS first_day, {date_of('end_us - 1')} AS last_day, start_us, end_us)"

# An ID with more than 24 planned hours on at least this many days is treated as shared.
_IMPOSSIBLE_DAYS = 3


@dataclass(frozen=True)
class WorkLimits:
    """Minimum rest and maximum consecutive work days for a colleague receiving a shift."""

    min_rest_hours: int = 11
    max_streak_days: int = 6

    def allow(self, shift: str, calendar: str) -> str:
        """Build a predicate for whether ``shift`` can be added to the ``calendar`` array within the limits."""
        min_rest_us = f"{self.min_rest_hours * HOUR}L"
        dates_overlap = f"other.first_day <= {shift}.last_day AND {shift}.first_day <= other.last_day"
        violates_rest = f"other.start_us < {shift}.end_us + {min_rest_us} AND {shift}.start_us < other.end_us + {min_rest_us}"
        no_conflict = (
            f"NOT exists({calendar}, other -> ({dates_overlap}) OR ({violates_rest}))"
        )
        return f"{no_conflict} AND {self.allow_day(f'{shift}.first_day', f'{calendar}.first_day')}"

    def allow_day(self, day: str, worked: str) -> str:
        """Build a predicate for whether adding ``day`` to the ``worked`` array respects the streak limit."""
        offsets = f"sequence(1, {self.max_streak_days})"
        days_since_off, days_until_off = (
            f"array_position(transform({offsets}, step -> array_contains({worked}, {day} {sign} step)), false)"
            for sign in "-+"
        )
        return f"coalesce(nullif({days_since_off}, 0) + nullif({days_until_off}, 0) - 1 <= {self.max_streak_days}, false)"

    def barred_days(self, worked: str) -> str:
        """Build an array expression of the days off that ``allow_day`` rejects.

        The result may also include worked days. ``worked`` must be sorted.
        """
        limit = self.max_streak_days
        span_days = f"datediff(get({worked}, place + {limit - 1}), day)"
        blocked_days = (
            f"transform(sequence({span_days} - {limit}, {limit}), step -> day + step)"
        )
        return f"flatten(transform({worked}, (day, place) -> if({span_days} <= {limit}, {blocked_days}, array())))"


def propose_handovers(
    plans: DataFrame,
    employees: DataFrame,
    policy: PayPolicy = STANDARD_POLICY,
    limits: WorkLimits | None = None,
    attempts: int = 3,
) -> DataFrame:
    """Return one row per planned shift that should be reassigned, with the resulting savings.

    The shifts of a person-day with overtime are offered shortest first, as long as each one lowers
    both overtime pay and total pay. A colleague is eligible if the site is their home site, they
    are employed on the date, they have nothing planned or proposed on any calendar day the shift
    overlaps, and the ``limits`` still hold if they accept all of their proposals. In each of the
    ``attempts``, an offer is matched to a different colleague, larger savings first.

    Overtime under an ID that is evidently shared by several people is a data entry artifact rather
    than overwork. Those offers get the lowest priority and are flagged with ``from_shared_id``.

    The savings add up to the exact change in the roster's cost if all proposals are accepted.
    """
    limits = limits or WorkLimits()
    planned = valid_plans(plans, *PERSON_DAY, "site_id", "start_us", "end_us")
    roster = materialize(split_bands(planned, policy))
    candidates = apply_per_group(
        roster, PERSON_DAY, partial(_find_handover_candidates, policy=policy)
    )
    cost_saving_shifts = materialize(
        candidates.filter("overtime_saved > 0 AND pay_saved > 0")
    )
    offers = materialize(_flag_shared_ids(cost_saving_shifts))

    busy_intervals = _get_busy_intervals(roster, "person_id").union(
        materialize(_get_invalid_plan_intervals(plans))
    )
    matches = []
    for attempt in range(attempts):
        calendars = materialize(_build_calendars(busy_intervals))
        colleagues = materialize(
            _find_available_colleagues(offers, employees, calendars, limits)
        )
        matches.append(
            materialize(
                _apply_work_limits(
                    _match_offers(offers, colleagues, attempt), calendars, limits
                )
            )
        )
        busy_intervals = busy_intervals.union(
            _get_busy_intervals(matches[-1], "colleague_id")
        )
        offers = offers.join(
            matches[-1].select("plan_id").hint("merge"), "plan_id", "anti"
        )

    accepted = reduce(DataFrame.unionByName, matches)
    return apply_per_group(
        accepted, PERSON_DAY, partial(_with_savings, policy=policy)
    ).selectExpr(
        "plan_id",
        *_SITE_DAY_KEY,
        f"{from_micros('start_us')} AS start_ts",
        f"{from_micros('end_us')} AS end_ts",
        "person_id AS from_person_id",
        "colleague_id AS to_person_id",
        f"{exact('overtime_saved')} AS overtime_saved",
        f"{exact('pay_saved')} AS pay_saved",
        "from_shared_id",
    )


def _flag_shared_ids(offers: DataFrame) -> DataFrame:
    overbooked = offers.filter(f"{_WHOLE_DAY_BANDS.total} > {DAY // QUARTER}")
    shared_flags = summarize(
        overbooked,
        ["person_id"],
        shared=f"count(DISTINCT work_date) >= {_IMPOSSIBLE_DAYS}",
    )
    return extend(
        lookup_join(offers, shared_flags, ["person_id"]),
        from_shared_id="shared IS TRUE",
    ).drop("shared")


def _find_handover_candidates(
    roster: DataFrame, days: Groups, policy: PayPolicy
) -> DataFrame:
    totals = days.totals(roster, **sum_exprs(_WHOLE_DAY_BANDS, BANDS))
    candidates = totals.filter(
        f"{_WHOLE_DAY_BANDS.total} > {policy.regular_q} AND site_id IS NOT NULL"
    )
    return _with_savings(candidates, days, policy)


def _with_savings(shifts: DataFrame, days: Groups, policy: PayPolicy) -> DataFrame:
    """Add the marginal savings of reassigning each shift after the day's shorter shifts."""
    reassigned = Bands.prefixed("gone")
    order_by = [expr(BANDS.total), "plan_id"]
    running_totals = days.running(
        shifts, order_by, **dict(zip(reassigned, BANDS, strict=True))
    )
    bands_after = Bands(
        *(
            f"({total} - {removed})"
            for total, removed in zip(_WHOLE_DAY_BANDS, reassigned, strict=True)
        )
    )
    bands_before = Bands(
        *(
            f"({remaining} + {current})"
            for remaining, current in zip(bands_after, BANDS, strict=True)
        )
    )
    pay_before, pay_after, colleague_pay = (
        compute_day_pay(policy, bands) for bands in (bands_before, bands_after, BANDS)
    )
    return extend(
        running_totals,
        overtime_saved=f"{pay_before.overtime} - {pay_after.overtime} - {colleague_pay.overtime}",
        pay_saved=f"{pay_before.total} - {pay_after.total} - {colleague_pay.total}",
    ).drop(*reassigned)


def _get_busy_intervals(shifts: DataFrame, id_col: str) -> DataFrame:
    return shifts.selectExpr(f"{id_col} AS colleague_id", "start_us", "end_us")


def _get_invalid_plan_intervals(plans: DataFrame) -> DataFrame:
    """Return full-day busy intervals for the start and end dates of plans with invalid times.

    These plans cannot be priced, but their dates should not count as days off.
    """
    invalid_plans = validate_plans(plans).filter("reason != 'vacant'")
    plan_dates = extend(
        invalid_plans, day="explode(array(date(start_ts), date(end_ts)))"
    ).filter("day IS NOT NULL")
    return _get_busy_intervals(
        extend(plan_dates, start_us=midnight("day"), end_us=midnight("day + 1")),
        "person_id",
    )


def _build_calendars(busy_intervals: DataFrame) -> DataFrame:
    """Build each colleague's ``calendar`` array, with one entry per shift start date."""
    with_date = extend(busy_intervals, work_date=date_of("start_us"))
    days = summarize(
        with_date,
        ["colleague_id", "work_date"],
        start_us="min(start_us)",
        end_us="max(end_us)",
    )
    return summarize(
        days, ["colleague_id"], calendar=f"collect_list({_CALENDAR_ENTRY})"
    )


def _find_available_colleagues(
    offers: DataFrame, employees: DataFrame, calendars: DataFrame, limits: WorkLimits
) -> DataFrame:
    """Return the employees available to start a shift on each date with offers.

    The arrays of offered and unavailable dates are both bounded by the number of calendar days,
    and their difference is taken before exploding.
    """
    offer_dates = summarize(offers, ["site_id"], wanted="collect_set(work_date)")
    staff = employees.selectExpr(
        "person_id AS colleague_id", "site_id", "hired_on", "left_on"
    )
    candidates = (
        lookup_join(staff, offer_dates, ["site_id"], "inner")
        .repartition(shuffle_partitions(staff), "colleague_id")
        .transform(_with_calendar, calendars)
    )
    available_dates = f"array_except(wanted, concat(worked, calendar.last_day, {limits.barred_days('worked')}))"
    available = extend(
        extend(candidates, worked="sort_array(calendar.first_day)"),
        work_date=f"explode({available_dates})",
    )
    is_employed = "work_date BETWEEN coalesce(hired_on, work_date) AND coalesce(left_on, work_date)"
    return available.filter(is_employed).select(*_SITE_DAY_KEY, "colleague_id")


def _with_calendar(rows: DataFrame, calendars: DataFrame) -> DataFrame:
    joined = rows.join(calendars.hint("merge"), "colleague_id", "left")
    return extend(joined, calendar="coalesce(calendar, array())")


def _match_offers(offers: DataFrame, colleagues: DataFrame, attempt: int) -> DataFrame:
    """Join offers to colleagues by row number per site and date. Colleague order varies by attempt."""
    colleague_order = [
        xxhash64("colleague_id", "work_date", lit(attempt)),
        "colleague_id",
    ]
    return with_row_number(
        offers, _SITE_DAY_KEY, ["from_shared_id", desc("pay_saved"), "plan_id"], "place"
    ).join(
        with_row_number(colleagues, _SITE_DAY_KEY, colleague_order, "place").hint(
            "merge"
        ),
        [*_SITE_DAY_KEY, "place"],
    )


def _apply_work_limits(
    matched: DataFrame, calendars: DataFrame, limits: WorkLimits
) -> DataFrame:
    """Greedily accept each colleague's offers in priority order, skipping any that violate the limits.

    Each colleague has at most one offer per day.
    """
    sortable_offer = f"struct(from_shared_id, -pay_saved, plan_id, {_CALENDAR_ENTRY} AS entry, struct(*) AS offer)"
    queues = summarize(
        matched, ["colleague_id"], queue=f"sort_array(collect_list({sortable_offer}))"
    )
    append_if_allowed = f"if({limits.allow('next.entry', 'so_far')}, concat(so_far, array(next.entry)), so_far)"
    booked = extend_once(
        _with_calendar(queues, calendars),
        booked=f"aggregate(queue, calendar, (so_far, next) -> {append_if_allowed})",
    )
    return booked.selectExpr(
        "inline(filter(queue, next -> array_contains(booked, next.entry)).offer)"
    )
