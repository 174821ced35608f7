"""Metrics for working hours, rest periods and site staffing.

Shifts are aggregated per day or per minute before any window function, so window partition size
is bounded by the date range regardless of how many shifts a person or site has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, unix_date

from shiftpay.functions.clock import DAY, MINUTE, date_of, from_micros, whole
from shiftpay.functions.pay_rules import compute_day_pay, exact
from shiftpay.operators.bands import person_days, shift_quarters
from shiftpay.operators.intervals import (
    split_into_slots,
    merge_spans,
    explode_endpoints,
)
from shiftpay.operators.shifts import PERSON, PERSON_DAY
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, summarize


def compute_rolling_hours(shifts: DataFrame) -> DataFrame:
    """Compute quarter-hours worked per person-day, with totals over the trailing 7 and 28 calendar days."""
    daily_totals = summarize(
        shift_quarters(shifts), PERSON_DAY, worked_q="sum(shift_q)"
    )
    person_window = Window.partitionBy(*PERSON).orderBy("day_number")
    window_7d = person_window.rangeBetween(-6, 0)
    window_28d = person_window.rangeBetween(-27, 0)
    return extend(
        extend(daily_totals, day_number="unix_date(work_date)"),
        last_7_q=F.sum("worked_q").over(window_7d),
        last_28_q=F.sum("worked_q").over(window_28d),
        days_in_7=count("*").over(window_7d),
    ).drop("day_number")


def compute_work_periods(shifts: DataFrame) -> DataFrame:
    """Merge shifts into continuous work periods, each with its double-counted minutes and preceding rest."""
    duration_minutes = whole("end_us - start_us", MINUTE)
    periods = merge_spans(
        shifts, PERSON, shifts="count(*)", claimed=f"sum({duration_minutes})"
    )
    previous_end = lag("end_us").over(Window.partitionBy(*PERSON).orderBy("start_us"))
    return extend(periods, previous_end_us=previous_end).selectExpr(
        *PERSON,
        f"{from_micros('start_us')} AS period_start",
        f"{from_micros('end_us')} AS period_end",
        "shifts",
        f"claimed - {duration_minutes} AS excess_minutes",
        f"{whole('start_us - previous_end_us', MINUTE)} AS rest_minutes",
    )


def work_streaks(shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY) -> DataFrame:
    """Return streaks of consecutive work dates, with their overtime day count and total pay."""
    row_number = F.row_number().over(Window.partitionBy(*PERSON).orderBy("work_date"))
    days = extend(
        person_days(shifts, policy), streak=unix_date("work_date") - row_number
    )
    pay = compute_day_pay(policy)
    return summarize(
        days,
        [*PERSON, "streak"],
        first_date="min(work_date)",
        last_date="max(work_date)",
        days="count(*)",
        overtime_days=f"count_if({pay.overtime} > 0)",
        total_pay=exact(f"sum({pay.total})"),
    ).drop("streak")


def peak_staffing(shifts: DataFrame) -> DataFrame:
    """Return peak concurrent shifts, first peak time and unstaffed minutes per site and calendar date."""
    site_day_keys = ["site_id", "slot_us"]
    deltas = summarize(
        explode_endpoints(split_into_slots(shifts, DAY)),
        [*site_day_keys, "at_us"],
        step="sum(step)",
    )
    window = Window.partitionBy(*site_day_keys).orderBy("at_us")
    staffing_levels = extend(
        deltas, running=F.sum("step").over(window), until_us=lead("at_us").over(window)
    )
    daily_stats = summarize(
        staffing_levels,
        site_day_keys,
        peak="min(struct(-running AS negated, at_us))",
        staffed_us="sum(if(running > 0, until_us - at_us, 0))",
    )
    return daily_stats.selectExpr(
        "site_id",
        f"{date_of('slot_us')} AS calendar_date",
        "-peak.negated AS peak_shifts",
        f"{from_micros('peak.at_us')} AS peak_at",
        f"{whole(f'{DAY}L - staffed_us', MINUTE)} AS unstaffed_minutes",
    )
