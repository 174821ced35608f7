"""Aggregate person-days into wages per person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftpay.functions.pay_rules import (
    HOURS,
    Pay,
    cents,
    compute_day_pay,
    round_to_cents,
)
from shiftpay.operators.bands import person_days
from shiftpay.operators.pay import daily_pay
from shiftpay.operators.shifts import PERSON, PERSON_MONTH, assign_pay_month
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import summarize, sum_exprs

WAGE_COLUMNS = ("salary", "evening_part", "overtime_part")


def person_totals(
    hours: DataFrame, policy: PayPolicy = STANDARD_POLICY, by: Sequence[str] = PERSON
) -> DataFrame:
    """Aggregate ``daily_hours`` output per person: shifts, days, quarter-hours and unrounded pay."""
    totals = summarize(
        hours, by, shifts="sum(shifts)", days="count(*)", **sum_exprs(HOURS)
    )
    return daily_pay(totals, policy).drop("total_pay")


def payroll_report(totals: DataFrame, keep: Sequence[str] = PERSON) -> DataFrame:
    """Round ``person_totals`` output to cents to produce the ``WAGE_COLUMNS``.

    The evening and overtime parts are the full pay for those hours, not premiums, and are
    included in the salary.
    """
    return totals.selectExpr(
        *keep,
        f"{round_to_cents('normal_pay + evening_pay + overtime_pay')} AS salary",
        f"{round_to_cents('evening_pay')} AS evening_part",
        f"{round_to_cents('overtime_pay')} AS overtime_part",
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by ID as a string (10 before 2), then by name, in code point order with nulls first."""
    return report.orderBy(*PERSON)


def wage_columns(pay: Pay) -> dict[str, str]:
    """Build SQL expressions for the ``WAGE_COLUMNS``, each rounded to cents independently."""
    amounts = (pay.total, pay.evening, pay.overtime)
    return dict(zip(WAGE_COLUMNS, map(cents, amounts), strict=True))


def wage_sums(pay: Pay) -> dict[str, str]:
    """Build aggregates for the ``WAGE_COLUMNS`` that sum exact daily pay and round once."""
    return wage_columns(Pay(*(f"sum({amount})" for amount in pay)))


def compute_wages(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY, by: Sequence[str] = PERSON
) -> DataFrame:
    """Compute the unsorted payroll report, treating all shifts as one pay period."""
    return summarize(
        person_days(shifts, policy, by), by, **wage_sums(compute_day_pay(policy))
    )


def compute_monthly_wages(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute days worked and wages per person and month, based on each shift's start date."""
    days = assign_pay_month(person_days(shifts, policy))
    return summarize(
        days, PERSON_MONTH, days="count(*)", **wage_sums(compute_day_pay(policy))
    )
