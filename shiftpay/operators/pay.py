"""Calculate hours and pay from each person-day's band totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions import pay_rules
from shiftpay.functions.pay_rules import BANDS, HOURS, Pay, exact
from shiftpay.policy import STANDARD_POLICY, Policy
from shiftpay.toolkit.frames import extend, propagate_nulls

PAY_COLUMNS = ("normal_pay", "evening_pay", "overtime_pay", "total_pay")
TIER_COLUMNS = HOURS[2:]


def flag_overtime(days: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``total_q``, ``is_overtime`` and ``overtime_q``. Only time beyond a full regular day is overtime."""
    columns = {
        "total_q": BANDS.total,
        "is_overtime": f"{BANDS.total} > {policy.regular_q}",
        "overtime_q": f"greatest({BANDS.total} - {policy.regular_q}, 0)",
    }
    return extend(days, **propagate_nulls(BANDS, columns))


def overtime_tiers(days: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``ot25_q``, ``ot50_q`` and ``ot100_q``, the overtime in each tier."""
    tiers = dict(
        zip(TIER_COLUMNS, pay_rules.split_into_tiers(BANDS.total, policy), strict=True)
    )
    return extend(days, **propagate_nulls(BANDS, tiers))


def allocate_regular(days: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``normal_q`` and ``evening_q`` by allocating regular hours from the bands in order."""
    hours = pay_rules.hours(BANDS, policy)
    regular_exprs = {"normal_q": hours.normal_q, "evening_q": hours.evening_q}
    return extend(days, **propagate_nulls(BANDS, regular_exprs))


def daily_hours(days: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Split each day into normal, evening and overtime quarter-hours that sum to its total."""
    return overtime_tiers(allocate_regular(flag_overtime(days, policy), policy), policy)


def daily_pay(hours: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``PAY_COLUMNS`` to the output of ``daily_hours``, without rounding."""
    return extend(hours, **pay_columns(pay_rules.compute_pay(HOURS, policy)))


def pay_columns(pay: Pay) -> dict[str, str]:
    """Return SQL expressions for the ``PAY_COLUMNS`` as unrounded decimals."""
    return dict(zip(PAY_COLUMNS, map(exact, (*pay, pay.total)), strict=True))
