"""Compute monthly wages directly from time clock punches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.pay_rules import compute_day_pay
from shiftpay.operators.bands import person_days
from shiftpay.operators.punches import (
    PUNCH_COLUMNS,
    UNUSABLE_REASON,
    pair_punches,
    pairs_to_shifts,
)
from shiftpay.operators.report import wage_sums
from shiftpay.operators.shifts import assign_pay_month
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import summarize
from shiftpay.toolkit.scratch import materialize


def compute_punch_payroll(
    punches: DataFrame, follow_up_path: str, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Pair punches into shifts and compute wages per person ID and month from their exact timestamps.

    Invalid and unpaired punches are written to a new table at ``follow_up_path`` with their ``reason``.
    """
    pairs = materialize(pair_punches(punches))
    validated = punches.selectExpr(*PUNCH_COLUMNS, f"{UNUSABLE_REASON} AS reason")
    unpaired = pairs.filter("status != 'shift'").select(*PUNCH_COLUMNS, "status")
    validated.filter("reason IS NOT NULL").distinct().union(unpaired).write.parquet(
        follow_up_path
    )

    days = assign_pay_month(
        person_days(pairs_to_shifts(pairs), policy, by=["person_id"])
    )
    return summarize(
        days,
        ["person_id", "pay_month"],
        shifts="sum(shifts)",
        **wage_sums(compute_day_pay(policy)),
    )
