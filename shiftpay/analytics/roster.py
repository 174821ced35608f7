"""Compare the planned roster with the shifts actually worked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.clock import MINUTE, whole
from shiftpay.functions.pay_rules import compute_day_pay, exact
from shiftpay.operators.bands import person_days
from shiftpay.operators.intervals import with_covered_time, merge_spans
from shiftpay.operators.roster import valid_plans
from shiftpay.operators.shifts import PERSON_DAY, assign_pay_month
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, summarize, sum_exprs

_STATUS = """CASE covered_minutes
    WHEN 0 THEN 'missed'
    WHEN planned_minutes THEN 'worked'
    ELSE 'partial'
END"""


def compare_planned_to_actual(
    plans: DataFrame, shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the planned cost, actual cost and ``overrun`` per rostered person ID and month."""
    month_keys = ["person_id", "pay_month"]
    pay = compute_day_pay(policy)

    def compute_monthly_cost(df: DataFrame, prefix: str) -> DataFrame:
        agg_exprs = sum_exprs(
            [f"{prefix}_pay", f"{prefix}_overtime"], [pay.total, pay.overtime]
        )
        return summarize(
            assign_pay_month(person_days(df, policy)), month_keys, **agg_exprs
        )

    planned = compute_monthly_cost(
        valid_plans(plans, *PERSON_DAY, "start_us", "end_us"), "planned"
    )
    joined = planned.join(
        compute_monthly_cost(shifts, "actual"), month_keys, "left"
    ).fillna(0)
    comparison = extend(joined, overrun="actual_pay - planned_pay")
    return extend(
        comparison,
        **{name: exact(name) for name in comparison.columns if name not in month_keys},
    )


def compute_adherence(plans: DataFrame, shifts: DataFrame) -> DataFrame:
    """Compute each plan's minutes covered by shifts with the same person ID, regardless of name."""
    worked = merge_spans(shifts.filter("person_id IS NOT NULL"), ["person_id"])
    planned = valid_plans(plans, "person_id", "start_us", "end_us")
    coverage = with_covered_time(planned, worked, ["person_id"]).selectExpr(
        "plan_id",
        "person_id",
        f"{whole('end_us - start_us', MINUTE)} AS planned_minutes",
        f"{whole('covered_us', MINUTE)} AS covered_minutes",
    )
    return extend(coverage, status=_STATUS)
