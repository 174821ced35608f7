"""Dashboard aggregates computed in bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg, unix_date

from shiftpay.functions.clock import minute_of_day
from shiftpay.functions.pay_rules import compute_day_pay, exact
from shiftpay.operators.bands import person_days
from shiftpay.operators.shifts import assign_pay_month
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, summarize


def estimate_pay_quantiles(
    shifts: DataFrame,
    policy: PayPolicy = STANDARD_POLICY,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate daily pay percentiles per month, with a relative rank error of at most ``1 / accuracy``."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    monthly = summarize(
        extend(
            assign_pay_month(person_days(shifts, policy)),
            pay=compute_day_pay(policy).total,
        ),
        ["pay_month"],
        person_days="count(*)",
        amounts=f"percentile_approx(pay, array({quantiles_sql}), {accuracy})",
    )
    return monthly.selectExpr(
        "*", "posexplode(amounts) AS (position, amount)"
    ).selectExpr(
        "pay_month",
        f"array({', '.join(map(str, percentiles))})[position] AS percentile",
        "person_days",
        f"{exact('amount')} AS daily_amount",
    )


def estimate_active_people(
    shifts: DataFrame, window_days: int = 28, sketch_bits: int = 13
) -> DataFrame:
    """Estimate the distinct person IDs per site and work date over the trailing ``window_days``.

    Builds one HyperLogLog sketch per site-day and merges the sketches over a rolling window. The
    default sketch size has a standard error of about 1%.
    """
    sketches = summarize(
        shifts.filter("person_id IS NOT NULL"),
        ["site_id", "work_date"],
        shifts="count(*)",
        sketch=f"hll_sketch_agg(person_id, {sketch_bits})",
    )
    rolling_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("work_date"))
        .rangeBetween(1 - window_days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window))
    return extend(sketches, active_people=estimate).drop("sketch")


def find_common_shift_times(shifts: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the start and end time pairs that account for at least ``min_percent`` of a site's shifts.

    Minute-of-day pairs have bounded cardinality, so they are counted exactly in a single pass.
    """
    pair_counts = summarize(
        extend(
            shifts,
            start_minute=minute_of_day("start_us"),
            end_minute=minute_of_day("end_us"),
        ),
        ["site_id", "start_minute", "end_minute"],
        estimated_shifts="count(*)",
    )
    site_shifts = F.sum("estimated_shifts").over(Window.partitionBy("site_id"))
    return (
        extend(pair_counts, site_shifts=site_shifts)
        .filter(f"estimated_shifts * 100 >= site_shifts * {min_percent}")
        .select(
            "site_id", "start_minute", "end_minute", "site_shifts", "estimated_shifts"
        )
    )
