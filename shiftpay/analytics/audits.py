"""Payroll audits for overpayments and underpayments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, row_number

from shiftpay.functions.clock import MINUTE, QUARTER, from_micros, whole
from shiftpay.functions.pay_rules import (
    BANDS,
    Bands,
    cents,
    compute_day_pay,
    exact,
    pieces,
    round_to_cents,
)
from shiftpay.operators.bands import person_days, split_bands
from shiftpay.operators.intervals import find_overlaps
from shiftpay.operators.shifts import (
    PERSON,
    PERSON_DAY,
    PERSON_MONTH,
    assign_pay_month,
    assign_work_date,
)
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, null_safe_join, summarize, sum_exprs
from shiftpay.toolkit.skew import lookup_join

_EMPLOYMENT_REASON = """CASE
    WHEN person_id IS NULL THEN 'no_id'
    WHEN registered IS NULL THEN 'unknown_id'
    WHEN work_date < hired_on THEN 'before_hire'
    WHEN work_date > left_on THEN 'after_leaving'
END"""


def find_duplicate_overpayments(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find people paid for duplicate shifts (same start and end), with their deduplicated salary."""
    deduplicated = summarize(shifts, [*PERSON, "start_us", "end_us"], copies="count(*)")
    claimed_bands = Bands.prefixed("claimed")
    daily = summarize(
        split_bands(assign_work_date(deduplicated), policy),
        PERSON_DAY,
        surplus="sum(copies - 1)",
        **sum_exprs(claimed_bands, (f"{band} * copies" for band in BANDS)),
        **sum_exprs(BANDS),
    )
    person_totals = summarize(
        daily,
        PERSON,
        surplus_shifts="sum(surplus)",
        salary=cents(f"sum({compute_day_pay(policy, claimed_bands).total})"),
        salary_once=cents(f"sum({compute_day_pay(policy).total})"),
    )
    return extend(
        person_totals.filter("surplus_shifts > 0"),
        overpaid=round_to_cents("salary - salary_once"),
    )


def overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Find shifts that overlap others by the same person, with the overlap count and minutes."""
    return find_overlaps(shifts, PERSON, "entry_id").selectExpr(
        "entry_id",
        *PERSON,
        f"{from_micros('start_us')} AS start_ts",
        f"{from_micros('end_us')} AS end_ts",
        "others AS other_shifts",
        f"{whole('shared_us', MINUTE)} AS shared_minutes",
    )


def truncation_loss(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find person-months that lose minutes because each shift segment is truncated to quarter hours."""
    duration_us = "end_us - start_us"
    lost_minutes = whole(f"{duration_us} - {pieces(policy).total} * {QUARTER}L", MINUTE)
    monthly = summarize(
        extend(assign_pay_month(shifts), lost=lost_minutes),
        PERSON_MONTH,
        shifts="count(*)",
        worked_minutes=f"sum({whole(duration_us, MINUTE)})",
        losing_shifts="count_if(lost > 0)",
        lost_minutes="sum(lost)",
    )
    return monthly.filter("losing_shifts > 0")


def pay_outside_employment(
    shifts: DataFrame, employees: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Sum pay outside employment by person and ``reason``: no ID, unknown ID, before hire or after leaving."""
    employee_lookup = employees.selectExpr(
        "person_id", "hired_on", "left_on", "true AS registered"
    )
    classified = extend(
        lookup_join(shifts, employee_lookup, ["person_id"]), reason=_EMPLOYMENT_REASON
    )
    return summarize(
        person_days(
            classified.filter("reason IS NOT NULL"), policy, by=[*PERSON, "reason"]
        ),
        [*PERSON, "reason"],
        days="count(*)",
        first_date="min(work_date)",
        last_date="max(work_date)",
        total_pay=exact(f"sum({compute_day_pay(policy).total})"),
    )


def find_pay_outliers(
    shifts: DataFrame,
    policy: PayPolicy = STANDARD_POLICY,
    min_days: int = 10,
    mad_threshold: int = 5,
    min_difference: Decimal = Decimal("15.00"),
) -> DataFrame:
    """Find outliers in each person's daily pay using the median absolute deviation (MAD).

    Window partitions hold one row per day worked, so their size is bounded by the date range.
    """
    daily = person_days(shifts, policy).selectExpr(
        *PERSON_DAY, f"{compute_day_pay(policy).total} AS pay"
    )
    with_day_count = extend(daily, days=count("*").over(Window.partitionBy(*PERSON)))
    with_median_pay = _with_median(
        with_day_count.filter(f"days >= {min_days}"), "pay", "usual"
    )
    with_mad = _with_median(
        extend(with_median_pay, difference="abs(pay - usual)"),
        "difference",
        "deviation",
    )
    is_outlier = f"difference > {mad_threshold} * deviation AND {exact('difference')} > {min_difference}"
    return with_mad.filter(is_outlier).selectExpr(
        *PERSON_DAY,
        f"{exact('pay')} AS total_pay",
        f"{exact('usual')} AS usual_pay",
        f"{exact('deviation')} AS usual_deviation",
    )


def audit_sample(shifts: DataFrame, sample_size: int = 5) -> DataFrame:
    """Sample shifts stratified by site and month, with a ``weight`` that scales them to their stratum.

    The sample takes the smallest SHA-256 digests of ``audit:<entry_id>``, so it is reproducible.
    Spark keeps only each task's top rows per stratum before the shuffle.
    """
    group_cols = ["site_id", "pay_month"]
    entries = assign_pay_month(shifts).select("entry_id", *group_cols)
    hashed = extend(entries, ticket="sha2(concat('audit:', entry_id), 256)")
    hash_rank = row_number().over(Window.partitionBy(*group_cols).orderBy("ticket"))
    sampled = extend(hashed, draw=hash_rank).filter(f"draw <= {sample_size}")
    return null_safe_join(
        sampled, summarize(entries, group_cols, group_shifts="count(*)"), group_cols
    ).selectExpr(
        "entry_id",
        *group_cols,
        "draw",
        "group_shifts",
        f"group_shifts / least(group_shifts, {sample_size}) AS weight",
    )


def _with_median(daily: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each person's median of ``value_col`` as ``output_col``, using the lower median for even counts."""
    window = Window.partitionBy(*PERSON).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median = expr(f"max(if(position = (days + 1) div 2, {value_col}, null))").over(
        unbounded_window
    )
    return extend(
        extend(daily, position=row_number().over(window)), **{output_col: median}
    )
