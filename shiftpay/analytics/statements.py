"""Monthly statements: payslips, year-to-date totals and arrears."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from shiftpay.functions.clock import month_of
from shiftpay.functions.pay_rules import (
    BANDS,
    Bands,
    cents,
    compute_day_pay,
    round_to_cents,
)
from shiftpay.operators.bands import person_days
from shiftpay.operators.pay import daily_hours
from shiftpay.operators.report import compute_monthly_wages
from shiftpay.operators.shifts import PERSON, PERSON_MONTH, assign_pay_month
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, summarize


def payslips(shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY) -> DataFrame:
    """Return one payslip per person and month, whose ``items`` sum to the month's exact pay.

    All hours earn the base wage. Evening hours and each overtime tier add a premium line item.
    """
    wage = policy.hourly_wage
    rates = {
        "base": ("total_q", wage),
        "evening": ("evening_q", policy.evening_extra),
        "overtime_25": ("ot25_q", wage * (policy.tier1_factor - 1)),
        "overtime_50": ("ot50_q", wage * (policy.tier2_factor - 1)),
        "overtime_100": ("ot100_q", wage * (policy.tier3_factor - 1)),
    }
    item_structs = ", ".join(
        f"""struct(
            '{item}' AS item,
            cast(sum({quarters}) * 0.25 AS decimal(18, 2)) AS paid_hours,
            cast({rate:f} AS decimal(8, 4)) AS hourly_rate,
            cast(sum({quarters}) * {rate / 4:f} AS decimal(18, 6)) AS amount)"""
        for item, (quarters, rate) in rates.items()
    )
    return summarize(
        assign_pay_month(daily_hours(person_days(shifts, policy), policy)),
        PERSON_MONTH,
        items=f"filter(array({item_structs}), line -> line.item = 'base' OR line.paid_hours != 0)",
    )


def explode_payslip_items(df: DataFrame) -> DataFrame:
    """Explode payslips into one row per line item."""
    return df.selectExpr(*PERSON_MONTH, "inline(items)")


def compute_year_to_date(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute monthly salaries with running totals for the calendar year.

    ``salary_change`` is relative to the previous calendar month, and is null if that month had no work.
    """
    monthly_wages = extend(
        compute_monthly_wages(shifts, policy),
        month_number="year(pay_month) * 12 + month(pay_month)",
    ).repartition(*PERSON)
    ytd_window = Window.partitionBy(*PERSON, year("pay_month")).orderBy("month_number")
    prev_month_window = (
        Window.partitionBy(*PERSON).orderBy("month_number").rangeBetween(-1, -1)
    )
    amounts = {
        "ytd_salary": F.sum("salary").over(ytd_window),
        "ytd_overtime": F.sum("overtime_part").over(ytd_window),
        "salary_change": col("salary") - F.max("salary").over(prev_month_window),
    }
    return extend(monthly_wages, **amounts).selectExpr(
        *PERSON_MONTH,
        "salary",
        *(f"{round_to_cents(name)} AS {name}" for name in amounts),
    )


def compute_arrears(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY, closing_day: int = 6
) -> DataFrame:
    """Compute each pay run's payment per work month, based on when shifts were received.

    A month's run closes at the start of ``closing_day`` of the next month, and late-arriving
    shifts go into a later run. They can push an already paid day into overtime, so each run pays
    the rounded salary to date minus what earlier runs paid.
    """
    open_run_month = month_of(f"date_sub(date(received_at), {closing_day - 1})")
    with_run_month = extend(
        shifts, run_month=f"greatest({month_of('work_date')}, {open_run_month})"
    )
    month_keys = [*PERSON, "work_month"]
    daily_increments = extend(
        person_days(with_run_month, policy, by=[*PERSON, "run_month"]),
        work_month=month_of("work_date"),
    ).repartition(*month_keys)

    cumulative_bands = Bands.prefixed("known")
    day_window = Window.partitionBy(*month_keys, "work_date").orderBy("run_month")
    band_pairs = list(zip(cumulative_bands, BANDS, strict=True))
    previous_bands = Bands(*(f"({total} - {delta})" for total, delta in band_pairs))
    pay_runs = summarize(
        extend(
            daily_increments,
            **{total: F.sum(delta).over(day_window) for total, delta in band_pairs},
        ),
        [*month_keys, "run_month"],
        shifts="sum(shifts)",
        added=f"sum({compute_day_pay(policy, cumulative_bands).total} - {compute_day_pay(policy, previous_bands).total})",
    )
    month_window = Window.partitionBy(*month_keys).orderBy("run_month")
    return extend(pay_runs, earned=F.sum("added").over(month_window)).selectExpr(
        *month_keys,
        "run_month",
        "shifts",
        f"{cents('earned')} AS salary_to_date",
        round_to_cents(f"{cents('earned')} - {cents('earned - added')}")
        + " AS payment",
    )
