"""Queries for each stage of the payroll pipeline, from the ``timesheet`` table to the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.functions.pay_rules import BANDS, HOURS, DaytimeBoundaries
from shiftpay.jobs import payroll as pay_run
from shiftpay.operators import bands, pay, report, shifts
from shiftpay.operators.shifts import PERSON_DAY
from shiftpay.sources import report_csv
from shiftpay.sources.tables import load_shifts, load_table
from shiftpay.toolkit.scratch import materialize_with, new_scratch_path

_OVERTIME_FLAGS = ("total_q", "is_overtime", "overtime_q")


def select_shift_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five string fields of every timesheet row, trimmed but not yet validated."""
    return shifts.select_shift_columns(
        load_table(spark, data_dir, "timesheet"), keep=["entry_id"]
    )


def parse_shift_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid row into a shift with its person, work date, timestamps and duration."""
    with_duration = bands.shift_quarters(load_shifts(spark, data_dir))
    return with_duration.select(
        "entry_id", *PERSON_DAY, "start_ts", "end_ts", "shift_q"
    )


def roll_overnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's start and end, and whether the end rolled over to the next day."""
    return load_shifts(spark, data_dir).selectExpr(
        "entry_id", "start_ts", "end_ts", "date(end_ts) > work_date AS ends_next_day"
    )


def assign_work_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's work date and pay month."""
    with_pay_month = shifts.assign_pay_month(load_shifts(spark, data_dir))
    return with_pay_month.select("entry_id", "work_date", "pay_month")


def band_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daytime boundaries for each shift's work date and the following day."""
    return bands.band_boundaries(load_shifts(spark, data_dir)).select(
        "entry_id", *DaytimeBoundaries._fields
    )


def shift_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's duration in whole quarter-hours."""
    return bands.shift_quarters(load_shifts(spark, data_dir)).select(
        "entry_id", "shift_q"
    )


def classify_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's daytime boundaries and which of the nine overlap cases applies."""
    classified = bands.classify_shift(
        bands.band_boundaries(load_shifts(spark, data_dir))
    )
    return classified.select("entry_id", *DaytimeBoundaries._fields, "shift_case")


def split_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each shift into daytime quarter-hours and evening quarter-hours before and after daytime."""
    return bands.split_bands(load_shifts(spark, data_dir)).select(
        "entry_id", *PERSON_DAY, *BANDS
    )


def daily_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shift counts and band totals per person and work date."""
    return bands.person_days(load_shifts(spark, data_dir))


def flag_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person-day's total time and any overtime beyond eight hours."""
    return pay.flag_overtime(daily_bands(spark, data_dir)).select(
        *PERSON_DAY, *_OVERTIME_FLAGS
    )


def overtime_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each person-day's overtime into the three tiers."""
    return pay.overtime_tiers(daily_bands(spark, data_dir)).select(
        *PERSON_DAY, *pay.TIER_COLUMNS
    )


def allocate_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each person-day's regular time into normal and evening quarter-hours."""
    allocated = pay.allocate_regular(daily_bands(spark, data_dir))
    return allocated.select(*PERSON_DAY, "normal_q", "evening_q")


def daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each person-day's quarter-hours into normal, evening and three overtime tiers."""
    hours = pay.daily_hours(daily_bands(spark, data_dir))
    return hours.select(*PERSON_DAY, *_OVERTIME_FLAGS, *HOURS)


def daily_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person-day's unrounded normal, evening, overtime and total pay."""
    with_pay = pay.daily_pay(pay.daily_hours(daily_bands(spark, data_dir)))
    return with_pay.select(*PERSON_DAY, *pay.PAY_COLUMNS)


def person_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each person's shifts, days, quarter-hours and unrounded pay for the report."""
    return report.person_totals(pay.daily_hours(daily_bands(spark, data_dir)))


def payroll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's salary with its evening and overtime parts, rounded to cents and unsorted."""
    return report.payroll_report(person_totals(spark, data_dir))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sorted for publication, as a single lazy query plan."""
    return report.sort_report(payroll_report(spark, data_dir))


def write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report to ``report.csv`` and read it back."""
    path = f"{output_dir or new_scratch_path(spark, 'report')}/report.csv"
    multiline_count_expr = (
        r"count_if(contains(concat_ws('', person_id, person_name), '\n'))"
    )
    report_df, metrics = materialize_with(
        payroll_report(spark, data_dir), with_line_breaks=multiline_count_expr
    )
    report_csv.write_report(report_df, path)
    return report_csv.read_report(
        spark, path, multi_line=metrics["with_line_breaks"] > 0
    )


def payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sorted payroll report for the whole table, logging any rows left unpaid."""
    return pay_run.payroll(load_table(spark, data_dir, "timesheet")).report
