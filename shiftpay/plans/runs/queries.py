"""Monthly pay runs, statements and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.analytics import adjustments, misdating, statements
from shiftpay.functions.fields import HEADINGS
from shiftpay.jobs.corrections import StoredTimesheet
from shiftpay.jobs.history import TimesheetHistory
from shiftpay.jobs.incremental import IncrementalLedger
from shiftpay.jobs.monthly import MonthlyPayroll
from shiftpay.jobs.validation import validate_timesheet
from shiftpay.operators.shifts import PERSON_DAY
from shiftpay.sources.store import Store
from shiftpay.sources.tables import load_shifts, load_table
from shiftpay.toolkit.scratch import new_run_folder, save, new_scratch_path


def quarantine_bad_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid shifts and return the quarantined rows as received, each with its reason."""
    run_dir = new_run_folder(spark, output_dir, "validation")
    result = validate_timesheet(load_table(spark, data_dir, "timesheet"), run_dir)
    return result.quarantine.select("entry_id", *HEADINGS, "reason")


def monthly_payroll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stored wages per person and month after a full run and a rerun of the latest month."""
    table = MonthlyPayroll(
        spark, output_dir or new_scratch_path(spark, "monthly-payroll")
    )
    shifts = load_shifts(spark, data_dir)
    table.run(shifts)
    if months := table.months():
        table.run(shifts, months[-1])
    return table.read()


def incremental_daily_pay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the timesheet incrementally in monthly batches and return the daily pay ledger."""
    ledger = IncrementalLedger(spark, output_dir or new_scratch_path(spark, "ledger"))
    ledger.apply_loads(load_table(spark, data_dir, "timesheet"))
    return ledger.read().select(
        *PERSON_DAY,
        "shifts",
        "overtime_pay",
        "total_pay",
        "first_load",
        "last_load",
        "loads",
    )


def merge_timesheet_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all updates, inserts and deletes into a stored copy of the timesheet and return it."""
    timesheet = StoredTimesheet(
        Store(spark, output_dir or new_scratch_path(spark, "timesheet"))
    )
    timesheet.load(load_table(spark, data_dir, "timesheet"))
    timesheet.merge(load_table(spark, data_dir, "timesheet_changes"))
    return timesheet.entries()


def timesheet_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return an SCD Type 2 audit trail: every version of each entry with its validity period."""
    history = TimesheetHistory(
        Store(spark, output_dir or new_scratch_path(spark, "history"))
    )
    history.record(
        load_table(spark, data_dir, "timesheet"),
        load_table(spark, data_dir, "timesheet_changes"),
    )
    return history.versions()


def misdated_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find January shifts misdated to the previous year, with the pay impact of correcting them."""
    return misdating.correct_years(load_shifts(spark, data_dir))


def retro_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the back pay and clawbacks caused by timesheet corrections, per person and month."""
    return adjustments.compute_back_pay(
        load_table(spark, data_dir, "timesheet"),
        load_table(spark, data_dir, "timesheet_changes"),
    )


def rejected_shift_clawback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction in each person's monthly wages if supervisor-rejected shifts are excluded."""
    return adjustments.compute_clawbacks(
        load_shifts(spark, data_dir), load_table(spark, data_dir, "shift_reviews")
    )


def month_close_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly run's payout, with late-arriving shifts paid as arrears in a later run."""
    return statements.compute_arrears(load_shifts(spark, data_dir))


def payslips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one payslip per person and month, and return their line items."""
    path = f"{new_run_folder(spark, output_dir, 'statements')}/payslips"
    return statements.explode_payslip_items(
        save(statements.payslips(load_shifts(spark, data_dir)), path)
    )


def year_to_date_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's monthly salary, year-to-date total and month-over-month change."""
    return statements.compute_year_to_date(load_shifts(spark, data_dir))
