"""Attendance queries over the roster and clock punches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.analytics import reconciliation, roster
from shiftpay.analytics.rebalancing import propose_handovers
from shiftpay.jobs.punch_payroll import compute_punch_payroll
from shiftpay.operators.roster import invalid_plans
from shiftpay.sources.tables import load_shifts, load_table
from shiftpay.toolkit.scratch import new_run_folder


def planned_vs_actual_pay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare planned and actual pay per ID and month, and write ``invalid_plans``."""
    plans = load_table(spark, data_dir, "planned_shifts")
    invalid_plans(plans).write.parquet(
        f"{new_run_folder(spark, output_dir, 'roster')}/invalid_plans"
    )
    return roster.compare_planned_to_actual(plans, load_shifts(spark, data_dir))


def roster_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each planned shift was worked, according to the timesheet."""
    plans = load_table(spark, data_dir, "planned_shifts")
    return roster.compute_adherence(plans, load_shifts(spark, data_dir))


def rebalance_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose shift reassignments to available colleagues at the same site, with the overtime saved."""
    plans = load_table(spark, data_dir, "planned_shifts")
    return propose_handovers(plans, load_table(spark, data_dir, "employees"))


def punch_payroll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly wages from clock punches and write unpaired punches to ``follow_up``."""
    path = f"{new_run_folder(spark, output_dir, 'punch-payroll')}/follow_up"
    return compute_punch_payroll(load_table(spark, data_dir, "clock_punches"), path)


def punch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each claimed start and end time with the nearest clock punch."""
    punches, sites = (
        load_table(spark, data_dir, name) for name in ("clock_punches", "sites")
    )
    return reconciliation.reconcile_punches(
        load_shifts(spark, data_dir), punches, sites
    )


def unclaimed_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find punched shifts with at least an hour missing from the timesheet and therefore unpaid."""
    punches = load_table(spark, data_dir, "clock_punches")
    return reconciliation.find_unclaimed_work(load_shifts(spark, data_dir), punches)
