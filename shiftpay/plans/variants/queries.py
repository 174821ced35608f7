"""Payroll under alternative rules, time zones and pay policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.analytics import agreements, variants
from shiftpay.sources.tables import load_shifts, load_table


def payroll_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payroll with the two defects in the standard rules fixed, and their cost per person."""
    return variants.compute_corrected_wages(load_shifts(spark, data_dir))


def payroll_clock_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pay with regular hours allocated chronologically, and the resulting difference."""
    return variants.compute_chronological_pay(load_shifts(spark, data_dir))


def payroll_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payroll from elapsed time in each site's time zone, accounting for DST transitions."""
    sites = load_table(spark, data_dir, "sites")
    return variants.compute_local_time_wages(load_shifts(spark, data_dir), sites)


def payroll_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly wages under the policy in effect at the employee's home site on each date."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("employees", "sites", "pay_policies")
    )
    return agreements.compute_wages_by_policy(load_shifts(spark, data_dir), *tables)


def policy_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly labor cost across pay policies, including who would gain or lose."""
    policies = load_table(spark, data_dir, "pay_policies")
    return agreements.compare_policies(load_shifts(spark, data_dir), policies)
