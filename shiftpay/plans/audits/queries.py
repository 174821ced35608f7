"""Audit queries for timesheet claims and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.analytics import audits, identity
from shiftpay.sources.tables import load_shifts, load_table


def duplicate_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people paid for duplicate shifts, with the amount overpaid."""
    return audits.find_duplicate_overpayments(load_shifts(spark, data_dir))


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts that overlap another shift claimed by the same person."""
    return audits.overlapping_shifts(load_shifts(spark, data_dir))


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes left unpaid by quarter-hour truncation, per person and month."""
    return audits.truncation_loss(load_shifts(spark, data_dir))


def pay_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pay for people missing from ``employees`` or for days outside their employment period."""
    employees = load_table(spark, data_dir, "employees")
    return audits.pay_outside_employment(load_shifts(spark, data_dir), employees)


def daily_pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to each person's typical daily pay."""
    return audits.find_pay_outliers(load_shifts(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of five shifts per site and month."""
    return audits.audit_sample(load_shifts(spark, data_dir))


def split_identity_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that are paid as multiple people, with what they would earn if merged."""
    return identity.find_split_identities(load_shifts(spark, data_dir))


def match_unknown_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each person with a missing or unknown ID to the employee with the closest name."""
    employees = load_table(spark, data_dir, "employees")
    return identity.match_unknown_people(load_shifts(spark, data_dir), employees)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs linked by shared names into connected components, each to be resolved as one case."""
    return identity.identity_clusters(load_shifts(spark, data_dir))
