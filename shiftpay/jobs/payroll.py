"""Compute each person's wages from a timesheet."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftpay.operators.bands import daily_bands, split_bands
from shiftpay.operators.pay import daily_hours
from shiftpay.operators.report import (
    payroll_report,
    person_totals,
    sort_report,
    compute_wages,
)
from shiftpay.operators.shifts import PERSON, select_shift_columns, validate_shifts
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.sources.report_csv import write_report
from shiftpay.sources.timesheet_csv import IS_REJECTED, validate_lines, read_lines
from shiftpay.toolkit.frames import extend
from shiftpay.toolkit.scratch import materialize_with, new_run_folder

log = logging.getLogger(__name__)


class UnreadableInput(ValueError):
    """Raised in strict mode when a line or file cannot be parsed."""


@dataclass(frozen=True)
class PayRun:
    """A sorted payroll report with counts of paid and unpaid timesheet rows."""

    report: DataFrame
    paid_rows: int
    unpaid_rows: int


def payroll(timesheet: DataFrame, policy: PayPolicy = STANDARD_POLICY) -> PayRun:
    """Compute payroll for a timesheet as one pay period. Invalid rows are counted but not paid.

    Invalid rows are flagged and included in the same two aggregations as valid shifts, so counting
    them does not require a second scan of the timesheet.
    """
    group_keys = [*PERSON, "is_readable"]
    validated = extend(
        validate_shifts(select_shift_columns(timesheet)), is_readable="reason IS NULL"
    )
    totals, counts = materialize_with(
        validated.transform(split_bands, policy)
        .transform(daily_bands, group_keys)
        .transform(daily_hours, policy)
        .transform(person_totals, policy, group_keys)
        .transform(payroll_report, [*group_keys, "shifts"]),
        paid_rows="coalesce(sum(if(is_readable, shifts, 0)), 0)",
        unpaid_rows="coalesce(sum(if(is_readable, 0, shifts)), 0)",
    )
    level = logging.WARNING if counts["unpaid_rows"] else logging.INFO
    log.log(
        level,
        "paid %(paid_rows)d rows; left %(unpaid_rows)d unreadable rows unpaid",
        counts,
    )
    report = sort_report(totals.filter("is_readable").drop("is_readable", "shifts"))
    return PayRun(report, **counts)


def run_payroll(
    spark: SparkSession,
    source: str,
    report_path: str,
    policy: PayPolicy = STANDARD_POLICY,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute payroll for the CSV files at ``source`` as one pay period and write a single CSV report.

    Invalid lines and unusable files are not paid. They are returned and written to a new per-run
    table under ``rejects_dir``, which defaults to a directory next to the report. With ``strict``,
    the first reject raises ``UnreadableInput`` instead, before any output is published.
    """
    # Each reject is aggregated as its own group, so only totals and rejects are materialized.
    reject_expr = f"if({IS_REJECTED}, struct(file, line_number, reason, missing_columns, line), null)"
    lines = extend(
        validate_lines(read_lines(spark, source)).filter("NOT reason <=> 'header'"),
        reject=reject_expr,
    )
    totals, metrics = materialize_with(
        compute_wages(lines, policy, [*PERSON, "reject"]), rejects="count(reject)"
    )
    rejects = totals.filter("reject IS NOT NULL").select("reject.*")
    if metrics["rejects"]:
        if strict:
            first_reject = rejects.orderBy("file", "line_number").first()
            raise UnreadableInput(
                "{file}, line {line_number}: {reason}: {line}".format(
                    **first_reject.asDict()
                )
            )
        path = new_run_folder(spark, rejects_dir or f"{report_path}.rejects", "rejects")
        rejects.write.parquet(path)
        log.warning(
            "set aside %d unreadable lines and unusable files in %s",
            metrics["rejects"],
            path,
        )
    write_report(totals.filter("reject IS NULL").drop("reject"), report_path)
    return rejects
