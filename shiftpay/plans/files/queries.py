"""Queries over the delivered CSV files in ``timesheet_files``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shiftpay.analytics.file_audit import audit_files
from shiftpay.functions.fields import HEADINGS
from shiftpay.jobs.deliveries import DeliveryStore
from shiftpay.jobs.payroll import run_payroll
from shiftpay.jobs.per_file import FilePayrollStore
from shiftpay.sources.export import export_files
from shiftpay.sources.report_csv import read_report
from shiftpay.sources.store import Store
from shiftpay.sources.tables import load_table
from shiftpay.sources.timesheet_csv import (
    IS_USABLE,
    data_lines,
    split_file_lines,
    unusable_files,
)
from shiftpay.toolkit.frames import observe
from shiftpay.toolkit.scratch import new_run_folder, save, new_scratch_path

log = logging.getLogger(__name__)


def read_timesheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five string fields of every data line and record skipped files in ``unusable_files``."""
    files = load_table(spark, data_dir, "timesheet_files").select("file_id", "content")
    run_dir = new_run_folder(spark, output_dir, "intake")
    lines, observation = observe(
        split_file_lines(files).drop("line"), unusable=f"count_if(NOT {IS_USABLE})"
    )
    lines = save(lines, f"{run_dir}/lines")
    unusable_files(lines).write.parquet(path := f"{run_dir}/unusable_files")
    if observation.get["unusable"]:
        log.warning(
            "%d files are unusable; %s lists them by file_id",
            observation.get["unusable"],
            path,
        )
    return data_lines(lines).select("file_id", *HEADINGS)


def payroll_csv_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deliveries as files, run payroll on them as one period and read ``report.csv`` back."""
    source_dir = new_scratch_path(spark, "deliveries")
    export_files(load_table(spark, data_dir, "timesheet_files"), source_dir)
    output_dir = output_dir or new_scratch_path(spark, "csv-payroll")
    run_payroll(
        spark,
        source_dir,
        f"{output_dir}/report.csv",
        rejects_dir=f"{output_dir}/rejects",
    )
    return read_report(spark, f"{output_dir}/report.csv")


def payroll_per_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run payroll for each file independently, rejecting the whole file if any line is invalid."""
    payroll_store = FilePayrollStore(
        spark, output_dir or new_scratch_path(spark, "file-payrolls")
    )
    payroll_store.run(load_table(spark, data_dir, "timesheet_files"))
    return payroll_store.results()


def load_timesheet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files into a typed shift table; a redelivered file replaces its previous version."""
    delivery_store = DeliveryStore(
        Store(spark, output_dir or new_scratch_path(spark, "file-shifts"))
    )
    delivery_store.load(load_table(spark, data_dir, "timesheet_files"))
    return delivery_store.shifts()


def file_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing columns, invalid lines, people and dates, and any file it duplicates."""
    return audit_files(load_table(spark, data_dir, "timesheet_files"))
