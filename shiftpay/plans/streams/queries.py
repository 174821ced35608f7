"""Queries that replay stored tables through the streaming jobs.

Each table is delivered in several batches, and the job is stopped and restarted between them.
Rerunning a query with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.sources.replay import Feed, replay
from shiftpay.sources.tables import load_table
from shiftpay.streaming.base import StreamJob
from shiftpay.streaming.hourly_labor import HourlyLaborStream
from shiftpay.streaming.no_shows import NoShowStream, union_streams
from shiftpay.streaming.punch_pairs import PunchPairStream
from shiftpay.streaming.submissions import FirstSubmissionStream
from shiftpay.streaming.wages import (
    CorrectedPayStream,
    FilePayrollStream,
    OvertimeAlertStream,
    PayrollStream,
)
from shiftpay.toolkit.scratch import new_scratch_path


def stream_payroll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each person's running pay total as shifts arrive, including late-arriving shifts."""
    job = PayrollStream(spark, output_dir or new_scratch_path(spark, "payroll-stream"))
    replay(job.catch_up, _build_feed(job, data_dir, "timesheet"))
    return job.report()


def stream_file_payroll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly wages as new and replacement files arrive."""
    job = FilePayrollStream(spark, output_dir or new_scratch_path(spark, "file-stream"))
    replay(job.catch_up, _build_feed(job, data_dir, "timesheet_files"))
    return job.report()


def stream_changed_daily_pay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute daily pay as corrections arrive out of order."""
    job = CorrectedPayStream(
        spark, output_dir or new_scratch_path(spark, "correction-stream")
    )
    job.load(load_table(spark, data_dir, "timesheet"))
    replay(job.catch_up, _build_feed(job, data_dir, "timesheet_changes"))
    return job.daily_pay()


def stream_overtime_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert each time a person-day reaches an overtime tier."""
    job = OvertimeAlertStream(
        spark, output_dir or new_scratch_path(spark, "alert-stream")
    )
    replay(job.catch_up, _build_feed(job, data_dir, "timesheet"))
    return job.alerts()


def stream_first_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate submitted shifts, regardless of how late resubmissions arrive."""
    job = FirstSubmissionStream(
        spark, output_dir or new_scratch_path(spark, "submission-stream")
    )
    replay(job.catch_up, _build_feed(job, data_dir, "timesheet"))
    return job.shifts()


def stream_hourly_labor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate shifts and minutes per site and clock hour, dropping shifts received over a week late."""
    job = HourlyLaborStream(
        spark, output_dir or new_scratch_path(spark, "labor-stream")
    )
    replay(job.catch_up, _build_feed(job, data_dir, "timesheet"))
    return job.hours()


def stream_pair_punches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair clock punches into shifts and return them along with any unmatched punches."""
    job = PunchPairStream(spark, output_dir or new_scratch_path(spark, "punch-stream"))
    replay(job.catch_up, _build_feed(job, data_dir, "clock_punches"))
    job.close()
    return job.pairs()


def stream_no_shows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find planned shifts with no matching clock-in at sites that have a time clock."""
    sites = load_table(spark, data_dir, "sites")
    job = NoShowStream(
        spark, output_dir or new_scratch_path(spark, "no-show-stream"), sites
    )
    replay(
        lambda plans, punches: job.catch_up(union_streams(plans, punches)),
        _build_feed(job, data_dir, "planned_shifts", order_by="start_ts"),
        _build_feed(job, data_dir, "clock_punches"),
    )
    job.close()
    return job.no_shows()


def _build_feed(
    job: StreamJob, data_dir: str, table_name: str, order_by: str = "received_at"
) -> Feed:
    df = load_table(job.store.spark, data_dir, table_name)
    return Feed(df, f"{job.store.path}/feeds/{table_name}", order_by)
