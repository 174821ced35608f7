"""Run payroll independently for each input file, with strict validation."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shiftpay.operators.bands import person_days
from shiftpay.operators.pay import daily_hours
from shiftpay.operators.report import WAGE_COLUMNS, payroll_report, person_totals
from shiftpay.operators.shifts import PERSON
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.sources.store import Store, Table
from shiftpay.sources.tables import PERSON_SCHEMA, WAGE_SCHEMA
from shiftpay.sources.timesheet_csv import IS_REJECTED, validate_lines, split_file_lines
from shiftpay.toolkit.frames import extend
from shiftpay.toolkit.groups import Groups, apply_per_group
from shiftpay.toolkit.scratch import materialize, materialize_with

RESULTS = Table(
    "results",
    f"file_id bigint, status string, {PERSON_SCHEMA}, {WAGE_SCHEMA}, error string",
)

# Sized for about 30 seconds of work between commits, regardless of cluster size.
_FILES_PER_CORE = 10_000

_STATUS = """CASE
    WHEN first_fault.reason = 'unusable_file' THEN 'unusable'
    WHEN first_fault IS NOT NULL THEN 'failed'
    WHEN NOT has_lines THEN 'empty'
    ELSE 'paid'
END"""


class FilePayrollStore:
    """Persisted results for each file: its payroll report, or the reason it was not paid.

    A file is 'paid' only if all of its lines are valid. Otherwise it is 'failed', 'empty' or
    'unusable', and has a single row with no person. Each file's results are committed atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: PayPolicy = STANDARD_POLICY
    ) -> None:
        self._store = Store(spark, path)
        self._policy = policy

    def run(self, files: DataFrame, files_per_batch: int | None = None) -> None:
        """Run payroll for unprocessed files. An interruption loses at most the current batch."""
        pending_df = files.select("file_id", "content")
        if self._store.has(RESULTS):
            processed_ids_df = self._store.read(RESULTS).select("file_id").distinct()
            pending_df = pending_df.join(processed_ids_df, "file_id", "anti")
        batch_size = (
            files_per_batch
            or _FILES_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
        )
        for batch_df in _split_into_batches(pending_df, batch_size):
            with self._store.batch() as batch:
                batch.append(
                    RESULTS,
                    self._outcomes(batch_df).sortWithinPartitions("file_id", *PERSON),
                )

    def results(self) -> DataFrame:
        """Return the status of every file, including the report rows for paid files."""
        return self._store.read(RESULTS).drop("error")

    def report(self, file_id: int) -> DataFrame:
        """Return the payroll report for a single paid file."""
        paid_df = self.results().filter(f"file_id = {file_id:d} AND status = 'paid'")
        return paid_df.select(*PERSON, *WAGE_COLUMNS)

    def errors(self) -> DataFrame:
        """Return the first invalid line of each failed file and the header of each unusable file."""
        return (
            self._store.read(RESULTS)
            .filter("error IS NOT NULL")
            .select("file_id", "error")
        )

    def _outcomes(self, files: DataFrame) -> DataFrame:
        # Aggregate headers and invalid lines as separate groups so the input is only scanned once.
        fault_expr = f"if({IS_REJECTED}, struct(line_number, reason, line), null)"
        lines_df = extend(validate_lines(split_file_lines(files)), fault=fault_expr)
        group_keys = ["file_id", "is_header", "fault", *PERSON]
        days_df = person_days(lines_df, self._policy, group_keys)
        report_df = payroll_report(
            person_totals(daily_hours(days_df, self._policy), self._policy, group_keys),
            group_keys,
        )
        return apply_per_group(materialize(report_df), ["file_id"], _apply_file_status)


def _apply_file_status(rows: DataFrame, files: Groups) -> DataFrame:
    """Add status and error columns; keep person rows for paid files, otherwise only the header."""
    totals_df = files.totals(
        rows, first_fault="min(fault)", has_lines="any(NOT is_header)"
    )
    error_expr = "concat_ws(': ', 'line ' || first_fault.line_number, first_fault.reason, first_fault.line)"
    status_df = extend(totals_df, status=_STATUS, error=f"nullif({error_expr}, '')")
    return status_df.filter("is_header != (status = 'paid')")


def _split_into_batches(files: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of about ``batch_size`` files, partitioned so each scans only its own files."""
    num_batches = math.ceil(files.count() / batch_size)
    if num_batches == 1:
        yield files
    elif num_batches > 1:
        batched_df = extend(files, part=f"pmod(xxhash64(file_id), {num_batches})")
        staged_df, metrics = materialize_with(
            batched_df, partition_by="part", parts="collect_set(part)"
        )
        for partition_id in sorted(metrics["parts"]):
            yield staged_df.filter(f"part = {partition_id}").drop("part")
