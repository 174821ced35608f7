"""Data quality checks for input files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.operators.shifts import PERSON
from shiftpay.sources.timesheet_csv import validate_lines, split_file_lines
from shiftpay.toolkit.frames import extend, summarize, sum_exprs
from shiftpay.toolkit.groups import apply_per_group
from shiftpay.toolkit.scratch import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Profile each file: missing columns, line and person counts, date range and the file it duplicates."""
    file_cols = ["file_id", "missing_columns", "digest"]
    hashed_files = files.selectExpr(
        "file_id", "content", "unhex(sha2(content, 256)) AS digest"
    )
    lines = validate_lines(split_file_lines(hashed_files))
    by_person = summarize(
        extend(lines, work_date="if(reason IS NULL, work_date, null)"),
        [*file_cols, *PERSON],
        data_lines="count_if(NOT is_header)",
        unreadable_lines="count_if(NOT is_header AND work_date IS NULL)",
        first_date="min(work_date)",
        last_date="max(work_date)",
    )
    by_file = summarize(
        by_person,
        file_cols,
        **sum_exprs(["data_lines", "unreadable_lines"]),
        persons="count(first_date)",
        first_date="min(first_date)",
        last_date="max(last_date)",
    )
    with_canonical_id = apply_per_group(
        materialize(by_file),
        ["digest"],
        lambda df, groups: groups.totals(df, copy_of="min(file_id)"),
    )
    return extend(
        with_canonical_id, copy_of="if(digest IS NULL, null, nullif(copy_of, file_id))"
    ).drop("digest")
