"""Parse raw timesheet rows into shifts.

A *person* is the composite key of ``person_id`` and ``person_name``, trimmed and compared with
exact, null-safe equality. A *shift* is a row with a person, a ``work_date``, a start and an end.
The start and end are available as timestamps (``start_ts``, ``end_ts``) and as microseconds
(``start_us``, ``end_us``); Spark only computes the representation a job reads. Other columns pass
through every transformation in this module.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shiftpay.functions import clock, fields
from shiftpay.toolkit.frames import extend, extend_once

PERSON = ("person_id", "person_name")
PERSON_DAY = (*PERSON, "work_date")
PERSON_MONTH = (*PERSON, "pay_month")

_REASON = """CASE
    WHEN _date IS NULL THEN if(trim(shift_date) != '', 'bad_date', 'missing_date')
    WHEN _start IS NULL THEN if(trim(start_time) != '', 'bad_start', 'missing_start')
    WHEN _end IS NULL THEN if(trim(end_time) != '', 'bad_end', 'missing_end')
END"""


def select_shift_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, plus the five timesheet fields as trimmed strings.

    Each field is resolved by its name or its CSV header, ignoring column order, case and
    surrounding spaces.
    """
    column_lookup = {name.strip(" ").lower(): name for name in reversed(df.columns)}
    select_exprs = []
    for field, header in fields.HEADINGS.items():
        source_column = column_lookup.get(field) or column_lookup.get(header.lower())
        if source_column is None:
            raise ValueError(f"no column {header!r} or {field!r} among {df.columns}")
        select_exprs.append(
            f"{fields.trim_to_null(f'string(`{source_column}`)')} AS {field}"
        )
    return df.selectExpr(*keep, *select_exprs)


def clean_person(df: DataFrame) -> DataFrame:
    """Trim the person ID and name, converting empty strings to null."""
    return extend(df, **{name: fields.trim_to_null(name) for name in PERSON})


def parse_shift_times(timesheet: DataFrame) -> DataFrame:
    """Combine each row's date with its start and end times, setting ``reason`` if parsing fails."""
    parsed = extend_once(
        timesheet,
        _date=fields.parse_date("trim(shift_date)"),
        _start=fields.parse_start("trim(start_time)"),
        _end=fields.parse_end("trim(end_time)"),
    )
    start_expr, end_expr = (
        f"{clock.midnight('_date')} + {fields.micros_since_midnight(column)}"
        for column in ("_start", "_end")
    )
    return extend(
        parsed,
        start_us=start_expr,
        end_us=end_expr,
        start_ts=clock.from_micros(start_expr),
        end_ts=clock.from_micros(end_expr),
        reason=_REASON,
    ).drop("_date", "_start", "_end")


def roll_overnight(shifts: DataFrame) -> DataFrame:
    """Move the end to the next day unless it is after the start; equal times mean 24 hours."""
    end_expr = f"if(end_us > start_us, end_us, end_us + {clock.DAY}L)"
    return extend(shifts, end_us=end_expr, end_ts=clock.from_micros(end_expr))


def assign_work_date(shifts: DataFrame) -> DataFrame:
    """Add ``work_date``, attributing the whole shift to its start date."""
    return extend(shifts, work_date=clock.date_of("start_us"))


def assign_pay_month(df: DataFrame) -> DataFrame:
    """Add ``pay_month`` by truncating ``work_date`` to the first day of the month."""
    return extend(df, pay_month=clock.month_of("work_date"))


def filter_by_month(shifts: DataFrame, month: date) -> DataFrame:
    """Return the shifts whose ``work_date`` falls in the given month.

    If the raw ``shift_date`` column is present, a string predicate is pushed down to the scan so
    that nearly all other rows skip parsing. The predicate tolerates space and zero padding.
    """
    if "shift_date" in shifts.columns:
        shifts = shifts.filter(f"contains(shift_date, '{month.month}.{month.year}')")
    return shifts.filter(
        f"{clock.month_of('work_date')} = DATE '{month.replace(day=1)}'"
    )


def validate_shifts(timesheet: DataFrame) -> DataFrame:
    """Parse and validate every timesheet row; ``reason`` is null only for valid shifts."""
    return assign_work_date(roll_overnight(clean_person(parse_shift_times(timesheet))))


def readable(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated.filter("reason IS NULL").drop("reason")


def read_shifts(timesheet: DataFrame, strict: bool = False) -> DataFrame:
    """Parse a timesheet into shifts, keeping duplicates.

    Invalid rows are dropped. With ``strict``, an invalid row fails the job and is included in
    the error message.
    """
    validated = validate_shifts(timesheet)
    if not strict:
        return readable(validated)
    row_json = f"to_json(struct({', '.join(fields.HEADINGS)}))"
    error_expr = (
        f"raise_error(concat('Unreadable timesheet row (', reason, '): ', {row_json}))"
    )
    return validated.filter(f"if(reason IS NULL, true, {error_expr})").drop("reason")


def get_invalid_rows(timesheet: DataFrame) -> DataFrame:
    """Return invalid rows exactly as received, with the first validation error as ``reason``."""
    invalid = parse_shift_times(timesheet).filter("reason IS NOT NULL")
    return invalid.select(*timesheet.columns, "reason")


def from_timestamps(df: DataFrame) -> DataFrame:
    """Build shifts from rows that already have ``start_ts`` and ``end_ts``, such as a roster."""
    return assign_work_date(
        extend(
            df, start_us=clock.to_micros("start_ts"), end_us=clock.to_micros("end_ts")
        )
    )


def with_timestamps(shifts: DataFrame) -> DataFrame:
    """Restore ``start_ts`` and ``end_ts`` from the microsecond columns."""
    return extend(
        shifts,
        start_ts=clock.from_micros("start_us"),
        end_ts=clock.from_micros("end_us"),
    )
