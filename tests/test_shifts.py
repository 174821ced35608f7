"""Tests for parsing raw timesheet rows into shifts. The malformed values are synthetic."""

from datetime import date, datetime

import pytest

from shiftpay import payroll, read_shifts
from shiftpay.operators.shifts import select_shift_columns, get_invalid_rows
from tests.support import make_dataframe, to_records, timesheet, to_tuples

VALID_CASES = [
    ("5.1.2024", "9:30", "17:00", "2024-01-05 09:30", "2024-01-05 17:00"),
    (" 05.01.2024  ", " 09:30", "1:15 ", "2024-01-05 09:30", "2024-01-06 01:15"),
    ("5.1.2024", "9:00", "9:00", "2024-01-05 09:00", "2024-01-06 09:00"),
    ("28.2.2016", "16:00", "24:00", "2016-02-28 16:00", "2016-02-29 00:00"),
    ("29.2.2000", "0:00", "24:00", "2000-02-29 00:00", "2000-03-01 00:00"),
    ("31.12.2014", "22:00", "2:00", "2014-12-31 22:00", "2015-01-01 02:00"),
    ("9.3.2014", "2:30", "6:00", "2014-03-09 02:30", "2014-03-09 06:00"),
    ("1.1.1900", "23:59", "0:00", "1900-01-01 23:59", "1900-01-02 00:00"),
    ("31.12.2999", "12:00", "11:59", "2999-12-31 12:00", "3000-01-01 11:59"),
]
INVALID_CASES = [
    (None, "x", "x", "missing_date"),
    ("  ", "9:00", "17:00", "missing_date"),
    ("31.2.2024", None, "17:00", "bad_date"),
    ("29.2.1900", "9:00", "17:00", "bad_date"),
    ("0.1.2024", "9:00", "17:00", "bad_date"),
    ("31.12.1899", "9:00", "17:00", "bad_date"),
    ("2024-01-05", "9:00", "17:00", "bad_date"),
    ("５.1.2024", "9:00", "17:00", "bad_date"),
    ("5.1.2024\n", "9:00", "17:00", "bad_date"),
    ("5.1.2024", "", "x", "missing_start"),
    ("5.1.2024", "24:00", "8:00", "bad_start"),
    ("5.1.2024", "9.30", None, "bad_start"),
    ("5.1.2024", "\t", "17:00", "bad_start"),
    ("5.1.2024", "9:00", None, "missing_end"),
    ("5.1.2024", "9:00", " 24:15", "bad_end"),
    ("5.1.2024", "9:00", "9:5", "bad_end"),
]


def test_valid_rows_parse_with_start_date_as_work_date(spark):
    shifts_df = read_shifts(
        timesheet(spark, [("Ann", "1", *row[:3]) for row in VALID_CASES])
    )
    expected = [
        (
            date.fromisoformat(start[:10]),
            datetime.fromisoformat(start),
            datetime.fromisoformat(end),
        )
        for *_, start, end in VALID_CASES
    ]
    assert (
        to_tuples(
            shifts_df.orderBy("entry_id").select("work_date", "start_ts", "end_ts")
        )
        == expected
    )


def test_invalid_rows_keep_raw_values_and_report_first_error(spark):
    timesheet_df = timesheet(spark, [(" Ann ", "1", *row[:3]) for row in INVALID_CASES])
    invalid_df = get_invalid_rows(timesheet_df).orderBy("entry_id")
    columns = ("person_name", "shift_date", "start_time", "end_time", "reason")
    assert to_tuples(invalid_df.select(*columns)) == [
        (" Ann ", *row) for row in INVALID_CASES
    ]
    assert read_shifts(timesheet_df).isEmpty()


def test_strict_mode_error_identifies_invalid_row(spark):
    valid_row = ("Ann", "1", "5.1.2024", "9:00", "17:00")
    invalid_row = ("Bo", "2", "31.2.2014", "9:00", "17:00")
    assert read_shifts(timesheet(spark, [valid_row]), strict=True).count() == 1
    with pytest.raises(Exception, match=r"bad_date.*Bo.*31\.2\.2014"):
        read_shifts(timesheet(spark, [valid_row, invalid_row]), strict=True).count()


def test_columns_are_selected_by_header_name(spark):
    schema = "` End` string, Task string, `person id` int, Date string, Start string, `Person Name` string"
    raw_df = make_dataframe(
        spark, schema, [(" 2:00", "till", 8, "26.3.2014", "", " Ann ")]
    )
    assert to_records(select_shift_columns(raw_df)) == [
        {
            "person_name": "Ann",
            "person_id": "8",
            "shift_date": "26.3.2014",
            "start_time": None,
            "end_time": "2:00",
        }
    ]
    with pytest.raises(ValueError, match="'Date'"):
        select_shift_columns(raw_df.drop("Date"))


def test_person_keys_are_trimmed_case_sensitive_and_sorted_as_strings(spark):
    persons = [
        ("Ann", "2"),
        (" Ann ", "2 "),
        ("ann", "2"),
        ("Bo", "10"),
        ("", "1"),
        ("Cy", " "),
    ]
    rows = [
        (*person, f"5.{n + 1}.2024", "9:00", "10:00")
        for n, person in enumerate(persons)
    ]
    report_df = payroll(timesheet(spark, rows)).report
    assert [(*row[:2], float(row[2])) for row in to_tuples(report_df)] == [
        (None, "Cy", 3.75),
        ("1", None, 3.75),
        ("10", "Bo", 3.75),
        ("2", "Ann", 7.5),
        ("2", "ann", 3.75),
    ]


def test_pay_run_counts_and_logs_unpaid_rows(spark, caplog):
    rows = [("Ann", "1", *row[:3]) for row in VALID_CASES + INVALID_CASES] + [
        ("Bo", "2", "", "", "")
    ]
    run = payroll(timesheet(spark, rows))
    assert (run.paid_rows, run.unpaid_rows) == (
        len(VALID_CASES),
        len(INVALID_CASES) + 1,
    )
    assert f"left {run.unpaid_rows} unreadable rows unpaid" in caplog.text
    assert to_tuples(run.report) == to_tuples(
        payroll(timesheet(spark, rows[: len(VALID_CASES)])).report
    )
