"""Tests for proposed repairs to unparseable rows. The malformed values are synthetic."""

from itertools import cycle

import pytest

from shiftpay import read_shifts
from shiftpay.analytics.adjustments import estimate_provisional_pay
from shiftpay.analytics.repairs import propose_repairs
from shiftpay.operators.report import compute_monthly_wages
from shiftpay.plans.insights.queries import repair_unreadable_shifts
from shiftpay.sources.tables import load_table
from tests.support import (
    to_multiset,
    run_sql_definition,
    make_dataframe,
    to_records,
    timesheet,
    to_tuples,
)

# Maps raw values to the proposed values, status and doubt flags. All rows were received on 2024-01-06 at noon.
CASES = {
    ("2024-01-05", "9.30", "1715"): ("5.1.2024", "9:30", "17:15", "rewritten", ""),
    ("1/5/2024", "12:00 AM", "12:30 pm"): (
        "5.1.2024",
        "0:00",
        "12:30",
        "rewritten",
        "",
    ),
    ("5/1/24", "5 pm", "8:00:00"): ("5.1.2024", "17:00", "8:00", "rewritten", ""),
    ("12.25.2023", "9:00", "24:00"): ("25.12.2023", "9:00", "0:00", "rewritten", ""),
    ("30.12.", "930", "\t17h15"): ("30.12.2023", "9:30", "17:15", "rewritten", ""),
    ("４.１.２０２４", "24:00", "8:00"): (
        "5.1.2024",
        "0:00",
        "8:00",
        "doubtful",
        "start_guessed",
    ),
    ("45296", "9:00", "17:00"): ("5.1.2024", "9:00", "17:00", "rewritten", ""),
    ("5.1.2024", "9:5", "25:00"): (
        "5.1.2024",
        "9:05",
        "1:00",
        "doubtful",
        "start_guessed,end_guessed",
    ),
    ("1.5.2024", "9:00", "17.00"): (
        "1.5.2024",
        "9:00",
        "17:00",
        "doubtful",
        "date_far_from_receipt",
    ),
    ("31.2.2024", "22:00", "6:00"): (
        "5.1.2024",
        "22:00",
        "6:00",
        "doubtful",
        "date_from_receipt",
    ),
    (None, "6:00", "11:00"): (
        "6.1.2024",
        "6:00",
        "11:00",
        "doubtful",
        "date_from_receipt",
    ),
    ("5.1.2024", "-1:00", None): ("5.1.2024", None, None, "incomplete", ""),
    ("tbd", "9:00", "sick"): (None, "9:00", None, "incomplete", ""),
}


def as_timesheet(proposals_df):
    return proposals_df.selectExpr(
        "entry_id",
        "person_id",
        "person_name",
        "proposed_date AS shift_date",
        "proposed_start AS start_time",
        "proposed_end AS end_time",
    )


def test_proposes_rewritten_doubtful_and_incomplete_repairs(spark):
    proposals_df = propose_repairs(
        timesheet(spark, [("Ann", "1", *raw_values) for raw_values in CASES])
    )
    assert {row[4:7]: row[8:] for row in to_tuples(proposals_df)} == CASES


def test_shifts_round_trip_through_alternate_datetime_formats(spark, small_dir):
    shifts = run_sql_definition("parse_shift_times", small_dir).select(
        ["entry_id", "start_ts", "end_ts"]
    )
    date_formats = cycle(
        ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d.%m.%y", "%d.%m.", "%Y%m%d", "%d-%m-%Y"]
    )
    time_formats = cycle(["%I:%M %p", "%H.%M", "%H%M", "%H:%M:%S", "%H:%M"])
    reformatted_rows = [
        (
            n,
            None,
            None,
            f"{start:{date_fmt}}",
            f"{start:{time_fmt}}",
            f"{end:{time_fmt}}",
            None,
            None,
            end,
        )
        for (n, start, end), date_fmt, time_fmt in zip(
            to_tuples(shifts), date_formats, time_formats, strict=False
        )
    ]
    repaired_df = read_shifts(
        as_timesheet(
            propose_repairs(make_dataframe(spark, "timesheet", reformatted_rows))
        )
    )
    assert to_multiset(repaired_df.select(shifts.column_names)) == to_multiset(shifts)


def test_every_quarantined_row_is_listed_and_complete_proposals_are_parseable(
    spark, awkward_dir
):
    proposals_df = repair_unreadable_shifts(spark, awkward_dir)
    quarantined = run_sql_definition("quarantine_bad_shifts", awkward_dir)
    assert to_multiset(proposals_df.select(quarantined.column_names)) == to_multiset(
        quarantined
    )
    complete_ids = {
        row["entry_id"]
        for row in to_records(proposals_df)
        if row["status"] != "incomplete"
    }
    assert {
        row["entry_id"] for row in to_records(read_shifts(as_timesheet(proposals_df)))
    } == complete_ids


def test_provisional_pay_separates_rows_by_repair_confidence(spark):
    valid_rows = [("Ann", "1", f"{day}.1.2024", "9:00", "15:00") for day in (2, 3, 4)]
    invalid_rows = [
        ("Ann", "1", "2024-01-04", "3 pm", "6 pm"),
        ("Ann", "1", "5.1.2024", "9:00", None),
        ("Ann", "1", "31.2.2024", "9:00", "11:00"),
        ("Ann", "1", "5.1.2024", "?", "15:00"),
        ("Bo", "2", "tbd", "?", "?"),
        (None, None, "31.12.23", "18.00", "19.00"),
    ]
    months = to_tuples(
        estimate_provisional_pay(timesheet(spark, valid_rows + invalid_rows))
    )
    assert {" ".join(map(str, row[1:])) for row in months} == {
        "Ann 2024-01-01 67.50 1 2 1 12.19 30.00",
        "Bo None 0.00 0 0 1 0.00 0.00",
        "None 2023-12-01 0.00 1 0 0 4.90 0.00",
    }


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_provisional_pay_accounts_for_every_quarantined_row(spark, request, data):
    data_dir = request.getfixturevalue(data)
    timesheet_df = load_table(spark, data_dir, "timesheet")
    months = to_records(estimate_provisional_pay(timesheet_df))
    row_count = sum(
        month[f"{category}_rows"]
        for month in months
        for category in ("sure", "doubtful", "unpriced")
    )
    assert row_count == run_sql_definition("quarantine_bad_shifts", data_dir).num_rows

    rewritten_df = as_timesheet(
        propose_repairs(timesheet_df).filter("status = 'rewritten'")
    )
    wages_df = compute_monthly_wages(
        read_shifts(timesheet_df.select(rewritten_df.columns).union(rewritten_df))
    )
    salaries = {row[:3]: row[4] for row in to_tuples(wages_df)}
    for month in months:
        assert month["salary"] + month["sure_pay"] == salaries.get(
            tuple(month.values())[:3], 0
        )
