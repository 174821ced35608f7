"""Tests of bands, hours and pay against hand-calculated values and invariants."""

from decimal import Decimal
from itertools import combinations, product

import pytest

from shiftpay import PayPolicy, payroll, read_shifts
from shiftpay.functions.pay_rules import BANDS, HOURS
from shiftpay.operators import bands, pay
from shiftpay.operators.shifts import from_timestamps
from shiftpay.plans.rules import queries
from shiftpay.plans.variants.queries import policy_cost_comparison
from shiftpay.policy import STANDARD_POLICY
from shiftpay.sources.tables import load_shifts
from tests import awkward
from tests.support import (
    RECEIVED,
    to_multiset,
    run_sql_definition,
    make_dataframe,
    to_records,
    timesheet,
    to_tuples,
    write_tables,
)

CORRECTED = PayPolicy(mode="corrected")
BAND_SCHEMA = ", ".join(f"{name} bigint" for name in BANDS)

# Maps the shifts of one person-day to the expected (bands, hours, unrounded pay).
STANDARD_DAYS = {
    "8:15-13:00": ((0, 19, 0), (19, 0, 0, 0, 0), "17.8125"),
    "1:00-6:00": ((20, 0, 0), (0, 20, 0, 0, 0), "24.5"),
    "5:00-10:00": ((4, 16, 0), (16, 4, 0, 0, 0), "19.9"),
    "4:30-2:15": ((6, 48, 33), (26, 6, 8, 8, 39), "125.475"),
    "6:00-18:00": ((0, 48, 0), (32, 0, 8, 8, 0), "50.625"),
    "8:00-16:15": ((0, 33, 0), (32, 0, 1, 0, 0), "31.171875"),
    "13:15-2:00": ((0, 19, 32), (19, 13, 8, 8, 3), "59.9875"),
    "17:00-7:00": ((0, 8, 48), (8, 24, 8, 8, 8), "72.525"),
    "22:00-6:00": ((0, 0, 32), (0, 32, 0, 0, 0), "39.2"),
    "23:00-8:00": ((28, 8, 0), (4, 28, 4, 0, 0), "42.7375"),
    "20:00-19:00": ((40, 52, 4), (-8, 40, 8, 8, 48), "152.125"),
    "18:00-7:00": ((48, 4, 0), (-16, 48, 8, 8, 4), "71.925"),
    "8:00-16:00 22:00-6:00": ((0, 32, 32), (32, 0, 8, 8, 16), "80.625"),
    "8:00-16:00 22:00-6:15": ((32, 33, 0), (0, 32, 8, 8, 17), "91.7"),
    "9:00-9:00": ((0, 48, 48), (32, 0, 8, 8, 48), "140.625"),
    "9:00-17:00 9:00-17:00": ((0, 64, 0), (32, 0, 8, 8, 16), "80.625"),
    "18:00-18:15": ((0, 0, 1), (0, 1, 0, 0, 0), "1.225"),
    "5:50-6:10": ((0, 0, 0), (0, 0, 0, 0, 0), "0"),
    "4:00-6:00 10:00-17:00 20:00-3:00": ((8, 28, 28), (24, 8, 8, 8, 16), "82.925"),
}
CORRECTED_DAYS = STANDARD_DAYS | {
    "20:00-19:00": ((40, 48, 4), (0, 32, 8, 8, 44), "142.325"),
    "18:00-7:00": ((48, 4, 0), (0, 32, 8, 8, 4), "67.325"),
}


def make_timesheet(spark, names, shift_date="24.12.2016"):
    """Build a timesheet from person names that list their shifts as space-separated time ranges."""
    return timesheet(
        spark,
        [(n, "1", shift_date, *span.split("-")) for n in names for span in n.split()],
    )


@pytest.mark.parametrize(
    ("policy", "days"), [(STANDARD_POLICY, STANDARD_DAYS), (CORRECTED, CORRECTED_DAYS)]
)
def test_daily_bands_hours_and_pay_match_expected_values(spark, policy, days):
    bands_df = bands.person_days(read_shifts(make_timesheet(spark, days)), policy)
    pay_records = to_records(pay.daily_pay(pay.daily_hours(bands_df, policy), policy))
    actual = {
        day["person_name"]: (
            tuple(map(day.get, BANDS)),
            tuple(map(day.get, HOURS)),
            day["total_pay"],
        )
        for day in pay_records
    }
    assert actual == {
        name: (*counts, Decimal(total)) for name, (*counts, total) in days.items()
    }


def test_early_evening_hours_count_toward_regular_hours_first(spark):
    cases = {
        (4, 24, 10): (24, 8, 6, 0, 0),
        (14, 24, 10): (18, 14, 8, 8, 0),
        (0, 40, 0): (32, 0, 8, 0, 0),
    }
    hours_df = pay.daily_hours(make_dataframe(spark, BAND_SCHEMA, cases))
    assert to_tuples(hours_df.select(*HOURS)) == list(cases.values())


def test_band_boundaries_and_shift_duration(spark):
    shift_df = read_shifts(make_timesheet(spark, ["8:15-13:00"]))
    (row,) = to_records(bands.shift_quarters(bands.band_boundaries(shift_df)))
    boundaries = (
        row[name] for name in ("day_start", "day_end", "next_day_start", "next_day_end")
    )
    assert [f"{ts:%d %H:%M}" for ts in boundaries] == [
        "24 06:00",
        "24 18:00",
        "25 06:00",
        "25 18:00",
    ]
    assert row["shift_q"] == 19


def test_each_amount_is_rounded_half_up_once(spark):
    one_day_df = make_timesheet(
        spark, ["18:00-18:15", "4:00-6:00 10:00-17:00 20:00-3:00"]
    )
    two_day_df = timesheet(
        spark, [("twice", "1", f"{day}.1.2024", "18:00", "18:15") for day in (5, 6)]
    )
    amounts = [
        tuple(map(str, row[2:]))
        for row in to_tuples(payroll(one_day_df.union(two_day_df)).report)
    ]
    assert amounts == [
        ("1.23", "1.23", "0.00"),
        ("82.93", "9.80", "50.63"),
        ("2.45", "2.45", "0.00"),
    ]


@pytest.fixture(scope="module")
def grid_dir(spark, tmp_path_factory):
    """Write a timesheet with one person-day for each (start, end) pair on the quarter-hour grid."""
    times = [f"{quarter // 4}:{quarter % 4 * 15:02d}" for quarter in range(96)]
    rows = [
        (entry_id, "Grid", str(entry_id), "5.1.2024", start, end, 1, None, RECEIVED)
        for entry_id, (start, end) in enumerate(product(times, times))
    ]
    return write_tables(tmp_path_factory.mktemp("grid"), timesheet=rows)


@pytest.mark.parametrize("name", ["classify_shift", "split_bands", "daily_pay"])
def test_full_grid_matches_sql_definition(spark, grid_dir, name):
    assert to_multiset(getattr(queries, name)(spark, grid_dir)) == to_multiset(
        run_sql_definition(name, grid_dir)
    )


@pytest.mark.parametrize(
    ("policy", "counted_twice"), [(STANDARD_POLICY, 276), (CORRECTED, 0)]
)
def test_quarter_hour_totals_reconcile_on_full_grid(
    spark, grid_dir, policy, counted_twice
):
    shifts_df = bands.split_bands(
        bands.shift_quarters(load_shifts(spark, grid_dir)), policy
    )
    days = to_records(pay.daily_hours(shifts_df, policy))
    assert all(sum(map(day.get, HOURS)) == day["total_q"] for day in days)
    assert sum(day["total_q"] != day["shift_q"] for day in days) == counted_twice
    assert any(day["normal_q"] < 0 for day in days) != policy.corrected


def test_nulls_propagate_to_bands_hours_and_pay(spark):
    null_end_df = make_dataframe(
        spark, "start_ts timestamp_ntz, end_ts timestamp_ntz", [(RECEIVED, None)]
    )
    for policy in (STANDARD_POLICY, PayPolicy(timezone="Europe/Lisbon")):
        shifts_df = bands.classify_shift(
            bands.shift_quarters(from_timestamps(null_end_df), policy)
        )
        measures_df = bands.split_bands(shifts_df, policy).select(
            "shift_q", "shift_case", *BANDS
        )
        assert set(to_tuples(measures_df)[0]) == {None}
    days_df = make_dataframe(
        spark, BAND_SCHEMA, [(None, 40, 0), (0, None, 0), (0, 40, None)]
    )
    assert {
        v
        for row in to_tuples(pay.daily_pay(pay.daily_hours(days_df)).drop(*BANDS))
        for v in row
    } == {None}


@pytest.mark.parametrize(
    ("zone", "quarters"),
    [("UTC", [32, 32, 10, 10]), ("Europe/Helsinki", [28, 36, 6, 14])],
)
def test_durations_use_policy_timezone_across_dst(spark, zone, quarters):
    starts = [
        ("29.3.2014", "22:00"),
        ("25.10.2014", "22:00"),
        ("30.3.2014", "3:30"),
        ("26.10.2014", "3:30"),
    ]
    shifts_df = read_shifts(
        timesheet(spark, [("Ann", "1", *start, "6:00") for start in starts])
    )
    policy = PayPolicy(timezone=zone)
    durations_df = bands.shift_quarters(
        bands.split_bands(shifts_df, policy), policy
    ).orderBy("entry_id")
    assert to_tuples(durations_df.selectExpr("shift_q", BANDS.total)) == [
        (q, q) for q in quarters
    ]


def test_payroll_applies_custom_policy(spark):
    policy = PayPolicy(
        hourly_wage="10",
        evening_extra=2.5,
        day_end_hour=12,
        regular_q=16,
        tier1_q=4,
        tier2_q=0,
    )
    (row,) = to_tuples(payroll(make_timesheet(spark, ["9:00-16:00"]), policy).report)
    assert row[2:] == (Decimal("95.00"), Decimal("12.50"), Decimal("52.50"))


def test_large_integer_policy_values_do_not_overflow(spark):
    policy = PayPolicy(hourly_wage=10_000, tier1_q=2**31 - 1)
    assert (
        to_tuples(payroll(make_timesheet(spark, ["6:00-18:00"]), policy).report)[0][2]
        == 130_000
    )


@pytest.mark.parametrize(
    "terms",
    [
        {"mode": "lenient"},
        {"timezone": "Mars/Base"},
        {"hourly_wage": -1},
        {"hourly_wage": "much"},
        {"hourly_wage": "3.75001"},
        {"regular_q": 1.5},
        {"day_start_hour": 19},
    ],
)
def test_invalid_policy_values_are_rejected(terms):
    with pytest.raises(ValueError):
        PayPolicy(**terms)


def test_cost_comparison_handles_many_policies_with_different_daytime_ranges(
    spark, tmp_path
):
    template = awkward.POLICIES[0]
    daytime_ranges = list(combinations(range(1, 24, 3), 2))
    policies = [
        (i, *template[1:5], *hours, *template[7:])
        for i, hours in enumerate(daytime_ranges)
    ]
    data_dir = write_tables(
        tmp_path, timesheet=awkward.tables()["timesheet"], pay_policies=policies
    )
    assert to_multiset(policy_cost_comparison(spark, data_dir)) == to_multiset(
        run_sql_definition("policy_cost_comparison", data_dir)
    )
