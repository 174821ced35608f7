"""Check that estimates stay within error bounds and models beat naive baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest

from shiftpay import read_shifts
from shiftpay.models import workload
from shiftpay.models.work_patterns import SHARE_COLUMNS, cluster_profiles
from shiftpay.plans.insights import queries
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

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    pay_by_month = defaultdict(list)
    for day in to_records(run_sql_definition("daily_pay", data_dir)):
        pay_by_month[day["work_date"].replace(day=1)].append(day["total_pay"])
    rows = to_tuples(queries.daily_pay_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (m, p) for m in sorted(pay_by_month) for p in (10, 50, 90, 99)
    ]
    for month, percentile, day_count, amount in rows:
        values = sorted(pay_by_month[month])
        assert day_count == len(values) and amount in values
        assert bisect_left(values, amount) <= (percentile / 100 + 0.002) * day_count + 1
        assert (
            bisect_right(values, amount) >= (percentile / 100 - 0.002) * day_count - 1
        )


def test_active_people_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in to_tuples(run_sql_definition("exact_active_people", data_dir))
    }
    estimates = {
        row[:3]: row[3]
        for row in to_tuples(queries.active_people_estimates(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_rejection_model_meets_auc_threshold_on_held_out_data(
    spark, medium_dir, tmp_path
):
    rows = to_tuples(queries.shift_rejection_model(spark, medium_dir, str(tmp_path)))
    held_out = [
        s
        for s in to_records(run_sql_definition("parse_shift_times", medium_dir))
        if s["work_date"] >= MARCH
    ]
    assert sorted(row[0] for row in rows) == sorted(
        shift["entry_id"] for shift in held_out
    )
    assert all(0 <= risk <= 1 for *_, risk in rows)
    accepted_risks = sorted(risk for _, rejected, risk in rows if rejected is False)
    roc_auc = mean(
        (bisect_left(accepted_risks, risk) + bisect_right(accepted_risks, risk))
        / 2
        / len(accepted_risks)
        for _, rejected, risk in rows
        if rejected
    )
    assert roc_auc >= 0.70
    assert len(list(tmp_path.glob("run=*/model/metadata/"))) == 1


def test_held_out_reviews_provide_labels_without_leaking_into_training(spark, tmp_path):
    entries = [
        (n, None, None, "1.3.2024", "9:00", f"{n}:00", None, None, RECEIVED)
        for n in range(3)
    ]
    reviews = [
        (1, 0, False, RECEIVED + timedelta(1)),
        (2, 0, True, RECEIVED),
        (3, 1, False, RECEIVED),
        (4, 1, True, RECEIVED),
        (5, 1, None, RECEIVED + timedelta(1)),
    ]
    data_dir = write_tables(tmp_path, timesheet=entries, shift_reviews=reviews * 2)
    scores = to_multiset(queries.shift_rejection_model(spark, data_dir))
    assert scores == {(0, False, 0.5): 1, (1, True, 0.5): 1, (2, None, 0.5): 1}


def test_imputed_durations_beat_global_median_baseline(spark, medium_dir):
    rows = to_records(queries.impute_shift_end(spark, medium_dir))
    shifts = to_records(run_sql_definition("timesheet_shifts", medium_dir))
    median_minutes = median(
        shift["minutes"] for shift in shifts if shift["work_date"] < APRIL
    )
    held_out = [row for row in rows if row["kind"] == "held_out"]
    error = sum(
        abs(row["predicted_minutes"] - row["actual_minutes"]) for row in held_out
    )
    assert error <= 0.6 * sum(
        abs(median_minutes - row["actual_minutes"]) for row in held_out
    )


def test_imputes_duration_for_every_open_ended_or_held_out_shift(spark, awkward_dir):
    rows = to_tuples(queries.impute_shift_end(spark, awkward_dir))
    shifts, quarantined = (
        to_records(run_sql_definition(n, awkward_dir))
        for n in ("timesheet_shifts", "quarantine_bad_shifts")
    )
    expected = [
        (s["entry_id"], "held_out", s["minutes"])
        for s in shifts
        if s["work_date"] >= APRIL
    ]
    expected += [
        (row["entry_id"], "missing", None)
        for row in quarantined
        if row["reason"].endswith("end")
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(1 <= row[3] <= 1440 for row in rows)


def test_held_out_end_times_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    held_out_ids = {
        row[0]
        for row in to_tuples(run_sql_definition("assign_work_date", awkward_dir))
        if row[1] >= APRIL
    }
    modified_rows = [
        (*row[:5], "12:34", *row[6:]) if row[0] in held_out_ids else row
        for row in awkward.tables()["timesheet"]
    ]
    data_dirs = awkward_dir, write_tables(tmp_path, timesheet=modified_rows)
    for query in (queries.impute_shift_end, queries.site_hours_forecast):
        before, after = (
            to_multiset(query(spark, path).drop("actual_minutes", "actual_q"))
            for path in data_dirs
        )
        assert before == after


def test_imputed_duration_defaults_to_eight_hours_without_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, timesheet=[(1, None, None, "1.1.2024", "9:00", *[None] * 3, RECEIVED)]
    )
    assert to_tuples(queries.impute_shift_end(spark, data_dir)) == [
        (1, "missing", None, 480.0)
    ]


def test_forecast_beats_trailing_four_week_mean_baseline(spark, medium_dir):
    quarter_hours = defaultdict(int)
    for shift in to_records(run_sql_definition("timesheet_shifts", medium_dir)):
        quarter_hours[shift["site_id"], shift["work_date"]] += shift["minutes"] // 15
    sites = {site for site, day in quarter_hours if site is not None and day < APRIL}
    baseline = {
        site: mean(quarter_hours[site, APRIL - timedelta(n + 1)] for n in range(28))
        for site in sites
    }
    site_days = [
        (site, APRIL + timedelta(n)) for site in sorted(sites) for n in range(28)
    ]
    rows = sorted(to_tuples(queries.site_hours_forecast(spark, medium_dir)))
    assert [row[:3] for row in rows] == [
        (*site_day, quarter_hours[site_day]) for site_day in site_days
    ]
    error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert error <= 0.85 * sum(
        abs(baseline[site] - actual) for site, _, actual, _ in rows
    )


def test_constant_weekly_pattern_is_forecast_exactly(spark):
    mondays = [("Ann", "1", f"{day}.3.2024", "9:00", "17:00") for day in (11, 18, 25)]
    history = workload.daily_workload(read_shifts(timesheet(spark, mondays)))
    forecast = [
        row[2] for row in sorted(to_tuples(workload.forecast(history, APRIL, days=8)))
    ]
    assert forecast == pytest.approx([32, 0, 0, 0, 0, 0, 0, 32])


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    daily_features = defaultdict(list)
    for *person, day, _, before, daytime, after in to_tuples(
        run_sql_definition("daily_bands", data_dir)
    ):
        total = before + daytime + after
        daily_features[tuple(person)].append(
            (before, after, day.weekday() >= 5, total > 32, total)
        )
    feature_sums = {
        person: np.sum(rows, axis=0)
        for person, rows in daily_features.items()
        if len(rows) >= 10
    }
    rows = to_tuples(queries.work_pattern_clusters(spark, data_dir))
    assert {row[:2] for row in rows} == {
        person for person, total in feature_sums.items() if total[4]
    }
    for row in rows:
        total, day_count = feature_sums[row[:2]], len(daily_features[row[:2]])
        assert row[2:6] == pytest.approx(
            total[:4] / [total[4], total[4], day_count, day_count]
        )

    points = np.array([row[2:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    within_cluster_sse = sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )
    assert set(labels) <= set(range(6))
    assert within_cluster_sse <= 0.4 * points.var(axis=0).sum() * len(points)


def test_identical_profiles_form_one_cluster(spark):
    profiles = make_dataframe(
        spark,
        ", ".join(f"{name} double" for name in SHARE_COLUMNS),
        [(0.1, 0, 1e-9, 1)] * 3,
    )
    assert [row[-1] for row in to_tuples(cluster_profiles(profiles))] == [0, 0, 0]
