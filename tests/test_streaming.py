"""Tests for streaming jobs: crash recovery, arrival order, and intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from shiftpay.plans.streams import queries
from shiftpay.sources.tables import SCHEMAS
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
from tests import awkward
from tests.support import (
    RECEIVED,
    to_multiset,
    crash_at_commit,
    run_sql_definition,
    make_dataframe,
    to_records,
    timesheet,
    to_tuples,
)

START = datetime(2024, 1, 5)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


class TableStreamSource:
    """A Parquet-backed streaming source for one table that tests can append rows to."""

    def __init__(self, spark, base_dir, table: str) -> None:
        (base_dir / table).mkdir()
        self._spark = spark
        self._table = table
        self._path = str(base_dir / table)
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(self._path)

    def add(self, *rows: tuple):
        make_dataframe(self._spark, self._table, rows).write.parquet(
            self._path, mode="append"
        )
        return self.stream


def entry(
    entry_id: int, start: str, end: str, on: str = "5.1.2024", received=RECEIVED
) -> tuple:
    return entry_id, "Ann", None, on, start, end, None, None, received


def assert_alerts_are_due(alerts, data_dir: str) -> None:
    expected_bounds = {
        row[:4]: row[4:]
        for row in to_tuples(run_sql_definition("overtime_tiers_reached", data_dir))
    }
    assert len(alerts) == len(expected_bounds) and {row[:4] for row in alerts} == set(
        expected_bounds
    )
    assert all(
        expected_bounds[row[:4]][0] < row[4] <= expected_bounds[row[:4]][1]
        for row in alerts
    )


def assert_each_shift_comes_once(firsts, data_dir: str) -> None:
    entry_ids_by_shift = {
        row[:5]: row[5]
        for row in to_tuples(run_sql_definition("distinct_shifts", data_dir))
    }
    assert len(firsts) == len(entry_ids_by_shift) and {
        row[:5] for row in firsts
    } == set(entry_ids_by_shift)
    assert all(row[5] in entry_ids_by_shift[row[:5]] for row in firsts)


def replay_with_restarts(spark, query_name: str, data_dir: str, output_dir):
    """Run a query to completion after crashing it just after its second commit and just before its third."""
    query = getattr(queries, query_name)
    for commit_number, after_commit in ((2, True), (3, False)):
        with crash_at_commit(commit_number, after_commit):
            query(spark, data_dir, str(output_dir))
    return query(spark, data_dir, str(output_dir))


@pytest.mark.parametrize(
    "name", ["stream_file_payroll", "stream_no_shows", "stream_changed_daily_pay"]
)
def test_replay_resumes_from_output_dir_after_crash(spark, awkward_dir, tmp_path, name):
    assert to_multiset(
        replay_with_restarts(spark, name, awkward_dir, tmp_path)
    ) == to_multiset(run_sql_definition(name, awkward_dir))


@pytest.mark.parametrize(
    ("name", "check"),
    [
        ("stream_overtime_alerts", assert_alerts_are_due),
        ("stream_first_submissions", assert_each_shift_comes_once),
    ],
)
def test_replay_appends_no_duplicates_after_crash(
    spark, awkward_dir, tmp_path, name, check
):
    check(
        to_tuples(replay_with_restarts(spark, name, awkward_dir, tmp_path)), awkward_dir
    )


def test_running_query_recomputes_daily_pay_and_quarantines_invalid_rows(
    spark, tmp_path
):
    source = TableStreamSource(spark, tmp_path, "timesheet")
    job = PayrollStream(spark, str(tmp_path / "job"))
    (query,) = job.start(
        source.add(entry(1, "9:00", "17:00"), entry(2, "9:00", "late"))
    )
    try:
        query.processAllAvailable()
        assert [tuple(map(float, row[2:5])) for row in to_tuples(job.report())] == [
            (1, 1, 30)
        ]
        source.add(entry(3, "9:00", "17:00"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [tuple(map(float, row[2:5])) for row in to_tuples(job.report())] == [
        (2, 1, 80.63)
    ]
    assert to_tuples(job.quarantine().select("entry_id", "reason")) == [(2, "bad_end")]


def test_only_newer_usable_file_retracts_pay(spark, tmp_path):
    def make_file_row(file_id: int, hour: int, lines: str | None) -> tuple:
        content = (
            None if lines is None else f"Person Name,Person ID,Date,Start,End\n{lines}"
        )
        return file_id, "team.csv", 1, content, at(hour)

    source = TableStreamSource(spark, tmp_path, "timesheet_files")
    job = FilePayrollStream(spark, str(tmp_path / "job"))
    job.catch_up(source.add(make_file_row(1, 5, "Ann,1,5.1.2024,9:00,10:00")))
    job.catch_up(
        source.add(
            make_file_row(2, 4, "Bo,2,5.1.2024,9:00,10:00"), make_file_row(3, 9, None)
        )
    )
    assert to_tuples(job.report().select("person_name", "source_files")) == [("Ann", 1)]
    assert to_tuples(job.quarantine().select("file_id", "reason")) == [
        (3, "unusable_file")
    ]
    job.catch_up(source.add(make_file_row(4, 5, "")))
    assert job.report().isEmpty()


def test_stale_upsert_does_not_restore_deleted_entry(spark, tmp_path):
    row = ("Ann", "1", "5.1.2024", "9:00", "10:00")
    source = TableStreamSource(spark, tmp_path, "timesheet_changes")
    job = CorrectedPayStream(spark, str(tmp_path / "job"))
    job.load(timesheet(spark, [row]))
    job.catch_up(source.add((1, 0, "delete", *[None] * 6, at(2), at(3))))
    job.load(timesheet(spark, [row]))
    job.catch_up(source.add((2, 0, "upsert", *row, 1, at(1), at(4))))
    assert job.daily_pay().isEmpty()


def test_alerts_are_emitted_in_triggering_batch(spark, tmp_path):
    source = TableStreamSource(spark, tmp_path, "timesheet")
    job = OvertimeAlertStream(spark, str(tmp_path / "job"))
    job.catch_up(source.add(entry(1, "7:00", "17:00")))
    job.catch_up(source.add(entry(2, "18:00", "21:00")))
    assert sorted(row[3:] for row in to_tuples(job.alerts())) == [
        (1, 40),
        (2, 52),
        (3, 52),
    ]


def test_shift_deduplication_keeps_first_submission(spark, tmp_path, like_a_cluster):
    source = TableStreamSource(spark, tmp_path, "timesheet")
    job = FirstSubmissionStream(spark, str(tmp_path / "job"))
    job.catch_up(source.add(entry(5, "9:00", "17:00")))
    job.catch_up(source.add(entry(1, "09:00", "17:00 "), entry(2, "9:00", "17:15")))
    assert sorted(row[-2:] for row in to_tuples(job.shifts())) == [(32, 5), (33, 2)]


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_arrival_order_dependent_results_stay_within_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with ThreadPoolExecutor() as pool:
        alerts, first_submissions = pool.map(
            lambda query: to_tuples(query(spark, data_dir)),
            (queries.stream_overtime_alerts, queries.stream_first_submissions),
        )
    assert_alerts_are_due(alerts, data_dir)
    assert_each_shift_comes_once(first_submissions, data_dir)


def test_lateness_is_determined_by_deadline_not_watermark(spark, tmp_path):
    source = TableStreamSource(spark, tmp_path, "timesheet")
    job = HourlyLaborStream(spark, str(tmp_path / "job"))
    deadline = datetime(2024, 1, 13, 9, 59)
    job.catch_up(source.add(entry(1, "9:00", "9:30", on="5.1.2999", received=deadline)))
    after_deadline = deadline + timedelta(microseconds=1)
    job.catch_up(
        source.add(
            entry(2, "9:59", "9:59", received=deadline),
            entry(3, "9:59", "9:59", received=after_deadline),
        )
    )
    assert sum(row["worked_minutes"] for row in to_records(job.hours())) == 30 + 1440
    assert to_tuples(job.late_shifts().select("entry_id")) == [(3,)]


def test_pairs_are_finalized_once_no_intervening_punch_can_arrive(spark, tmp_path):
    def make_punch(
        punch_id: int,
        direction: str,
        hour: float,
        received: float,
        person_id: str = "1",
    ) -> tuple:
        return punch_id, person_id, 1, direction, at(hour), at(received)

    def get_finalized_pairs() -> set[tuple]:
        return set(to_tuples(job.pairs().select("punch_id", "status", "out_punch_id")))

    source = TableStreamSource(spark, tmp_path, "clock_punches")
    job = PunchPairStream(spark, str(tmp_path / "job"))
    job.catch_up(source.add(make_punch(1, "in", 0, 0), make_punch(2, "out", 8, 56)))
    assert get_finalized_pairs() == set()
    job.catch_up(
        source.add(
            make_punch(0, "out", 8, 56),
            make_punch(3, "in", 1, 56),
            make_punch(4, "in", 57, 57),
        )
    )
    assert get_finalized_pairs() == {(1, "shift", 0), (2, "lone_out", None)}
    job.catch_up(
        source.add(
            make_punch(5, "out", 4, 4), make_punch(6, "out", 58, 58, person_id=None)
        )
    )
    job.close()
    assert get_finalized_pairs() == {
        (1, "shift", 0),
        (2, "lone_out", None),
        (4, "lone_in", None),
    }
    reasons = dict(to_tuples(job.set_aside().select("punch_id", "reason")))
    assert reasons == {3: "late", 5: "out_of_order", 6: "no_id"}


def test_no_shows_are_reported_once_whichever_stream_is_ahead(spark, tmp_path):
    def make_planned_shift(plan_id: int, start_hour: float) -> tuple:
        return plan_id, " 1", "Ann", at(start_hour), at(start_hour + 8), 1

    def make_punch(punch_id: int, hour: float, received: float) -> tuple:
        return punch_id, "1", 1, "in", at(hour), at(received)

    plan_source, punch_source = (
        TableStreamSource(spark, tmp_path, table)
        for table in ("planned_shifts", "clock_punches")
    )
    job = NoShowStream(
        spark, str(tmp_path / "job"), make_dataframe(spark, "sites", awkward.SITES)
    )
    job.catch_up(
        union_streams(
            plan_source.add(make_planned_shift(1, 0), make_planned_shift(2, 10)),
            punch_source.add(make_punch(1, 5, 24)),
        )
    )
    assert job.no_shows().isEmpty()
    job.catch_up(
        union_streams(
            plan_source.stream,
            punch_source.add(make_punch(2, 2, 24), make_punch(3, 98, 124)),
        )
    )
    job.catch_up(
        union_streams(
            plan_source.add(
                make_planned_shift(2, 10),
                make_planned_shift(3, 100),
                make_planned_shift(4, 101),
                make_planned_shift(5, 9),
            ),
            punch_source.stream,
        )
    )
    assert [row[0] for row in to_tuples(job.no_shows())] == [2]
    job.close()
    assert sorted(row[0] for row in to_tuples(job.no_shows())) == [2, 4]
    assert [row[0] for row in to_tuples(job.out_of_order())] == [5]
