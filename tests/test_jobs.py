"""Tests for batch jobs that persist tables: reruns, crash recovery and input ordering."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from shiftpay import PayPolicy, read_shifts
from shiftpay.jobs import validation
from shiftpay.jobs.corrections import StoredTimesheet
from shiftpay.jobs.history import TimesheetHistory
from shiftpay.jobs.incremental import LoadConflictError, IncrementalLedger
from shiftpay.jobs.ledger import LEDGER, apply_postings, build_postings
from shiftpay.jobs.monthly import MonthlyPayroll
from shiftpay.jobs.per_file import FilePayrollStore
from shiftpay.plans.attendance.queries import planned_vs_actual_pay, punch_payroll
from shiftpay.plans.catalog import all_queries
from shiftpay.plans.runs.queries import payslips
from shiftpay.policy import STANDARD_POLICY
from shiftpay.sources.store import Store
from shiftpay.sources.tables import load_table
from tests import awkward
from tests.support import (
    to_multiset,
    crash_at_commit,
    run_sql_definition,
    make_dataframe,
    to_records,
    timesheet,
    to_tuples,
    write_tables,
)


def test_rerun_overwrites_only_target_month_partition(spark, tmp_path):
    def make_shifts(end_time: str):
        rows = [
            ("Ann", "1", day, "22:00", end_time) for day in ("31.1.2024", "1.2.2024")
        ]
        return read_shifts(timesheet(spark, rows))

    payroll = MonthlyPayroll(spark, str(tmp_path))
    payroll.run(make_shifts("1:00"))
    january_files = set((tmp_path / "pay_month=2024-01-01").iterdir())
    payroll.run(make_shifts("2:00"), date(2024, 2, 15))
    with pytest.raises(ValueError, match="2024-02"):
        payroll.run(make_shifts("never"), date(2024, 2, 1))
    salaries = {
        row["pay_month"].month: str(row["salary"]) for row in to_records(payroll.read())
    }
    assert salaries == {1: "14.70", 2: "19.60"}
    assert set((tmp_path / "pay_month=2024-01-01").iterdir()) == january_files


@pytest.mark.parametrize("month", [None, date(2024, 2, 1)])
def test_clearing_month_partition_requires_allow_empty(spark, tmp_path, month):
    def make_shifts(*days: str):
        return read_shifts(
            timesheet(spark, [("Ann", "1", day, "9:00", "10:00") for day in days])
        )

    payroll = MonthlyPayroll(spark, str(tmp_path))
    payroll.run(make_shifts("31.1.2024", "1.2.2024"))
    with pytest.raises(ValueError, match="2024-02"):
        payroll.run(make_shifts("31.1.2024"), month)
    assert payroll.read().count() == 2
    payroll.run(make_shifts("31.1.2024"), month, allow_empty=True)
    payroll.run(make_shifts("31.1.2024"), month)
    assert to_tuples(payroll.read().select("pay_month")) == [(date(2024, 1, 1),)]


def test_month_filter_handles_zero_and_space_padded_dates(spark, tmp_path):
    days = [
        "1.1.2024",
        "02.01.2024",
        "  3.1.2024 ",
        "4.11.2024",
        "1.1.2023",
        "1.2.2024",
    ]
    payroll = MonthlyPayroll(spark, str(tmp_path))
    entries = timesheet(spark, [("Ann", "1", day, "9:00", "10:00") for day in days])
    payroll.run(read_shifts(entries), date(2024, 1, 1))
    assert to_tuples(payroll.read().select("pay_month", "days")) == [
        (date(2024, 1, 1), 3)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_bad_shifts",
        "payslips",
        "read_timesheet",
        "planned_vs_actual_pay",
        "punch_payroll",
    ],
)
def test_query_can_be_rerun_with_same_output_directory(
    spark, awkward_dir, tmp_path, name
):
    first, second = (
        all_queries()[name](spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert (
        to_multiset(first)
        == to_multiset(second)
        == to_multiset(run_sql_definition(name, awkward_dir))
    )
    assert len(list(tmp_path.glob("run=*"))) == 2


def test_every_entry_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    entries = load_table(spark, awkward_dir, "timesheet")
    accepted, quarantined = validation.validate_timesheet(entries, str(tmp_path))
    entry_ids = [
        to_multiset(df.select("entry_id")) for df in (accepted, quarantined, entries)
    ]
    assert entry_ids[0] + entry_ids[1] == entry_ids[2]


def test_validation_raises_on_row_count_mismatch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(validation, "read_shifts", lambda df: read_shifts(df).limit(3))
    with pytest.raises(RuntimeError, match="3 accepted"):
        validation.validate_timesheet(
            load_table(spark, awkward_dir, "timesheet"), str(tmp_path)
        )


def test_file_payrolls_resume_after_crash(spark, awkward_dir, tmp_path):
    files = load_table(spark, awkward_dir, "timesheet_files").coalesce(1)
    with crash_at_commit(2):
        FilePayrollStore(spark, str(tmp_path)).run(files, files_per_batch=15)
    payrolls = FilePayrollStore(spark, str(tmp_path))
    assert 0 < payrolls.results().select("file_id").distinct().count() < files.count()
    payrolls.run(files, files_per_batch=15)
    payrolls.run(files)

    expected = run_sql_definition("payroll_per_file", awkward_dir)
    assert to_multiset(payrolls.results()) == to_multiset(expected)
    statuses = {row[0]: row[1] for row in to_tuples(expected)}
    errors = dict(to_tuples(payrolls.errors()))
    contents = dict(to_tuples(files.select("file_id", "content")))
    assert set(errors) == {
        n for n, status in statuses.items() if status in ("failed", "unusable")
    }
    for file_id in (n for n, status in statuses.items() if status == "failed"):
        location, _, line = errors[file_id].split(": ", 2)
        assert line in contents[file_id].split("\n")[int(location.split()[1]) - 1]
    paid_file_id = next(n for n, status in statuses.items() if status == "paid")
    assert set(to_tuples(payrolls.report(paid_file_id))) == {
        r[2:] for r in to_tuples(expected) if r[0] == paid_file_id
    }


def test_batch_count_depends_on_file_count_not_input_partitions(spark, tmp_path):
    files = make_dataframe(
        spark, "file_id bigint, content string", [(n, "") for n in range(40)]
    ).coalesce(1)
    FilePayrollStore(spark, str(tmp_path)).run(files, files_per_batch=10)
    assert len(list((tmp_path / "_commits").iterdir())) == 4


def test_ledger_resumes_after_crash_without_double_counting(
    spark, awkward_dir, tmp_path
):
    entries = load_table(spark, awkward_dir, "timesheet")
    for batch_number, committed in ((2, False), (4, True)):
        with crash_at_commit(batch_number, committed):
            IncrementalLedger(spark, str(tmp_path)).apply_loads(entries)
    ledger = IncrementalLedger(spark, str(tmp_path))
    assert len(ledger.finished_loads()) == 4
    ledger.apply_loads(entries)
    ledger.apply_loads(entries)
    expected = run_sql_definition("incremental_daily_pay", awkward_dir)
    assert to_multiset(ledger.read().select(expected.column_names)) == to_multiset(
        expected
    )


def test_ledger_accepts_partial_loads(spark, awkward_dir, tmp_path):
    entries = load_table(spark, awkward_dir, "timesheet")
    partial_load = entries.filter("received_at < TIMESTAMP_NTZ '2024-01-03 00:00:00'")
    ledger = IncrementalLedger(spark, str(tmp_path))
    for batch in (partial_load, entries, partial_load):
        ledger.apply_loads(batch)
    expected = run_sql_definition("incremental_daily_pay", awkward_dir)
    assert to_multiset(ledger.read().select(expected.column_names)) == to_multiset(
        expected
    )


def test_ledger_rejects_conflicting_changes_to_applied_load(spark, tmp_path):
    def delay_received_at(df, interval: str):
        return df.withColumn("received_at", expr(f"received_at + INTERVAL {interval}"))

    january = timesheet(
        spark, [("Ann", "1", day, "9:00", "17:00") for day in ("never", "5.1.2024")]
    )
    invalid_entries = january.filter("entry_id = 0")
    ledger = IncrementalLedger(spark, str(tmp_path))
    ledger.apply_loads(
        invalid_entries.union(delay_received_at(invalid_entries, "1 MONTH"))
    )
    assert ledger.finished_loads() == [date(2024, 1, 1), date(2024, 2, 1)]
    with pytest.raises(LoadConflictError, match="2024-01 differs"):
        ledger.apply_loads(january)
    with pytest.raises(LoadConflictError, match="2024-01 has grown"):
        ledger.apply_loads(delay_received_at(january, "1 DAY"))
    assert ledger.read().isEmpty()


def test_single_day_batch_prunes_ledger_scan_to_that_day(
    spark, tmp_path, like_a_cluster
):
    def make_postings(days):
        rows = [
            ("Ann", str(person), f"{day}.1.2024", "9:00", "17:00")
            for person in range(5)
            for day in days
        ]
        return build_postings(read_shifts(timesheet(spark, rows)), STANDARD_POLICY)

    store = Store(spark, str(tmp_path))
    with store.batch() as batch:
        apply_postings(batch, make_postings(range(1, 32)), STANDARD_POLICY)
    _, affected_rows = store.stage(LEDGER, make_postings([17]))
    assert len(affected_rows.collect()) == 5
    scan = affected_rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 5


def test_history_snapshot_matches_point_in_time_merge(spark, awkward_dir, tmp_path):
    entries, changes = (
        load_table(spark, awkward_dir, name)
        for name in ("timesheet", "timesheet_changes")
    )
    history = TimesheetHistory(Store(spark, str(tmp_path / "history")))
    history.record(entries, changes.limit(10))
    history.record(entries, changes)
    for as_of in (datetime(2023, 12, 31), datetime(2024, 1, 4), datetime(2030, 1, 1)):
        snapshot_tables = {
            name: [row for row in awkward.tables()[name] if row[-1] <= as_of]
            for name in ("timesheet", "timesheet_changes")
        }
        snapshot_dir = write_tables(tmp_path / f"{as_of:%F}", **snapshot_tables)
        assert to_multiset(history.as_known_at(as_of)) == to_multiset(
            run_sql_definition("merge_timesheet_changes", snapshot_dir)
        )


def test_ledger_rejects_policy_change(spark, tmp_path):
    january = timesheet(spark, [("Ann", "1", "5.1.2024", "9:00", "17:00")])
    february = january.withColumn("received_at", expr("received_at + INTERVAL 1 MONTH"))
    IncrementalLedger(spark, str(tmp_path), PayPolicy(hourly_wage=4)).apply_loads(
        january
    )
    with pytest.raises(ValueError, match="another policy"):
        IncrementalLedger(spark, str(tmp_path)).apply_loads(february)
    ledger = IncrementalLedger(spark, str(tmp_path), PayPolicy(hourly_wage="4.00"))
    ledger.apply_loads(february)
    assert to_tuples(ledger.read().select("shifts", "loads", "total_pay")) == [
        (2, 2, 86)
    ]


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    changes = load_table(spark, awkward_dir, "timesheet_changes")
    with pytest.raises(RuntimeError, match="load the timesheet"):
        StoredTimesheet(Store(spark, str(tmp_path))).merge(changes)
    for change_batch in (
        changes.filter("change_kind = 'delete' OR change_id > 100"),
        changes,
        changes,
    ):
        stored_timesheet = StoredTimesheet(Store(spark, str(tmp_path), compact_after=2))
        stored_timesheet.load(load_table(spark, awkward_dir, "timesheet"))
        stored_timesheet.merge(change_batch)
    assert to_multiset(stored_timesheet.entries()) == to_multiset(
        run_sql_definition("merge_timesheet_changes", awkward_dir)
    )
    unknown_changes = {
        row for row in to_tuples(changes) if row[2] not in ("upsert", "delete")
    }
    assert to_multiset(stored_timesheet.unknown_changes()) == dict.fromkeys(
        unknown_changes, 1
    )


def test_every_punch_is_either_paid_or_flagged_for_follow_up(
    spark, awkward_dir, tmp_path
):
    paid_shift_count = sum(
        row["shifts"]
        for row in to_records(punch_payroll(spark, awkward_dir, str(tmp_path)))
    )
    follow_up = to_records(spark.read.parquet(str(tmp_path / "run=*/follow_up")))
    punch_count = load_table(spark, awkward_dir, "clock_punches").distinct().count()
    assert 2 * paid_shift_count + len(follow_up) == punch_count
    assert {row["reason"] for row in follow_up} == {
        "no_id",
        "bad_direction",
        "lone_in",
        "lone_out",
    }


def test_every_planned_shift_is_either_valid_or_quarantined(
    spark, awkward_dir, tmp_path
):
    planned_vs_actual_pay(spark, awkward_dir, str(tmp_path))
    invalid_ids = to_multiset(
        spark.read.parquet(str(tmp_path / "run=*/invalid_plans")).select("plan_id")
    )
    valid_ids = to_multiset(
        run_sql_definition("valid_plans", awkward_dir).select(["plan_id"])
    )
    plans = load_table(spark, awkward_dir, "planned_shifts")
    assert invalid_ids + valid_ids == to_multiset(plans.select("plan_id").distinct())


def test_stored_payslip_items_sum_to_salary(spark, awkward_dir, tmp_path):
    payslips(spark, awkward_dir, str(tmp_path))
    total_expr = "aggregate(items, 0::decimal(18, 6), (sum, i) -> (sum + i.amount)::decimal(18, 6))"
    stored_payslips = spark.read.parquet(str(tmp_path / "run=*/payslips"))
    key_columns = ["person_id", "person_name", "pay_month"]
    salaries = run_sql_definition("monthly_payroll", awkward_dir).select(
        [*key_columns, "salary"]
    )
    assert to_multiset(
        stored_payslips.selectExpr(*key_columns, f"{total_expr}::decimal(18, 2)")
    ) == to_multiset(salaries)
