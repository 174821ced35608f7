"""Proposed shift handovers are jointly feasible and produce the reported savings."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from shiftpay.analytics import rebalancing
from shiftpay.analytics.rebalancing import WorkLimits, propose_handovers
from shiftpay.plans.attendance.queries import rebalance_overtime
from shiftpay.sources.tables import load_table
from shiftpay.toolkit.scratch import materialize
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    to_multiset,
    run_sql_definition,
    make_dataframe,
    get_executed_plan,
    to_records,
    settings,
    to_tuples,
    write_tables,
)

AGENCY_ID = "999999"


def calendar_days(person_id: str, plan: dict) -> set[tuple]:
    inclusive_end = plan["end_ts"] - timedelta(microseconds=1)
    return {(person_id, plan["start_ts"].date()), (person_id, inclusive_end.date())}


def roster_cost(data_dir: str) -> tuple[Decimal, Decimal]:
    months = to_records(run_sql_definition("planned_vs_actual_pay", data_dir))
    return tuple(
        sum(month[name] for month in months)
        for name in ("planned_overtime", "planned_pay")
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_proposals_are_feasible_and_savings_are_exact(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    proposals = to_records(rebalance_overtime(spark, data_dir))
    plans = {
        plan["plan_id"]: plan
        for plan in to_records(run_sql_definition("valid_plans", data_dir))
    }
    employees = {
        row["person_id"]: row
        for row in to_records(load_table(spark, data_dir, "employees"))
    }
    assert 0 < len(proposals) == len({proposal["plan_id"] for proposal in proposals})

    scheduled_days = {
        day for plan in plans.values() for day in calendar_days(plan["person_id"], plan)
    }
    handover_counts = Counter(
        day for row in proposals for day in calendar_days(row["to_person_id"], row)
    )
    assert set(handover_counts.values()) == {1} and not scheduled_days & set(
        handover_counts
    )
    for proposal in proposals:
        plan, assignee = plans[proposal["plan_id"]], employees[proposal["to_person_id"]]
        assert (
            proposal["from_person_id"] == plan["person_id"]
            and proposal["overtime_saved"] > 0
        )
        assert assignee["site_id"] == plan["site_id"] is not None
        assert (
            (assignee["hired_on"] or date.min)
            <= plan["work_date"]
            <= (assignee["left_on"] or date.max)
        )
        plan.update(
            person_id=assignee["person_id"], person_name=assignee["person_name"]
        )

    columns = ("plan_id", "person_id", "person_name", "start_ts", "end_ts", "site_id")
    updated_dir = write_tables(
        tmp_path, planned_shifts=[tuple(map(p.get, columns)) for p in plans.values()]
    )
    savings = [
        old - new
        for old, new in zip(
            roster_cost(data_dir), roster_cost(updated_dir), strict=True
        )
    ]
    assert savings == [
        sum(row[name] for row in proposals) for name in ("overtime_saved", "pay_saved")
    ]
    assert min(savings) > 0


@pytest.mark.parametrize(
    "limits", [WorkLimits(), WorkLimits(min_rest_hours=30, max_streak_days=2)]
)
def test_rest_and_streak_limits_hold_after_all_handovers(spark, medium_dir, limits):
    tables = (
        load_table(spark, medium_dir, name) for name in ("planned_shifts", "employees")
    )
    proposals = to_records(propose_handovers(*tables, limits=limits))
    assignees = {row["plan_id"]: row["to_person_id"] for row in proposals}
    rosters = defaultdict(list)
    for plan in to_records(run_sql_definition("valid_plans", medium_dir)):
        rosters[assignees.get(plan["plan_id"], plan["person_id"])].append(plan)

    assert proposals
    for proposal in proposals:
        other_plans = [
            plan
            for plan in rosters[proposal["to_person_id"]]
            if plan["plan_id"] != proposal["plan_id"]
        ]
        for plan in other_plans:
            rest = max(
                plan["start_ts"] - proposal["end_ts"],
                proposal["start_ts"] - plan["end_ts"],
            )
            assert rest >= timedelta(hours=limits.min_rest_hours)
        offsets = {
            (plan["work_date"] - proposal["work_date"]).days for plan in other_plans
        }
        before, after = (
            next(step for step in count(1) if sign * step not in offsets)
            for sign in (-1, 1)
        )
        assert before + after - 1 <= limits.max_streak_days
    assert all(
        row["from_shared_id"] == (row["from_person_id"] == AGENCY_ID)
        for row in proposals
    )


def test_skew_handling_for_days_and_sites_preserves_proposals(spark, awkward_dir):
    expected = to_multiset(rebalance_overtime(spark, awkward_dir))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert to_multiset(rebalance_overtime(spark, awkward_dir)) == expected


def test_only_available_employee_is_assigned_shift_with_highest_savings(spark):
    def make_plan(
        plan_id: int, person_id: str, start_hour: int, end_hour: int
    ) -> tuple:
        return (
            plan_id,
            person_id,
            None,
            datetime(2024, 1, 5, start_hour),
            datetime(2024, 1, 5, end_hour),
            1,
        )

    plans = [
        make_plan(1, "a", 6, 14),
        make_plan(2, "a", 15, 16),
        make_plan(3, "b", 6, 14),
        make_plan(4, "b", 14, 18),
    ]
    plans.append(make_plan(5, "mistyped", 14, 6))
    employees = [
        ("a", None, 1, None, None, None),
        ("elsewhere", None, 2, None, None, None),
        ("mistyped", None, 1, None, None, None),
        ("gone", None, 1, None, None, date(2024, 1, 4)),
        ("free", None, 1, None, date(2024, 1, 5), None),
    ]
    proposals_df = propose_handovers(
        make_dataframe(spark, "planned_shifts", plans),
        make_dataframe(spark, "employees", employees),
    )
    assert [(row[0], *row[5:]) for row in to_tuples(proposals_df)] == [
        (4, "b", "free", Decimal("20.625"), Decimal("5.625"), False)
    ]


def test_tables_that_scale_with_headcount_are_never_broadcast(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        rebalancing,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    plans = [
        (n, "a", None, datetime(2024, 1, 5, n), datetime(2024, 1, 5, n + 6), 1)
        for n in (6, 12)
    ]
    employees = [("free", None, 1, None, None, None)]
    proposals_df = propose_handovers(
        make_dataframe(spark, "planned_shifts", plans),
        make_dataframe(spark, "employees", employees),
    )
    assert [row["to_person_id"] for row in to_records(proposals_df)] == ["free"]

    joins = [
        line
        for df in captured_dfs
        for line in get_executed_plan(df).split("\n")
        if "Join " in line
    ]
    for join_key in ("place#", "colleague_id#", "plan_id#"):
        assert {"SortMergeJoin" in join for join in joins if join_key in join} == {True}


@pytest.mark.parametrize("longest", [1, 2, 6])
def test_barred_days_match_days_that_would_exceed_max_streak(spark, longest):
    limits = WorkLimits(max_streak_days=longest)
    start = "DATE '2024-01-01'"
    worked_expr = f"transform(filter(sequence(0, 8), n -> getbit(id, n) = 1), n -> {start} + n) AS worked"
    day_off_expr = (
        f"explode(array_except(sequence({start} - 2, {start} + 10), worked)) AS day_off"
    )
    days_df = (
        spark.range(2**9).selectExpr(worked_expr).selectExpr("worked", day_off_expr)
    )
    barred_expr = f"array_contains({limits.barred_days('worked')}, day_off) AS barred"
    flags_df = days_df.selectExpr(
        barred_expr, f"{limits.allow_day('day_off', 'worked')} AS allowed"
    )
    assert set(to_tuples(flags_df)) == {(True, False), (False, True)}
