"""Tests for physical plan properties that affect job scalability."""

from datetime import date

import pytest

from shiftpay import read_shifts
from shiftpay.analytics import costs
from shiftpay.operators.shifts import filter_by_month
from shiftpay.plans.catalog import all_queries
from shiftpay.sources.tables import load_shifts, load_table
from shiftpay.sources.timesheet_csv import split_file_lines
from shiftpay.toolkit.scratch import materialize
from tests.support import get_executed_plan, settings

QUERIES = all_queries()

# Maximum number of shuffles allowed for each lazily evaluated query.
SHUFFLE_COUNTS = {
    "split_bands": 0,
    "classify_shift": 0,
    "daily_pay": 1,
    "payroll_clock_order": 1,
    "shift_cost_allocation": 1,
    "punch_reconciliation": 1,
    "truncation_loss": 1,
    "repair_unreadable_shifts": 1,
    "payroll_report": 2,
    "payroll_corrected": 2,
    "payroll_local_time": 2,
    "month_close_arrears": 2,
    "daily_pay_outliers": 2,
    "overlapping_shifts": 2,
    "work_periods_and_rests": 2,
    "work_streaks": 2,
    "peak_staffing": 2,
    "sort_report": 3,
    "payroll_by_policy": 3,
    "policy_cost_comparison": 3,
    "split_identity_pay": 3,
    "retro_pay": 4,
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plans_use_jvm_codegen_and_respect_shuffle_limits(spark, small_dir, name):
    df = QUERIES[name](spark, small_dir)
    plan = get_executed_plan(df)
    assert (
        plan.count("Exchange ") - plan.count("BroadcastExchange ")
        <= SHUFFLE_COUNTS[name]
    )
    assert not any(
        node in plan
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )
    assert "note:" not in plan
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    assert all(
        stages.apply(n)._3().maxMethodCodeSize() < 8000 for n in range(stages.size())
    )


def test_fields_are_parsed_once_and_filters_are_pushed_down(spark, small_dir):
    shifts_df = read_shifts(load_table(spark, small_dir, "timesheet"))
    plan = get_executed_plan(
        shifts_df.filter("site_id = 3 AND work_date > DATE '2024-01-01'")
    )
    assert plan.count("RLIKE") == 3
    assert "EqualTo(site_id,3)" in plan


def test_month_filter_is_pushed_down(spark, small_dir):
    plan = get_executed_plan(
        filter_by_month(load_shifts(spark, small_dir), date(2024, 3, 1))
    )
    assert "StringContains(shift_date,3.2024)" in plan


def test_file_contents_are_scanned_once(spark, small_dir):
    assert (
        get_executed_plan(
            split_file_lines(load_table(spark, small_dir, "timesheet_files"))
        ).count("FileScan")
        == 1
    )


def shuffles_above(plan, table: str) -> list[list[str]]:
    """For each scan of the table, list the input operator of every downstream shuffle, bottom-up."""
    children = list(map(plan.children().apply, range(plan.children().size())))
    if not children:
        return [[]] if f"/{table}.parquet" in plan.toString() else []
    shuffle_input = (
        [children[0].toString().split("\n")[0]] if plan.nodeName() == "Exchange" else []
    )
    return [
        upstream + shuffle_input
        for child in children
        for upstream in shuffles_above(child, table)
    ]


@pytest.mark.parametrize(
    "name", ["payroll_by_policy", "retro_pay", "rejected_shift_clawback"]
)
def test_shifts_are_preaggregated_and_shuffled_twice_without_auto_broadcast(
    spark, small_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = QUERIES[name](spark, small_dir)._jdf.queryExecution().executedPlan()
    shuffles = shuffles_above(plan, "timesheet")[0]
    assert len(shuffles) == 2 and "partial_sum" in shuffles[0]


@pytest.mark.parametrize("name", ["audit_sample", "top_overtime_earners"])
def test_rankings_apply_partial_group_limit_before_shuffle(
    spark, small_dir, monkeypatch, name
):
    plans = []
    monkeypatch.setattr(
        costs,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    plans.append(get_executed_plan(QUERIES[name](spark, small_dir)))
    assert any(
        "GroupLimit" in line and "Partial" in line
        for line in "".join(plans).split("\n")
    )
