"""Check that query results match their reference SQL definitions."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shiftpay.plans import definitions
from shiftpay.plans.catalog import all_queries
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    to_multiset,
    run_sql_definition,
    settings,
    to_tuples,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.names()]
SORTED_QUERIES = {"payroll", "sort_report", "write_report", "payroll_csv_report"}

# Queries that switch to a different plan when their input is large or skewed.
ADAPTIVE_QUERIES = [
    "file_intake_audit",
    "identity_clusters",
    "labor_cost_rollup",
    "manager_cost_rollup",
    "match_unknown_people",
    "misdated_shifts",
    "overlapping_shifts",
    "pay_outside_employment",
    "payroll_by_policy",
    "payroll_local_time",
    "payroll_per_file",
    "policy_cost_comparison",
    "punch_payroll",
    "punch_reconciliation",
    "roster_adherence",
    "shift_cost_allocation",
    "stream_changed_daily_pay",
    "stream_file_payroll",
    "stream_no_shows",
    "stream_pair_punches",
    "timesheet_history",
    "top_overtime_earners",
]


@pytest.fixture(scope="class")
def results(request, spark) -> tuple[str, dict[str, Future]]:
    """Run a test class's selected queries concurrently, since they are mostly idle on small inputs."""
    data_dir = request.getfixturevalue(request.cls.data)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(spark, request.cls.session_settings), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run_query, name) for name in reversed(query_names)
        }


def check(name: str, data_dir: str, futures: dict[str, Future]) -> None:
    actual = futures[name].result()
    expected = run_sql_definition(name, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert to_multiset(actual) == to_multiset(expected)
    if name in SORTED_QUERIES:
        assert to_tuples(actual) == to_tuples(expected)


class TestPlansForLargeInput:
    data, session_settings = "awkward_dir", CLUSTER_LIKE_SETTINGS

    @pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
    def test_matches_definition(self, name, results):
        check(name, *results)


class TestPlansWithBloomFilters:
    data, session_settings = "awkward_dir", {
        "spark.sql.autoBroadcastJoinThreshold": "1k"
    }

    @pytest.mark.parametrize(
        "name",
        [
            "misdated_shifts",
            "rejected_shift_clawback",
            "retro_pay",
            "stream_changed_daily_pay",
        ],
    )
    def test_matches_definition(self, name, results):
        check(name, *results)


class TestEmptyTables:
    data, session_settings = "empty_dir", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_rows(self, name, results):
        assert results[1][name].result().num_rows == 0
