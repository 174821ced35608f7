"""Tests that larger inputs increase the number of tasks rather than the size of each task."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from shiftpay.functions.clock import HOUR, from_micros
from shiftpay.operators.intervals import with_covered_time, merge_spans
from shiftpay.operators.punches import pair_punches
from shiftpay.toolkit.scratch import materialize
from tests.support import to_multiset, make_dataframe, settings, to_tuples

SIZES = (15_000, 45_000)


@pytest.fixture(scope="module")
def tables(spark):
    """Return materialized tables with ten rows per person. A synthetic note column pads each row to 1 KB."""
    note_expr = "array_join(transform(sequence(0, 7), n -> sha2(string(id * 8 + n), 512)), '') AS note"
    columns = ("id", "string(id div 10) AS person_id", note_expr)
    return [materialize(spark.range(size).selectExpr(*columns)) for size in SIZES]


def count_rows_per_partition(df) -> Counter:
    with settings(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"},
    ):
        return to_multiset(df.select(spark_partition_id()))


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_merge_spans_partition_size_is_stable_when_input_triples(tables):
    columns = (
        "person_id",
        f"id % 10 * {HOUR}L AS start_us",
        f"id % 10 * {HOUR}L + 1 AS end_us",
    )
    small_counts, large_counts = (
        count_rows_per_partition(merge_spans(df.selectExpr(*columns), ["person_id"]))
        for df in tables
    )
    assert (small_counts.total(), large_counts.total()) == SIZES
    assert max(large_counts.values()) < 1.5 * max(small_counts.values())


def test_pair_punches_partition_size_is_stable_when_input_triples(tables):
    direction_expr = "if(id % 2 = 0, 'in', 'out')"
    timestamp_expr = from_micros(f"id % 10 * {HOUR}L")
    columns = (
        "id AS punch_id",
        "person_id",
        f"{direction_expr} AS direction",
        f"{timestamp_expr} AS punched_at",
    )
    small_counts, large_counts = (
        count_rows_per_partition(pair_punches(df.selectExpr(*columns))) for df in tables
    )
    assert (2 * small_counts.total(), 2 * large_counts.total()) == SIZES
    assert max(large_counts.values()) < 1.5 * max(small_counts.values())


def test_covered_time_is_correct_across_day_and_week_boundaries(spark):
    def make_spans_df(hour_ranges: list[range]):
        rows = [("a", span.start * HOUR, span.stop * HOUR) for span in hour_ranges]
        return make_dataframe(
            spark, "person_id string, start_us bigint, end_us bigint", rows
        )

    periods = [range(start, start + 5) for start in range(-200, 200, 13)] + [
        range(300, 700)
    ]
    probes = [
        range(start, start + length) for start in range(-230, 730) for length in (1, 24)
    ]
    worked_hours = {hour for period in periods for hour in period}
    expected = [
        ("a", p.start * HOUR, p.stop * HOUR, len(worked_hours.intersection(p)) * HOUR)
        for p in probes
    ]
    assert (
        sorted(
            to_tuples(
                with_covered_time(
                    make_spans_df(probes), make_spans_df(periods), ["person_id"]
                )
            )
        )
        == expected
    )
