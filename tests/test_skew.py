"""Hot keys are detected and distributed across partitions without changing results."""

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from shiftpay.operators.shifts import PERSON_DAY
from shiftpay.sources.tables import load_shifts, load_table
from shiftpay.toolkit.groups import Groups, with_row_number, apply_per_group
from shiftpay.toolkit.skew import (
    HotKeys,
    build_bloom_filter,
    lookup_join,
    prefilter_by_keys,
)
from tests.support import to_multiset, make_dataframe, settings, to_tuples

ROWS = 3000


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN null ELSE 1 + id % 200 END AS key"
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "id", key_expr, "id * 7 % 11 AS value"
    )


def max_partition_rows(df) -> int:
    return max(to_multiset(df.select(spark_partition_id())).values())


def test_hot_keys_are_detected_and_salted(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert set(to_tuples(skewed.filter(hot_keys.test).select("key"))) == {(0,), (None,)}
    assert (
        max(
            to_multiset(hot_keys.scatter(skewed).select(*hot_keys.salted_keys)).values()
        )
        < ROWS / 12
    )


@pytest.mark.parametrize("row_id", ["entry_id", "start_us"])
def test_hot_key_in_single_partition_uses_all_salts(spark, like_a_cluster, row_id):
    df = spark.range(ROWS, numPartitions=1).selectExpr(
        f"id AS {row_id}", "'agency' AS key"
    )
    hot_keys = HotKeys.find(df, ["key"])
    salt_counts = to_multiset(hot_keys.scatter(df).select(*hot_keys.salted_keys))
    assert (
        len(salt_counts) == hot_keys.salts > 1
        and max(salt_counts.values()) < 2 * ROWS / hot_keys.salts
    )


def test_hot_keys_are_detected_in_highly_compressed_data(spark, tmp_path):
    spark.range(3_000_000).selectExpr("'agency' AS key").write.parquet(
        str(tmp_path / "rows")
    )
    assert HotKeys.find(spark.read.parquet(str(tmp_path / "rows")), ["key"])


def test_edge_case_tables_trigger_skew_handling(spark, awkward_dir, like_a_cluster):
    assert HotKeys.find(load_shifts(spark, awkward_dir), PERSON_DAY)
    assert HotKeys.find(load_table(spark, awkward_dir, "clock_punches"), ["person_id"])


def test_sampling_detects_hot_key(spark):
    df = spark.range(3_000_000).selectExpr(
        "id AS entry_id", "if(id % 3 = 0, 0, id) AS key"
    )
    for input_df in (df, df.drop("entry_id")):
        assert len(HotKeys.find(input_df, ["key"]).hashes) == 1
    assert not HotKeys.find(df, ["entry_id"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_dataframe(
        spark, "key bigint, label string", [(0, "a"), (0, "b"), (None, "c"), (3, "d")]
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(renamed_df, expr("key <=> other"), how).drop("other")
    assert to_multiset(lookup_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        expected_df
    )


def test_sliced_groups_match_standard_windows(skewed):
    def apply_windows(df, groups):
        totals_df = groups.totals(
            groups.totals(df, size="count(*)"), ["value"], first="min(id)"
        )
        running_sum_df = groups.running(
            totals_df, [desc("value"), "id"], place="1", so_far="value"
        )
        running_min_df = groups.running_least(
            running_sum_df, [desc("id")], least="id * 13 % 997"
        )
        return groups.neighbours(running_min_df, ["value", "id"]).selectExpr(
            "id",
            "size",
            "first",
            "place",
            "so_far",
            "least",
            "previous.id AS p",
            "following.id AS f",
        )

    assert to_multiset(apply_per_group(skewed, ["key"], apply_windows)) == to_multiset(
        apply_windows(skewed, Groups(["key"]))
    )


def test_row_numbering_splits_hot_groups_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            max_partition_rows(
                with_row_number(skewed, ["key"], ["id"], "place").filter("place > 0")
            )
            < ROWS / 4
        )


def test_prefilter_retains_all_matching_rows(spark):
    df = spark.range(1000)
    keys_df = spark.range(5, 8).selectExpr("int(id) AS id")
    for threshold, expected_count in (("4k", 3), ("1m", 1000), ("-1", 1000)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            filtered_rows = to_tuples(prefilter_by_keys(df, keys_df, ["id"]))
        assert len(filtered_rows) == expected_count and {(5,), (6,), (7,)} <= set(
            filtered_rows
        )


def test_bloom_filter_size_is_bounded_by_distinct_keys_and_broadcast_threshold(spark):
    df = spark.range(3_000_000).selectExpr("id", "id % 30 AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert build_bloom_filter(df, ["key"]).count() <= 30
        assert build_bloom_filter(df, ["id"]).count() == 1024
