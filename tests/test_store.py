"""Tests for the table store and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shiftpay.sources.store import Store, Table
from shiftpay.toolkit import scratch
from shiftpay.toolkit.scratch import materialize, get_checkpoint_folder
from tests.support import to_multiset, crash_at_commit, make_dataframe, to_tuples

SCHEMA = "name string, amount int"
LOG = Table("log", SCHEMA)
LATEST = Table("latest", SCHEMA, key=("name",))
BY_NAME = Table("by_name", SCHEMA, partition_by="name")


def upsert(store: Store, *rows: tuple) -> None:
    with store.batch() as batch:
        batch.upsert(
            LATEST, make_dataframe(store.spark, f"{SCHEMA}, deleted boolean", rows)
        )


@pytest.mark.parametrize("compact_after", [1, 2, 30])
def test_read_returns_latest_row_per_key(spark, tmp_path, compact_after):
    store = Store(spark, str(tmp_path), compact_after)
    assert to_tuples(store.read(LATEST)) == []
    upsert(store, ("a", 1, False), ("b", 1, False), (None, 1, False), ("c", 1, None))
    upsert(store, ("a", 2, True), (None, 2, False))
    assert set(to_tuples(store.read(LATEST))) == {("b", 1), ("c", 1), (None, 2)}
    upsert(store, ("a", 3, False), ("b", 3, True))
    reopened = Store(spark, str(tmp_path))
    assert set(to_tuples(reopened.read(LATEST))) == {("a", 3), ("c", 1), (None, 2)}
    assert len(to_multiset(reopened.versions(LATEST).select("batch"))) <= compact_after


def test_compaction_skips_large_first_batch_and_retains_tombstones(spark, tmp_path):
    store = Store(spark, str(tmp_path), compact_after=2)
    upsert(store, *((str(i), i, False) for i in range(5000)))
    upsert(store, ("1", 1, True))
    upsert(store, ("2", -2, False))
    assert to_multiset(store.versions(LATEST).select("batch")) == {(1,): 5000, (3,): 2}
    assert set(to_tuples(store.read(LATEST).filter("amount < 3"))) == {
        ("0", 0),
        ("2", -2),
    }


def test_uncommitted_batch_is_discarded(spark, tmp_path):
    df = make_dataframe(spark, SCHEMA, [("a", 1)])
    store = Store(spark, str(tmp_path))
    with crash_at_commit(1), store.batch() as batch:
        batch.append(LOG, df)
        batch.notes["done"] = True
    for reader in (store, Store(spark, str(tmp_path))):
        assert (reader.notes, to_tuples(reader.read(LOG))) == ({}, [])
    with store.batch() as batch:
        batch.append(LOG, df)
    assert to_tuples(store.read(LOG)) == [("a", 1)]


def test_first_commit_wins_for_concurrent_batches(spark, tmp_path):
    slow_writer = Store(spark, str(tmp_path))
    fast_writer = Store(spark, str(tmp_path))
    with pytest.raises(Exception, match="already exists"), slow_writer.batch() as batch:
        batch.upsert(LATEST, make_dataframe(spark, SCHEMA, [("a", 2)]))
        upsert(fast_writer, ("a", 1, False))
    assert to_tuples(slow_writer.read(LATEST)) == [("a", 1)]


def test_distribute_routes_rows_to_multiple_tables(spark, tmp_path):
    names_table = Table("names", "name string")
    unused_table = Table("unused", SCHEMA)
    store = Store(spark, str(tmp_path))
    df = make_dataframe(spark, SCHEMA, [("a", 1), ("b", 2), ("c", None)])
    for _ in range(2):
        with store.batch() as batch:
            batch.distribute(
                df,
                {LOG: "amount > 0", names_table: "amount > 1", unused_table: "false"},
            )
    assert to_multiset(store.read(LOG)) == {("a", 1): 2, ("b", 2): 2}
    assert to_multiset(store.read(names_table)) == {("b",): 2}
    assert store.read(unused_table).isEmpty()


def test_stage_reads_only_partitions_with_new_rows(spark, tmp_path, like_a_cluster):
    store = Store(spark, str(tmp_path))
    with store.batch() as batch:
        batch.append(BY_NAME, make_dataframe(spark, SCHEMA, [("a", 1), ("b", 2)]))
    _, existing_df = store.stage(
        BY_NAME, make_dataframe(spark, SCHEMA, [("b", 3), ("c", 4)])
    )
    assert to_tuples(existing_df.select("name", "amount")) == [("b", 2)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(make_dataframe(spark, SCHEMA, [("a", 1)])).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_batch_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    df = make_dataframe(spark, SCHEMA, [("a", 1)])
    session_file = materialize(df).inputFiles()[0]
    with Store(spark, str(tmp_path)).batch():
        batch_file = materialize(df).inputFiles()[0]
    assert [
        Path(urlparse(file).path).exists() for file in (session_file, batch_file)
    ] == [True, False]


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_defaults_to_private_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.shiftpay.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    materialized_df = materialize(make_dataframe(spark, SCHEMA, [("a", 1)]))
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    assert (
        to_tuples(materialized_df) == [("a", 1)]
        and str(checkpoint_dir) in materialized_df.inputFiles()[0]
    )
    assert checkpoint_dir.stat().st_mode & 0o077 == 0
