"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftpay.plans import definitions
from shiftpay.sources.tables import SCHEMAS
from shiftpay.toolkit.filesystem import FileSystem

RECEIVED = datetime(2024, 1, 6, 12)

# Disable automatic broadcast joins and lower the hot-key threshold so that tiny inputs
# exercise the query plans intended for large or skewed data.
CLUSTER_LIKE_SETTINGS = {
    "spark.shiftpay.minHotKeyRows": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.ansi.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame, where `schema` is a DDL string or a table name in SCHEMAS."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def timesheet(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a timesheet from (name, ID, date, start, end) tuples, with entry IDs starting at 0."""
    return make_dataframe(
        spark, "timesheet", [(n, *row, 1, None, RECEIVED) for n, row in enumerate(rows)]
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every source table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = _to_arrow_table(schema, tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=100)
    return str(data_dir)


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(definitions.sql(name)).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in to_records(result)]


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as an unordered multiset, with doubles rounded to nine decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in to_tuples(result)
    )


@contextmanager
def crash_at_commit(number: int, committed: bool = False) -> Iterator[None]:
    """Simulate a crash just before a store commits batch `number`, or just after if `committed`."""
    original_rename = FileSystem.rename

    def rename_with_crash(
        fs: FileSystem, source: str, target: str, replace: bool = False
    ) -> None:
        should_crash = target.endswith(f"{number:012d}.json")
        if committed or not should_crash:
            original_rename(fs, source, target, replace)
        if should_crash:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(FileSystem, "rename", rename_with_crash)
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
