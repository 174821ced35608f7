"""Verify that queries with a reference SQL definition match its schema and rows exactly."""

import duckdb
import pytest

from shiftpay.llm import definitions, queries
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.substring_dedup, definitions.SUBSTRING_DEDUP_SQL),
    ],
    ids=["near_duplicates", "substring_dedup"],
)
def test_query_matches_sql_definition(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
