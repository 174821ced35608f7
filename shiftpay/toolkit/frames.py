"""DataFrame helpers for adding columns, aggregating and joining."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Expression = str | Column


def extend(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns, each given as a SQL expression or a ``Column``."""
    return rows.withColumns({name: _to_column(expr) for name, expr in columns.items()})


def extend_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns through a single-row generator that acts as an optimization barrier.

    With a plain projection, predicate pushdown would evaluate the expressions a second time.
    The generator also starts a new method in the generated code; otherwise the method can
    exceed the JVM's 8,000-byte limit for JIT compilation.
    """
    return rows.selectExpr(
        "*", f"stack(1, {', '.join(columns.values())}) AS ({', '.join(columns)})"
    )


def summarize(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group rows on the ``by`` columns and compute the named aggregates."""
    return rows.groupBy(*by).agg(*to_aliased_columns(**aggregates))


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased with their keyword names."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def observe(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects global aggregates during the next action."""
    observation = Observation()
    return rows.observe(observation, *to_aliased_columns(**aggregates)), observation


def sum_exprs(
    names: Iterable[str], expressions: Iterable[str] | None = None
) -> dict[str, str]:
    """Map each name to a SQL sum of that column, or of the corresponding entry in ``expressions``."""
    names = list(names)
    return {
        name: f"sum({expr})"
        for name, expr in zip(names, expressions or names, strict=True)
    }


def grouping_id(grouping_set: Sequence[str], columns: Sequence[str]) -> int:
    """Return the ``grouping_id()`` value for ``grouping_set``, given all grouping ``columns``."""
    return int("".join("0" if name in grouping_set else "1" for name in columns), 2)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    clauses = [f"{key} <=> {alias}" for key, alias in aliases.items()]
    if condition:
        clauses.append(f"({condition})")
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(clauses)), how
    )
    return joined.drop(*aliases.values())


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0")


def propagate_nulls(
    input_columns: Iterable[str], columns: dict[str, str]
) -> dict[str, str]:
    """Wrap expressions to return null if any input is null, since ``least`` and ``greatest`` skip nulls."""
    any_null = " OR ".join(f"{name} IS NULL" for name in input_columns)
    return {name: f"if({any_null}, null, {sql})" for name, sql in columns.items()}


def _to_column(expr: Expression) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr
