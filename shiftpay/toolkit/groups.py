"""Skew-tolerant window functions.

``apply_per_group`` uses standard windows for non-skewed groups. Groups with hot keys are
range-partitioned into slices, and the results within each slice are combined with aggregates
from the other slices, so no single task has to process an entire skewed group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lag, lead, spark_partition_id, struct

from shiftpay.toolkit.frames import extend, null_safe_join, summarize
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import (
    HotKeys,
    lookup_join,
    shuffle_partitions,
    repartition_by_input_size,
)

_SLICE = "_slice"
_CARRY_OVER = {"sum": "{} + coalesce({}, 0)", "min": "least({}, {})"}

Order = Sequence[str | Column]


class Groups:
    """Window functions for groups that each fit in a single task."""

    def __init__(self, keys: Sequence[str]) -> None:
        self.keys = tuple(keys)

    def totals(
        self, rows: DataFrame, extra_keys: Sequence[str] = (), **aggregates: str
    ) -> DataFrame:
        """Add aggregates over each row's group, optionally partitioned further by ``extra_keys``."""
        window = Window.partitionBy(*self.keys, *extra_keys)
        return extend(
            rows, **{name: expr(sql).over(window) for name, sql in aggregates.items()}
        )

    def running(self, rows: DataFrame, order_by: Order, **exprs: str) -> DataFrame:
        """Add running sums that include the current row. ``order_by`` must be unique within a group."""
        return self._running(rows, order_by, "sum", exprs)

    def running_least(
        self, rows: DataFrame, order_by: Order, **exprs: str
    ) -> DataFrame:
        """Add running minimums over the preceding rows. The first row of each group gets null."""
        return self._running(rows, order_by, "min", exprs, last=-1)

    def _running(
        self,
        rows: DataFrame,
        order_by: Order,
        agg_func: str,
        exprs: dict[str, str],
        last: int = 0,
    ) -> DataFrame:
        window = self._window(order_by).rowsBetween(Window.unboundedPreceding, last)
        aggregates = {
            name: expr(f"{agg_func}({sql})").over(window) for name, sql in exprs.items()
        }
        return extend(rows, **aggregates)

    def neighbours(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add ``previous`` and ``following`` structs with the lag and lead of the ``order_by`` columns."""
        window = self._window(order_by)
        sort_key = struct(*order_by)
        return extend(
            rows,
            previous=lag(sort_key).over(window),
            following=lead(sort_key).over(window),
        )

    def _window(self, order_by: Order) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order_by)


class SlicedGroups(Groups):
    """Equivalent window functions for skewed groups that span multiple tasks."""

    def totals(
        self, rows: DataFrame, extra_keys: Sequence[str] = (), **aggregates: str
    ) -> DataFrame:
        keys = [*self.keys, *extra_keys]
        return lookup_join(rows, materialize(summarize(rows, keys, **aggregates)), keys)

    def _running(
        self,
        rows: DataFrame,
        order_by: Order,
        agg_func: str,
        exprs: dict[str, str],
        last: int = 0,
    ) -> DataFrame:
        sliced, slice_groups = self._slice(rows, order_by)
        offset_columns = {name: f"_before_{name}" for name in exprs}
        preceding_window = self._window([_SLICE]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_aggregates = {
            offset_columns[name]: f"{agg_func}({sql})" for name, sql in exprs.items()
        }
        offsets = extend(
            summarize(sliced, slice_groups.keys, **slice_aggregates),
            **{
                name: expr(f"{agg_func}({name})").over(preceding_window)
                for name in slice_aggregates
            },
        )
        partial_results = slice_groups._running(
            _repartition_by_slice(sliced), order_by, agg_func, exprs, last
        )
        merge_exprs = {
            name: _CARRY_OVER[agg_func].format(name, offset)
            for name, offset in offset_columns.items()
        }
        joined = null_safe_join(
            partial_results, materialize(offsets), slice_groups.keys
        )
        return extend(joined, **merge_exprs).drop(_SLICE, *offset_columns.values())

    def neighbours(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        sliced, slice_groups = self._slice(rows, order_by)
        sort_key = f"struct({', '.join(order_by)})"
        window = self._window([_SLICE])
        bounds = summarize(
            sliced,
            slice_groups.keys,
            _last=f"max({sort_key})",
            _first=f"min({sort_key})",
        )
        adjacent_bounds = extend(
            bounds, _last=lag("_last").over(window), _first=lead("_first").over(window)
        )
        partial_results = slice_groups.neighbours(
            _repartition_by_slice(sliced), order_by
        )
        return extend(
            null_safe_join(
                partial_results, materialize(adjacent_bounds), slice_groups.keys
            ),
            previous="coalesce(previous, _last)",
            following="coalesce(following, _first)",
        ).drop(_SLICE, "_last", "_first")

    def _slice(self, rows: DataFrame, order_by: Order) -> tuple[DataFrame, Groups]:
        # Range boundaries are sampled, so materialize to give both consumers the same slices.
        partitioned = rows.repartitionByRange(
            shuffle_partitions(rows), *self.keys, *order_by
        )
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        return sliced, Groups([*self.keys, _SLICE])


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID. Hot-key rows compress so well that AQE would otherwise coalesce the slices."""
    return sliced.repartitionById(shuffle_partitions(sliced), _SLICE)


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, groups)`` to rows grouped by ``keys``, handling hot keys separately."""
    hot_keys = HotKeys.find(rows, keys)
    non_skewed_result = transform(
        repartition_by_input_size(rows.filter(f"NOT {hot_keys.test}"), keys),
        Groups(keys),
    )
    if not hot_keys:
        return non_skewed_result
    skewed_rows = materialize(rows.filter(hot_keys.test))
    return non_skewed_result.unionByName(transform(skewed_rows, SlicedGroups(keys)))


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, as a skew-tolerant alternative to ``row_number``."""
    return apply_per_group(
        rows, keys, lambda df, groups: groups.running(df, order_by, **{name: "1"})
    )
