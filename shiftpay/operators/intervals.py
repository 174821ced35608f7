"""Operations on spans: half-open time intervals ``[start_us, end_us)``.

These use sweep-line algorithms over sorted endpoints instead of pairwise comparisons, so the cost
stays close to linear regardless of how many spans overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from shiftpay.functions.clock import DAY, MINUTE, ceil_to, floor_to, slots
from shiftpay.toolkit.frames import extend, summarize, sum_exprs
from shiftpay.toolkit.skew import HotKeys, repartition_by_input_size

_WEEK = 7 * DAY

# Each endpoint's contribution to the running counts for its day.
_EVENT_COUNTS = {
    "opened": "int(step = 1)",
    "closed": "int(step = -1)",
    "begun": "int(at_us = start_us)",
}


def split_into_slots(spans: DataFrame, slot_size_us: int) -> DataFrame:
    """Return one row per span and time slot (such as an hour or a day) that it overlaps.

    ``slot_us`` is the slot's start; the span's segment within it runs from ``from_us`` to ``to_us``.
    """
    return extend(
        extend(
            spans, slot_us=f"explode({slots('start_us', 'end_us - 1', slot_size_us)})"
        ),
        from_us="greatest(start_us, slot_us)",
        to_us=f"least(end_us, slot_us + {slot_size_us}L)",
    )


def explode_endpoints(segments: DataFrame) -> DataFrame:
    """Explode each ``split_into_slots`` row into start (``step`` 1) and end (``step`` -1) events at ``at_us``."""
    return extend(
        extend(segments, step="explode(array(1, -1))"),
        at_us="if(step = 1, from_us, to_us)",
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Merge overlapping or adjacent spans per key, summing the additive ``aggregates``.

    Spans that share their first whole minute are merged before the shuffle. This limits the window
    input to about one row per key and calendar minute, however skewed the key is.
    """
    bound_exprs = {"start_us": "min(start_us)", "end_us": "max(end_us)"}
    bucketed_df = extend(spans, _anchor=f"least({ceil_to('start_us', MINUTE)}, end_us)")
    merged_df = repartition_by_input_size(
        summarize(bucketed_df, [*keys, "_anchor"], **bound_exprs, **aggregates), keys
    )
    window = Window.partitionBy(*keys).orderBy("start_us", "_anchor")
    prev_max_end = F.max("end_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.expr("count_if(start_us > _reach)")
    numbered_df = extend(
        extend(merged_df, _reach=prev_max_end),
        _period=gap_count.over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return summarize(
        numbered_df, [*keys, "_period"], **bound_exprs, **sum_exprs(aggregates)
    ).drop("_period")


def with_covered_time(
    spans: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``covered_us``, each span's total overlap with the periods that share its key.

    Spans must last at most 24 hours and periods must be disjoint, as returned by ``merge_spans``.
    Each span joins to one row listing the periods in its start week and the day after that week.
    """
    weeks_expr = slots(f"start_us - {DAY}L", "end_us - 1", _WEEK)
    weekly_periods_df = summarize(
        extend(periods, _week=f"explode({weeks_expr})"),
        [*keys, "_week"],
        _periods="collect_list(struct(start_us AS low, end_us AS high))",
    )
    keyed_df = extend(spans, _week=floor_to("start_us", _WEEK))
    # Force a sort-merge join: the arrays grow faster than their size estimate, so broadcasting is unsafe.
    joined_df = HotKeys.find(keyed_df, [*keys, "_week"]).join(
        keyed_df, weekly_periods_df.hint("merge"), "left"
    )
    overlap_expr = (
        "greatest(least(end_us, period.high) - greatest(start_us, period.low), 0)"
    )
    covered_expr = f"aggregate(_periods, 0L, (total, period) -> total + {overlap_expr})"
    return extend(joined_df, covered_us=f"coalesce({covered_expr}, 0)").drop(
        "_week", "_periods"
    )


def find_overlaps(spans: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return spans that overlap within a key, with the overlap count (``others``) and duration (``shared_us``).

    Running counts per key and calendar day are evaluated at both endpoints of each span. Spans on
    skewed days are salted, and the day's per-timestamp counts are replicated to every salt.
    """
    span_cols = [id_col, "start_us", "end_us"]
    segments_df = split_into_slots(spans.select(*keys, *span_cols), DAY)
    hot_keys = HotKeys.find(segments_df, [*keys, "slot_us"])
    count_exprs = {
        name: f"if({hot_keys.test}, 0, {expr})" for name, expr in _EVENT_COUNTS.items()
    }
    events_df = extend(
        explode_endpoints(
            _drop_isolated_spans(hot_keys.scatter(segments_df), hot_keys)
        ),
        **count_exprs,
    )
    if hot_keys:
        agg_exprs = sum_exprs(_EVENT_COUNTS, _EVENT_COUNTS.values())
        counts_df = summarize(
            explode_endpoints(segments_df.filter(hot_keys.test)),
            [*hot_keys.keys, "at_us", "step"],
            **agg_exprs,
        )
        events_df = events_df.unionByName(
            hot_keys.replicate(counts_df), allowMissingColumns=True
        )

    # Overlap count = spans opened before this one ends, minus those closed by its start, minus itself.
    # After midnight, count only spans that begin on the new day to avoid double counting.
    overlap_count = "if(start_us >= slot_us, if(step = 1, -closed - 1, opened), if(step = 1, 0, begun))"
    daily_df = summarize(
        _sweep(events_df, hot_keys.salted_keys).filter("start_us IS NOT NULL"),
        [*hot_keys.salted_keys, *span_cols],
        others=f"sum({overlap_count})",
        shared_us="sum(-step * shared_us)",
    )
    return summarize(
        daily_df.filter("shared_us > 0"),
        [*keys, *span_cols],
        **sum_exprs(["others", "shared_us"]),
    )


def _drop_isolated_spans(segments: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Drop non-overlapping spans, usually the majority, before the sweep. Hot-key rows are always kept."""
    window = Window.partitionBy(*hot_keys.salted_keys).orderBy("from_us")
    neighbours_df = extend(
        segments,
        _reach=F.max("to_us").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        _next=lead("from_us").over(window),
    )
    return neighbours_df.filter(f"{hot_keys.test} OR _reach > from_us OR _next < to_us")


def _sweep(events: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Compute running event counts and ``shared_us``, the cumulative time with at least two spans open."""
    window = Window.partitionBy(*partition_keys).orderBy("at_us", "step")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    counts_df = extend(
        events,
        _lasts=lead("at_us").over(window) - col("at_us"),
        **{name: F.sum(name).over(running_window) for name in _EVENT_COUNTS},
    )
    overlap_duration = F.expr("sum(if(opened - closed > 1, _lasts, 0))")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return extend(
        counts_df, shared_us=coalesce(overlap_duration.over(preceding_window), lit(0))
    )
