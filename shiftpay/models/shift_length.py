"""Predict the length of a shift when only its start is known.

The median minimises the absolute error, so the model is a lookup table of medians. Each prediction
uses the most specific grouping level with enough historical shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.clock import MINUTE, minute_of_day, whole
from shiftpay.toolkit.frames import extend, grouping_id, to_aliased_columns, summarize
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import lookup_join

_FEATURES = ("person_id", "site_id", "time_of_day")

# Grouping columns and minimum shift count for each level, most specific first.
_LEVELS = (
    (("person_id", "time_of_day"), 3),
    (("person_id",), 1),
    (("site_id", "time_of_day"), 10),
)
_DEFAULT_MINUTES = 480.0


def train(shifts: DataFrame) -> DataFrame:
    """Build the lookup table of exact medians, using only a frequency count per shift length."""
    lengths_df = extend(
        _with_features(shifts), minutes=whole("end_us - start_us", MINUTE)
    )
    counts_df = summarize(lengths_df, [*_FEATURES, "minutes"], shifts="count(*)")
    grouping_sets = [features for features, _ in _LEVELS] + [()]
    medians_df = counts_df.groupingSets(grouping_sets, *_FEATURES).agg(
        *to_aliased_columns(
            level="grouping_id()",
            median="percentile(minutes, 0.5, shifts)",
            shifts="sum(shifts)",
        )
    )
    return materialize(medians_df)


def predict(medians: DataFrame, shift_starts: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to rows with ``person_id``, ``site_id`` and ``start_us`` columns."""
    df, median_cols = _with_features(shift_starts), []
    for features, min_shifts in _LEVELS:
        median_cols.append(f"_median_{len(median_cols)}")
        level_df = medians.filter(
            f"level = {_level_grouping_id(features)} AND shifts >= {min_shifts}"
        )
        lookup_df = level_df.dropna(subset=features).selectExpr(
            *features, f"median AS {median_cols[-1]}"
        )
        df = lookup_join(
            df, lookup_df, features, sample_from=_with_features(shift_starts)
        )
    overall_row = medians.filter(f"level = {_level_grouping_id(())}").first()
    fallback = overall_row["median"] if overall_row else _DEFAULT_MINUTES
    predictions_df = extend(
        df, predicted_minutes=f"coalesce({', '.join(median_cols)}, {fallback}D)"
    )
    return predictions_df.drop("time_of_day", *median_cols)


def _with_features(df: DataFrame) -> DataFrame:
    return extend(df, time_of_day=f"{minute_of_day('start_us')} div 180")


def _level_grouping_id(features: tuple[str, ...]) -> int:
    return grouping_id(features, _FEATURES)
