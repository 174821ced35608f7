"""Forecast each site's daily workload."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shiftpay.operators.bands import shift_quarters
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.scratch import materialize

# Exponential decay factors, applied once per week of age.
_LEVEL_DECAY = 0.75
_SEASONAL_DECAY = 0.95


def daily_workload(shifts: DataFrame) -> DataFrame:
    """Sum the quarter-hours worked as ``actual_q`` for each non-null site and date with a shift."""
    site_shifts_df = shift_quarters(shifts.filter("site_id IS NOT NULL"))
    return summarize(site_shifts_df, ["site_id", "work_date"], actual_q="sum(shift_q)")


def forecast(workload: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Predict ``forecast_q`` per site for ``days`` days from ``start_date``, using only earlier data.

    The forecast is a weekly level times the weekday's share, both exponentially smoothed. The level
    tracks recent weeks, while the shares change slowly and use more history. Days without work
    count as zero from the site's first week onwards.
    """
    start_expr = f"DATE '{start_date}'"
    history_df = extend(
        workload.filter(f"work_date < {start_expr}"),
        age=f"(datediff({start_expr}, work_date) - 1) div 7",
    )
    total_weight = f"(1 - pow({_LEVEL_DECAY}D, max(age) + 1)) / (1 - {_LEVEL_DECAY}D)"
    weekday_sums = (
        f"sum(if(weekday(work_date) = {day}, actual_q * pow({_SEASONAL_DECAY}D, age), 0))"
        for day in range(7)
    )
    site_stats_df = summarize(
        history_df,
        ["site_id"],
        level=f"sum(actual_q * pow({_LEVEL_DECAY}D, age)) / ({total_weight})",
        pattern=f"array({', '.join(weekday_sums)})",
        pattern_total=f"sum(actual_q * pow({_SEASONAL_DECAY}D, age))",
    )
    horizon_df = extend(site_stats_df, ahead=f"explode(sequence(0, {days - 1}))")
    weekday_share = (
        "coalesce(try_divide(pattern[weekday(work_date)], pattern_total), 0)"
    )
    return extend(horizon_df, work_date=f"date_add({start_expr}, ahead)").selectExpr(
        "site_id", "work_date", f"level * {weekday_share} AS forecast_q"
    )


def backtest(shifts: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Return the forecast from ``start_date`` joined with the actual workload."""
    workload_df = materialize(daily_workload(shifts))
    joined_df = forecast(workload_df, start_date, days).join(
        workload_df, ["site_id", "work_date"], "left"
    )
    return joined_df.selectExpr(
        "site_id", "work_date", "coalesce(actual_q, 0) AS actual_q", "forecast_q"
    )
