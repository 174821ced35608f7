"""Working time, rest period and staffing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.analytics import working_time
from shiftpay.sources.tables import load_shifts


def rolling_week_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 28-day working time per person, to detect multi-day overwork."""
    return working_time.compute_rolling_hours(load_shifts(spark, data_dir))


def work_periods_and_rests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous work periods with their overlapping time and preceding rest."""
    return working_time.compute_work_periods(load_shifts(spark, data_dir))


def work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive working days with their overtime and pay."""
    return working_time.work_streaks(load_shifts(spark, data_dir))


def peak_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent shifts and the unstaffed time per site and date."""
    return working_time.peak_staffing(load_shifts(spark, data_dir))
