"""Validate planned shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.clock import DAY
from shiftpay.operators.shifts import clean_person, from_timestamps, readable
from shiftpay.toolkit.frames import extend

_REASON = f"""CASE
    WHEN person_id IS NULL THEN 'vacant'
    WHEN start_ts IS NULL OR end_ts IS NULL THEN 'missing_time'
    WHEN end_ts <= start_ts THEN 'not_after_start'
    WHEN end_us - start_us > {DAY}L THEN 'over_24_hours'
END"""


def validate_plans(plans: DataFrame) -> DataFrame:
    """Convert every roster row to a shift and set ``reason`` on the invalid ones."""
    return extend(from_timestamps(clean_person(plans)), reason=_REASON)


def valid_plans(plans: DataFrame, *columns: str) -> DataFrame:
    """Select ``plan_id`` and ``columns`` from plans with a person ID and a duration up to 24 hours.

    Rows with the same ``plan_id`` are assumed to be identical and are deduplicated.
    """
    return readable(validate_plans(plans)).select("plan_id", *columns).distinct()


def invalid_plans(plans: DataFrame) -> DataFrame:
    """Return the distinct invalid plans, each with its ``reason``."""
    invalid = validate_plans(plans).filter("reason IS NOT NULL")
    return invalid.select(*plans.columns, "reason").distinct()
