"""Split a timesheet into accepted shifts and quarantined rows."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from shiftpay.operators.shifts import read_shifts, get_invalid_rows
from shiftpay.toolkit.scratch import save

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The stored tables of accepted and quarantined rows."""

    accepted: DataFrame
    quarantine: DataFrame


def validate_timesheet(timesheet: DataFrame, path: str) -> ValidationResult:
    """Write ``accepted`` and ``quarantine`` under a new path, and reconcile row counts with the input.

    Accepted rows are typed shifts. Quarantined rows are kept as received, with their rejection reason.
    """
    shifts = read_shifts(timesheet).drop(
        "shift_date", "start_time", "end_time", "start_us", "end_us"
    )
    result = ValidationResult(
        save(shifts, f"{path}/accepted"),
        save(get_invalid_rows(timesheet), f"{path}/quarantine"),
    )
    accepted_count, rejected_count, input_count = (
        df.count() for df in (*result, timesheet)
    )
    if accepted_count + rejected_count != input_count:
        raise RuntimeError(
            f"{accepted_count} accepted and {rejected_count} rejected rows are not {input_count}"
        )
    log.info(
        "accepted %d rows and quarantined %d in %s",
        accepted_count,
        rejected_count,
        path,
    )
    return result
