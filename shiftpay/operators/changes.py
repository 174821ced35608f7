"""Resolve the latest corrections and review verdicts for submitted timesheet entries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.fields import HEADINGS
from shiftpay.toolkit.frames import summarize

ENTRY_COLUMNS = (*HEADINGS, "site_id")
IS_KNOWN_KIND = "coalesce(change_kind IN ('upsert', 'delete'), false)"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each entry's latest upsert or delete, ordered by ``changed_at`` and then ``change_id``.

    Arrival order is ignored, so duplicate and out-of-order deliveries give the same result.
    """
    change_struct = (
        f"struct(changed_at, change_id, change_kind, {', '.join(ENTRY_COLUMNS)})"
    )
    latest_df = summarize(
        changes.filter(IS_KNOWN_KIND), ["entry_id"], change=f"max({change_struct})"
    )
    return latest_df.select("entry_id", "change.*")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each entry's latest non-null ``rejected`` value, ordered by ``reviewed_at`` and then ``review_id``."""
    latest_expr = "max_by(rejected, struct(reviewed_at, review_id))"
    return summarize(
        reviews.filter("rejected IS NOT NULL"), ["entry_id"], rejected=latest_expr
    )
