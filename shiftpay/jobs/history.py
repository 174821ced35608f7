"""Timesheet audit trail for reconstructing the input of any past pay run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shiftpay.operators.changes import ENTRY_COLUMNS, IS_KNOWN_KIND
from shiftpay.sources.store import Store, Table
from shiftpay.sources.tables import TEXT_SCHEMA
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.groups import apply_per_group

VERSIONS = Table(
    "versions",
    f"""entry_id bigint, change_id bigint, {TEXT_SCHEMA}, site_id bigint, known_from timestamp_ntz,
    known_until timestamp_ntz""",
)


class TimesheetHistory:
    """SCD Type 2 history of each original row and upsert that was ever current, with its validity interval."""

    def __init__(self, store: Store) -> None:
        self._store = store

    def record(self, timesheet: DataFrame, changes: DataFrame) -> None:
        """Build the history from the timesheet and its changes, overwriting any stored history."""
        with self._store.batch() as batch:
            batch.replace(VERSIONS, build_entry_versions(timesheet, changes))

    def versions(self) -> DataFrame:
        """Return the stored history. ``change_id`` is null for original rows."""
        return self._store.read(VERSIONS)

    def as_known_at(self, as_of: datetime) -> DataFrame:
        """Return a point-in-time snapshot reflecting everything received at or before ``as_of``."""
        ts = f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
        snapshot = self.versions().filter(
            f"known_from <= {ts} AND (known_until IS NULL OR {ts} < known_until)"
        )
        return snapshot.select("entry_id", *ENTRY_COLUMNS, "change_id")


def build_entry_versions(timesheet: DataFrame, changes: DataFrame) -> DataFrame:
    """Build all entry versions, each valid from its receipt until a superseding change is first received.

    Changes are ordered by ``changed_at``, then ``change_id``, and always supersede the original row.
    Deletes and rows already superseded on arrival do not produce a version.
    """
    valid_changes = changes.filter(IS_KNOWN_KIND)
    first_changes = summarize(
        valid_changes, ["entry_id"], known_until="min(received_at)"
    )
    originals = timesheet.join(first_changes, "entry_id", "left")
    latest_first = [desc("changed_at"), desc("change_id")]
    ranked = apply_per_group(
        valid_changes.distinct(),
        ["entry_id"],
        lambda df, groups: groups.running_least(
            df, latest_first, known_until="received_at"
        ),
    )
    candidates = originals.unionByName(
        ranked.filter("change_kind = 'upsert'"), allowMissingColumns=True
    )
    versions = candidates.filter("known_until IS NULL OR received_at < known_until")
    return extend(versions, known_from="received_at").select(*VERSIONS.columns)
