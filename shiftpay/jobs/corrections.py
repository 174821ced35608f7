"""Merge corrections into a stored copy of the timesheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftpay.operators.changes import ENTRY_COLUMNS, IS_KNOWN_KIND, get_latest_changes
from shiftpay.sources.store import Batch, Store, Table
from shiftpay.sources.tables import SCHEMAS, TEXT_SCHEMA
from shiftpay.toolkit.frames import extend
from shiftpay.toolkit.scratch import materialize_with

_ENTRY_SCHEMA = f"{TEXT_SCHEMA}, site_id bigint"

# Deleted entries remain as tombstones so that an older, late-arriving upsert cannot restore them.
# ``replaced`` holds the entry's values before its latest change, if it existed.
ENTRIES = Table(
    "entries",
    f"""entry_id bigint, {_ENTRY_SCHEMA}, change_id bigint, change_kind string,
    changed_at timestamp_ntz, replaced struct<{_ENTRY_SCHEMA}>""",
    key=("entry_id",),
)
UNKNOWN_CHANGES = Table("unknown_changes", SCHEMAS["timesheet_changes"])


class StoredTimesheet:
    """Timesheet entries with corrections applied. Merges are idempotent and independent of order and batching."""

    def __init__(self, store: Store) -> None:
        self._store = store

    @property
    def is_loaded(self) -> bool:
        return self._store.has(ENTRIES)

    def load(self, timesheet: DataFrame) -> None:
        """Store the original entries, unless they are already loaded."""
        if not self.is_loaded:
            with self._store.batch() as batch:
                self.load_in(batch, timesheet)

    def load_in(self, batch: Batch, timesheet: DataFrame) -> None:
        """Store the original entries within an existing batch."""
        initial_entries = extend(
            timesheet,
            change_id="bigint(null)",
            change_kind="'upsert'",
            changed_at="cast(null AS timestamp_ntz)",
            replaced=f"cast(null AS struct<{_ENTRY_SCHEMA}>)",
        )
        batch.replace(ENTRIES, initial_entries)

    def merge(self, changes: DataFrame) -> None:
        """Apply changes newer than the stored version, and quarantine those of unknown kind."""
        with self._store.batch() as batch:
            self.merge_in(batch, changes)

    def merge_in(self, batch: Batch, changes: DataFrame) -> DataFrame:
        """Run ``merge`` within an existing batch.

        Returns upserted entries with ``sign`` 1, and replaced or deleted entries with ``sign`` -1.
        """
        if not self.is_loaded:
            raise RuntimeError("load the timesheet before merging corrections into it")
        batch.append(UNKNOWN_CHANGES, changes.filter(f"NOT {IS_KNOWN_KIND}"))
        latest, id_range = materialize_with(
            get_latest_changes(changes), first="min(entry_id)", last="max(entry_id)"
        )
        matched = self._store.read(ENTRIES, matching=latest.select("entry_id"))
        # Corrections mostly affect recent entries; the range filter skips the rest using Parquet statistics.
        stored = matched.filter(
            col("entry_id").between(id_range["first"], id_range["last"])
        ).selectExpr(
            "entry_id",
            "struct(changed_at, change_id) AS version",
            f"if(change_kind = 'upsert', struct({', '.join(ENTRY_COLUMNS)}), null) AS replaced",
        )
        is_newer = (
            "version.change_id IS NULL OR struct(changed_at, change_id) > version"
        )
        applied = batch.upsert(
            ENTRIES, latest.join(stored, "entry_id", "left").filter(is_newer)
        )
        added = applied.filter("change_kind = 'upsert'").selectExpr(
            *ENTRY_COLUMNS, "1 AS sign"
        )
        return added.union(
            applied.filter("replaced IS NOT NULL").selectExpr("replaced.*", "-1")
        )

    def entries(self) -> DataFrame:
        """Return the non-deleted entries, unparsed, each with its latest ``change_id``, if any."""
        active_entries = self._store.read(ENTRIES).filter("change_kind = 'upsert'")
        return active_entries.select("entry_id", *ENTRY_COLUMNS, "change_id")

    def unknown_changes(self) -> DataFrame:
        """Return the quarantined changes, deduplicated."""
        return self._store.read(UNKNOWN_CHANGES).distinct()
