"""Ingest delivered files into a typed shift table. A redelivered file supersedes the earlier version."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftpay.operators.shifts import readable, with_timestamps
from shiftpay.sources.store import Batch, Store, Table
from shiftpay.sources.tables import PERSON_SCHEMA
from shiftpay.sources.timesheet_csv import (
    IS_REJECTED,
    IS_USABLE,
    validate_lines,
    split_file_lines,
)
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.scratch import materialize, materialize_with
from shiftpay.toolkit.skew import lookup_join

_FILE_SCHEMA = "file_id bigint, file_name string"

LOADED_FILES = Table(
    "loaded", f"{_FILE_SCHEMA}, received_at timestamp_ntz, missing_columns string"
)
SHIFTS = Table(
    "shifts",
    f"""{_FILE_SCHEMA}, site_id bigint, {PERSON_SCHEMA}, work_date date, start_ts timestamp_ntz,
    end_ts timestamp_ntz""",
)
QUARANTINE = Table(
    "quarantine",
    f"{_FILE_SCHEMA}, line_number bigint, reason string, missing_columns string, line string",
)


class ShiftDelta(NamedTuple):
    """Shifts added by a load, and shifts from the deliveries it superseded."""

    added: DataFrame
    removed: DataFrame


class DeliveryStore:
    """Stores the shifts from the *current* delivery of each file name.

    The current delivery is the usable file with the latest ``received_at``, with ties broken by the
    highest ``file_id``. The result is therefore independent of load order and batching.
    """

    def __init__(self, store: Store) -> None:
        self._store = store

    def load(self, files: DataFrame) -> None:
        """Load new files and delete the shifts they supersede."""
        with self._store.batch() as batch:
            superseded = self.load_in(batch, files).removed
            batch.delete(SHIFTS, superseded.select("file_id").distinct())

    def load_in(self, batch: Batch, files: DataFrame) -> ShiftDelta:
        """Append shifts from new current deliveries. The caller handles the superseded shifts."""
        loaded = self._store.read(LOADED_FILES)
        new_files = files.join(loaded.select("file_id"), "file_id", "anti")
        lines = materialize(validate_lines(split_file_lines(new_files)))
        incoming = batch.distribute(
            lines, {LOADED_FILES: "is_header", QUARANTINE: IS_REJECTED}
        )[LOADED_FILES]
        changes, old_id_range = materialize_with(
            _find_delivery_changes(loaded, incoming),
            first="min(old_id)",
            last="max(old_id)",
        )
        new_shifts = _filter_by_file_ids(
            with_timestamps(readable(lines)), changes.select("new_id")
        )
        # The range filter skips unaffected stored rows using Parquet statistics.
        in_range = col("file_id").between(old_id_range["first"], old_id_range["last"])
        return ShiftDelta(
            added=batch.append(SHIFTS, new_shifts),
            removed=_filter_by_file_ids(
                self._store.read(SHIFTS).filter(in_range), changes.select("old_id")
            ),
        )

    def shifts(self) -> DataFrame:
        """Return the shift table. After ``load``, it holds only valid lines from current deliveries."""
        return self._store.read(SHIFTS)

    def quarantine(self) -> DataFrame:
        """Return the invalid lines and unusable files from all deliveries."""
        return self._store.read(QUARANTINE)


def _filter_by_file_ids(shifts: DataFrame, file_ids: DataFrame) -> DataFrame:
    return lookup_join(shifts, file_ids.toDF("file_id").dropna(), ["file_id"], "semi")


def _find_delivery_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``old_id`` and ``new_id`` for each file name whose current delivery changes."""
    all_files = extend(existing, is_new="false").unionByName(
        extend(incoming, is_new="true")
    )
    latest_ids = summarize(
        all_files.filter(IS_USABLE),
        ["file_name"],
        old_id=_latest("NOT is_new"),
        new_id=_latest("true"),
    )
    return latest_ids.filter("NOT old_id <=> new_id")


def _latest(condition: str) -> str:
    return f"max_by(file_id, struct(received_at, file_id)) FILTER (WHERE {condition})"
