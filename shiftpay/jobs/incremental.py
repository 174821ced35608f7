"""Incrementally update the daily pay ledger from monthly loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftpay.functions.clock import to_micros, month_of
from shiftpay.jobs import ledger
from shiftpay.operators.shifts import read_shifts
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.sources.store import Store
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.scratch import materialize_with

LEDGER = replace(
    ledger.LEDGER,
    schema=f"{ledger.LEDGER.schema}, first_load date, last_load date, loads bigint",
)

_LOADS_KEY = "loads"
_RECEIVED_MICROS = to_micros("received_at")


class LoadConflictError(ValueError):
    """A resubmitted load has changed, and its new rows cannot be distinguished from those already applied."""


class _LoadPart(NamedTuple):
    """Checkpoint for rows of a load applied together: latest receipt time, row count and checksum."""

    last_us: int
    rows: int
    checksum: int


class IncrementalLedger:
    """Daily pay across all applied loads.

    A *load* is all rows received in one calendar month, identified by the first day of that month.
    It may arrive in several parts, each received after the previous one.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: PayPolicy = STANDARD_POLICY
    ) -> None:
        self._store = Store(spark, path)
        self._policy = policy

    def apply_loads(self, timesheet: DataFrame) -> None:
        """Apply the unprocessed rows of ``timesheet`` one load at a time, oldest first.

        An applied part must be resubmitted in full or omitted, and only the latest load may gain rows.
        Otherwise ``LoadConflictError`` is raised before any row is applied. Each part is committed
        atomically with its checkpoint, so an interrupted run cannot double-count a shift.
        """
        with_load = extend(timesheet, load=month_of("date(received_at)"))
        with_part = extend(with_load, part=self._part_number())
        new_parts = self._new_parts(with_part)
        postings, metrics = materialize_with(
            ledger.build_postings(
                read_shifts(with_part.filter("part IS NULL")),
                self._policy,
                keep=["load"],
            ),
            partition_by="load",
            touched="collect_set(struct(load, work_date))",
        )
        for load, part in sorted(new_parts.items()):
            dates = [
                work_date
                for posting_load, work_date in metrics["touched"]
                if posting_load == load
            ]
            self._apply(postings.filter(col("load") == load), load, part, dates)

    def finished_loads(self) -> list[date]:
        """Return the applied loads, oldest first."""
        return sorted(self._parts())

    def read(self) -> DataFrame:
        """Return one row per person-day, with metadata on the loads that contributed shifts."""
        return self._store.read(LEDGER)

    def _parts(self) -> dict[date, list[_LoadPart]]:
        recorded = self._store.notes.get(_LOADS_KEY, {})
        return {
            date.fromisoformat(load): list(map(_LoadPart._make, parts))
            for load, parts in recorded.items()
        }

    def _part_number(self) -> str:
        """Build an expression for a row's part index in its load, or null if it is newer than all applied parts."""
        cases = [
            f"WHEN load = DATE '{load}' AND {_RECEIVED_MICROS} <= {part.last_us}L THEN {part_index}"
            for load, parts in self._parts().items()
            for part_index, part in enumerate(parts)
        ]
        return f"CASE {' '.join(cases)} END" if cases else "int(null)"

    def _new_parts(self, df: DataFrame) -> dict[date, _LoadPart]:
        """Reconcile all rows, valid or not, against the checkpoints and return the new parts by load."""
        recorded, new_parts = self._parts(), {}
        checksum = f"bit_xor(xxhash64(entry_id, {_RECEIVED_MICROS}))"
        part_stats = summarize(
            df,
            ["load", "part"],
            last=f"max({_RECEIVED_MICROS})",
            rows="count(*)",
            sum=checksum,
        )
        for load, part_index, *stats in part_stats.collect():
            if part_index is None:
                new_parts[load] = _LoadPart(*stats)
            elif _LoadPart(*stats) != recorded[load][part_index]:
                raise LoadConflictError(
                    f"the load of {load:%Y-%m} differs from the one that was applied"
                )
        for load in new_parts.keys() & recorded.keys():
            if load < max(recorded):
                raise LoadConflictError(
                    f"the load of {load:%Y-%m} has grown since a later one was applied"
                )
        return new_parts

    def _apply(
        self, postings: DataFrame, load: date, part: _LoadPart, dates: list[date]
    ) -> None:
        updated_days = ledger.reprice(
            self._store.versions(LEDGER, dates),
            postings,
            self._policy,
            first_load=f"least(min(first_load), DATE '{load}')",
            last_load=f"greatest(max(last_load), DATE '{load}')",
            loads=f"coalesce(max(loads), 0) + if(max(last_load) = DATE '{load}', 0, 1)",
        )
        with self._store.batch() as batch:
            ledger.pin_policy(batch, self._policy)
            batch.upsert(LEDGER, updated_days)
            batch.notes.setdefault(_LOADS_KEY, {}).setdefault(
                load.isoformat(), []
            ).append(part)
