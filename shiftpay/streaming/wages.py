"""Streaming jobs that update pay incrementally from shifts, files or corrections.

Late data must always count towards pay, so state cannot expire. It is therefore kept in the Parquet
ledger rather than in executor state stores, and each micro-batch reads only the affected dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.pay_rules import BANDS, tier_thresholds
from shiftpay.jobs import ledger
from shiftpay.jobs.corrections import StoredTimesheet
from shiftpay.jobs.deliveries import DeliveryStore
from shiftpay.jobs.ledger import LEDGER, PREVIOUS_BANDS, WAGE_TOTALS_SCHEMA
from shiftpay.operators.pay import PAY_COLUMNS
from shiftpay.operators.report import WAGE_COLUMNS
from shiftpay.operators.shifts import (
    PERSON,
    PERSON_DAY,
    PERSON_MONTH,
    assign_pay_month,
    from_timestamps,
    read_shifts,
    get_invalid_rows,
)
from shiftpay.sources.store import Batch, Table
from shiftpay.sources.tables import PERSON_SCHEMA, SCHEMAS
from shiftpay.streaming.base import PayStreamJob
from shiftpay.toolkit.frames import extend

QUARANTINE = Table("quarantine", f"{SCHEMAS['timesheet']}, reason string")
REPORT = Table(
    "report",
    f"{PERSON_SCHEMA}, shifts bigint, days bigint, {WAGE_TOTALS_SCHEMA}",
    key=PERSON,
)
MONTHLY_REPORT = Table(
    "monthly_report",
    f"{PERSON_SCHEMA}, pay_month date, source_files bigint, {WAGE_TOTALS_SCHEMA}",
    key=PERSON_MONTH,
    partition_by="pay_month",
)
ALERTS = Table(
    "alerts", f"{PERSON_SCHEMA}, work_date date, tier int, total_q_seen bigint"
)


class PayrollStream(PayStreamJob):
    """Maintain cumulative pay per person from a stream of timesheet rows."""

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.append(QUARANTINE, get_invalid_rows(batch_df))
        updated_days = ledger.apply_postings(
            batch,
            ledger.build_postings(read_shifts(batch_df), self.policy),
            self.policy,
        )
        wage_deltas = ledger.compute_wage_deltas(updated_days, self.policy)
        ledger.update_wages(batch, REPORT, wage_deltas, ["shifts", "days"])

    def report(self) -> DataFrame:
        """Return shift counts, day counts and wages per person, with wages rounded from exact running sums."""
        return self.store.read(REPORT).select(*PERSON, "shifts", "days", *WAGE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the invalid rows with their rejection reasons."""
        return self.store.read(QUARANTINE)


class FilePayrollStream(PayStreamJob):
    """Maintain monthly wages from a stream of delivered files, retracting pay from superseded files."""

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        added, removed = DeliveryStore(self.store).load_in(batch, batch_df)
        shifts = from_timestamps(
            extend(added, sign="1").unionByName(extend(removed, sign="-1"))
        )
        updated_days = ledger.apply_postings(
            batch, ledger.build_postings(shifts, self.policy, "sign"), self.policy
        )
        file_deltas = assign_pay_month(shifts).selectExpr(
            *PERSON_MONTH, "file_id", "sign AS source_files"
        )
        deltas = ledger.compute_wage_deltas(updated_days, self.policy).unionByName(
            file_deltas.distinct(), allowMissingColumns=True
        )
        ledger.update_wages(batch, MONTHLY_REPORT, deltas, ["source_files"])

    def report(self) -> DataFrame:
        """Return wages and the number of current source files per person and month."""
        return self.store.read(MONTHLY_REPORT).select(
            *PERSON_MONTH, "source_files", *WAGE_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines and rejected files."""
        return DeliveryStore(self.store).quarantine()


class CorrectedPayStream(PayStreamJob):
    """Maintain daily pay from a stream of corrections that may arrive out of order."""

    def load(self, timesheet: DataFrame) -> None:
        """Store the initial timesheet and compute its pay, unless a previous run already loaded it."""
        stored = StoredTimesheet(self.store)
        if not stored.is_loaded:
            with self.store.batch() as batch:
                stored.load_in(batch, timesheet)
                ledger.apply_postings(
                    batch,
                    ledger.build_postings(read_shifts(timesheet), self.policy),
                    self.policy,
                )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        shifts = read_shifts(StoredTimesheet(self.store).merge_in(batch, batch_df))
        ledger.apply_postings(
            batch, ledger.build_postings(shifts, self.policy, "sign"), self.policy
        )

    def daily_pay(self) -> DataFrame:
        """Return the shift count and exact pay for each person-day that still has a shift."""
        return self.store.read(LEDGER).select(*PERSON_DAY, "shifts", *PAY_COLUMNS)


class OvertimeAlertStream(PayStreamJob):
    """Emit one alert per overtime threshold that a person-day exceeds in a stream of timesheet rows."""

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        updated_days = ledger.apply_postings(
            batch,
            ledger.build_postings(read_shifts(batch_df), self.policy),
            self.policy,
        )
        thresholds = ", ".join(tier_thresholds(self.policy))
        new_tiers = updated_days.selectExpr(
            "*", f"posexplode(array({thresholds})) AS (position, floor)"
        ).filter(f"{PREVIOUS_BANDS.total} <= floor AND floor < {BANDS.total}")
        batch.append(
            ALERTS, extend(new_tiers, tier="position + 1", total_q_seen=BANDS.total)
        )

    def alerts(self) -> DataFrame:
        """Return all alerts, each with the daily total at the time it was raised."""
        return self.store.read(ALERTS)
