"""A stored daily pay ledger and the wage totals derived from it.

Bands are additive but pay is not, so the ledger stores each person-day's bands. Posting shifts adds
to the bands, reads only the affected work dates and recomputes pay only for the affected days. Each new
row also holds its previous bands, so downstream totals can be updated without reading other days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from shiftpay.functions.clock import month_of
from shiftpay.functions.pay_rules import BANDS, Bands, Pay, compute_day_pay
from shiftpay.operators.bands import split_bands
from shiftpay.operators.pay import PAY_COLUMNS, pay_columns
from shiftpay.operators.report import wage_columns
from shiftpay.operators.shifts import PERSON_DAY, PERSON_MONTH
from shiftpay.policy import PayPolicy
from shiftpay.sources.store import BATCH, DELETED, Batch, Table
from shiftpay.sources.tables import PERSON_SCHEMA, WAGE_SCHEMA
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.skew import prefilter_by_keys

PREVIOUS_BANDS = Bands.prefixed("previous")

_COUNT_COLUMNS = ("shifts", *BANDS)
_EXACT_PAY_COLUMNS = Pay(
    "normal_millionths", "evening_millionths", "overtime_millionths"
)


def _columns_ddl(names: Sequence[str], data_type: str = "bigint") -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


LEDGER = Table(
    "ledger",
    f"""{PERSON_SCHEMA}, work_date date, pay_month date, {_columns_ddl(_COUNT_COLUMNS)},
    {_columns_ddl(PAY_COLUMNS, "decimal(18, 6)")}, previous_shifts bigint, {_columns_ddl(PREVIOUS_BANDS)}""",
    key=(*PERSON_DAY, "pay_month"),
    partition_by="work_date",
    grouped_by="pay_month",
)

# Columns shared by wage totals tables: rounded amounts and the exact sums they are derived from.
WAGE_TOTALS_SCHEMA = f"{WAGE_SCHEMA}, {_columns_ddl(_EXACT_PAY_COLUMNS)}"


def build_postings(
    shifts: DataFrame, policy: PayPolicy, sign: str = "1", keep: Sequence[str] = ()
) -> DataFrame:
    """Convert shifts to ledger postings, or to reversals where ``sign`` is -1."""
    return split_bands(shifts, policy).selectExpr(
        *PERSON_DAY,
        f"{month_of('work_date')} AS pay_month",
        f"bigint({sign}) AS shifts",
        *(f"{sign} * {name} AS {name}" for name in BANDS),
        *keep,
    )


def apply_postings(batch: Batch, postings: DataFrame, policy: PayPolicy) -> DataFrame:
    """Apply the output of ``build_postings`` to the ledger and return the affected rows."""
    pin_policy(batch, policy)
    postings, stored = batch.store.stage(LEDGER, postings)
    return batch.upsert(LEDGER, reprice(stored, postings, policy))


def pin_policy(batch: Batch, policy: PayPolicy) -> None:
    """Record the ledger's policy on first use and reject any other, so totals never mix policies."""
    settings = {name: str(value) for name, value in asdict(policy).items()}
    if batch.notes.setdefault("policy", settings) != settings:
        raise ValueError(
            f"the ledger was begun under another policy: {batch.notes['policy']}"
        )


def reprice(
    stored: DataFrame, postings: DataFrame, policy: PayPolicy, **aggregates: str
) -> DataFrame:
    """Merge postings into the stored versions and recompute pay. Days with no shifts left are marked deleted."""
    updated_days = _apply_deltas(
        stored, postings, LEDGER.key, _COUNT_COLUMNS, **aggregates
    )
    return extend(updated_days, **pay_columns(compute_day_pay(policy)))


def compute_wage_deltas(updated_days: DataFrame, policy: PayPolicy) -> DataFrame:
    """Compute the change in shift count, day count and exact pay for each updated person-day."""
    new_pay = compute_day_pay(policy)
    old_pay = compute_day_pay(policy, PREVIOUS_BANDS)
    return updated_days.selectExpr(
        *PERSON_MONTH,
        "shifts - previous_shifts AS shifts",
        "bigint(shifts > 0) - bigint(previous_shifts > 0) AS days",
        *(
            f"{new} - {old} AS {name}"
            for name, new, old in zip(_EXACT_PAY_COLUMNS, new_pay, old_pay, strict=True)
        ),
    )


def update_wages(
    batch: Batch, table: Table, changes: DataFrame, count_columns: Sequence[str]
) -> None:
    """Apply ``compute_wage_deltas`` output to a wage totals table, deleting rows whose first count is 0."""
    changes, stored = batch.store.stage(table, changes)
    totals = _apply_deltas(
        stored, changes, table.key, [*count_columns, *_EXACT_PAY_COLUMNS]
    )
    batch.upsert(table, extend(totals, **wage_columns(_EXACT_PAY_COLUMNS)))


def _apply_deltas(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Add deltas to the latest stored ``measures`` for each key, in a single shuffle."""
    combined = prefilter_by_keys(stored, changes, key).unionByName(
        changes.selectExpr(*key, *measures), allowMissingColumns=True
    )
    for name in measures:
        previous = f"coalesce(max_by({name}, {BATCH}), 0)"
        aggregates[f"previous_{name}"] = previous
        aggregates[name] = (
            f"{previous} + sum(if({BATCH} IS NULL, coalesce({name}, 0), 0))"
        )
    merged = summarize(combined, key, touched=f"any({BATCH} IS NULL)", **aggregates)
    return extend(merged.filter("touched"), **{DELETED: f"{measures[0]} = 0"})
