"""Corrections for January shifts mistakenly dated with the previous year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.clock import DAY
from shiftpay.functions.pay_rules import BANDS, Bands, compute_day_pay, exact
from shiftpay.operators.bands import split_bands
from shiftpay.operators.shifts import PERSON, PERSON_DAY
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, summarize, sum_exprs
from shiftpay.toolkit.groups import apply_per_group
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import prefilter_by_keys

_CORRECTED_DATE = "add_months(work_date, 12)"
_IS_MISDATED = f"year(work_date) = year(received_at) - 1 AND {_CORRECTED_DATE} <= date(received_at)"
_AFTER_BANDS = Bands.prefixed("after")


def correct_years(shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY) -> DataFrame:
    """Return each misdated shift with the pay removed from its original date and added to its corrected date.

    A shift is misdated if it falls in January of the year before it was received, and the same date a
    year later is on or before the receipt date. Corrections apply in ``entry_id`` order, with overtime
    recomputed after each, so a person's deltas sum to the total change in their pay.
    """
    january = shifts.filter("month(work_date) = 1")
    misdated = january.filter(_IS_MISDATED).select(
        "entry_id", *PERSON_DAY, "start_us", "end_us"
    )
    signed_shifts = extend(misdated, sign="explode(array(-1, 1))")
    day_offset = f"if(sign < 0, 0, datediff({_CORRECTED_DATE}, work_date))"
    time_exprs = {
        name: f"{name} + {day_offset} * {DAY}L" for name in ("start_us", "end_us")
    }
    deltas = materialize(
        split_bands(
            extend(signed_shifts, work_date=f"work_date + {day_offset}", **time_exprs),
            policy,
        ).selectExpr(
            "entry_id",
            "sign",
            *PERSON_DAY,
            *(f"sign * {band} AS {band}" for band in BANDS),
        )
    )

    # Baseline daily totals have a null entry_id after the union, so they sort before their deltas.
    base = summarize(
        split_bands(prefilter_by_keys(january, deltas, PERSON_DAY), policy),
        PERSON_DAY,
        **sum_exprs(BANDS),
    )
    running_totals = apply_per_group(
        deltas.unionByName(base, allowMissingColumns=True),
        PERSON_DAY,
        lambda df, groups: groups.running(
            df, ["entry_id"], **dict(zip(_AFTER_BANDS, BANDS, strict=True))
        ),
    )
    before_bands = Bands(
        *(
            f"({after} - {band})"
            for after, band in zip(_AFTER_BANDS, BANDS, strict=True)
        )
    )
    pay_delta = f"{compute_day_pay(policy, _AFTER_BANDS).total} - {compute_day_pay(policy, before_bands).total}"
    return summarize(
        extend(running_totals.filter("entry_id IS NOT NULL"), change=pay_delta),
        ["entry_id", *PERSON],
        work_date="min(work_date)",
        corrected_date="max(work_date)",
        pay_removed=exact("sum(if(sign < 0, -change, 0))"),
        pay_added=exact("sum(if(sign > 0, change, 0))"),
    )
