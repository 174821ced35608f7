"""Monthly wage adjustments for corrected, rejected or recovered shifts.

A shift's pay depends on the other shifts that day, so monthly wages are computed before and after each adjustment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shiftpay.analytics.repairs import propose_repairs
from shiftpay.functions.clock import MINUTE
from shiftpay.functions.fields import parse_date
from shiftpay.functions.pay_rules import BANDS, Bands, compute_day_pay, round_to_cents
from shiftpay.models import shift_length
from shiftpay.operators.bands import split_bands
from shiftpay.operators.changes import (
    IS_KNOWN_KIND,
    get_latest_changes,
    get_latest_verdicts,
)
from shiftpay.operators.report import wage_sums
from shiftpay.operators.shifts import (
    PERSON,
    PERSON_DAY,
    PERSON_MONTH,
    assign_pay_month,
    read_shifts,
    validate_shifts,
)
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, summarize, sum_exprs
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import prefilter_by_keys

_ROW_CATEGORIES = ("readable", "sure", "doubtful", "unpriced")


def compute_back_pay(
    timesheet: DataFrame, changes: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the wage change per person-month from applying timesheet corrections.

    The timesheet is aggregated directly from its scan. Only entries that pass a Bloom filter of the
    changed IDs are shuffled by ID, to find the superseded rows to subtract.
    """
    changed_ids = changes.filter(IS_KNOWN_KIND).select("entry_id")
    replaced = prefilter_by_keys(timesheet, changed_ids, ["entry_id"]).join(
        changed_ids.distinct(), "entry_id", "semi"
    )
    upserts = get_latest_changes(changes).filter("change_kind = 'upsert'")
    return compute_wage_differences(
        read_shifts(timesheet), policy, read_shifts(replaced), read_shifts(upserts)
    )


def compute_clawbacks(
    shifts: DataFrame, reviews: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the wage change per person-month from removing shifts whose latest verdict is a rejection."""
    rejected_ids = get_latest_verdicts(reviews).filter("rejected").select("entry_id")
    rejected_shifts = prefilter_by_keys(shifts, rejected_ids, ["entry_id"]).join(
        rejected_ids, "entry_id", "semi"
    )
    return compute_wage_differences(shifts, policy, rejected_shifts)


def estimate_provisional_pay(
    timesheet: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Estimate the additional pay per person-month from unparseable rows, for advances or accruals.

    Each such row is counted as *sure* if it only needed reformatting, *doubtful* if any value was
    imputed (even just the shift length), or *unpriced* if it still has no date or start time.
    Rows without a date are reported under a null month. Doubtful pay is incremental to sure pay,
    and both include any resulting overtime.
    """
    shifts = read_shifts(timesheet)
    proposals = propose_repairs(timesheet).selectExpr(
        *PERSON,
        "site_id",
        "status",
        "proposed_date AS shift_date",
        "proposed_start AS start_time",
        "proposed_end AS end_time",
    )
    recovered = extend(
        shift_length.predict(
            shift_length.train(shifts), validate_shifts(materialize(proposals))
        ),
        end_us=f"coalesce(end_us, start_us + bigint(predicted_minutes) * {MINUTE}L)",
        work_date=parse_date("shift_date"),
        grade="CASE WHEN start_us IS NULL THEN 3 WHEN status = 'rewritten' THEN 1 ELSE 2 END",
    )
    graded = extend(shifts, grade="0").unionByName(recovered, allowMissingColumns=True)

    counts = {
        f"{category}_rows": f"count_if(grade = {i})"
        for i, category in enumerate(_ROW_CATEGORIES)
        if i
    }
    band_sums, salary_exprs = {}, {}
    for grade, category in enumerate(_ROW_CATEGORIES[:-1]):
        bands = Bands.prefixed(category)
        band_sums |= sum_exprs(
            bands, (f"if(grade <= {grade}, {band}, 0)" for band in BANDS)
        )
        salary_exprs[category] = wage_sums(compute_day_pay(policy, bands))["salary"]
    daily = assign_pay_month(
        summarize(split_bands(graded, policy), PERSON_DAY, **counts, **band_sums)
    )
    monthly = summarize(
        daily, PERSON_MONTH, **sum_exprs(counts), **salary_exprs
    ).filter(f"{' + '.join(counts)} > 0")
    return monthly.selectExpr(
        *PERSON_MONTH,
        "readable AS salary",
        *counts,
        f"{round_to_cents('sure - readable')} AS sure_pay",
        f"{round_to_cents('doubtful - sure')} AS doubtful_pay",
    )


def compute_wage_differences(
    shifts: DataFrame,
    policy: PayPolicy,
    removed: DataFrame,
    added: DataFrame | None = None,
) -> DataFrame:
    """Return the person-months whose rounded wages change after removing and adding the given shifts.

    Each row carries an old and a new weight, so both payrolls are computed in the same aggregations.
    """
    weighted_dfs = (
        df.selectExpr(
            *PERSON_DAY,
            "start_us",
            "end_us",
            f"{old_weight} AS old",
            f"{new_weight} AS new",
        )
        for df, old_weight, new_weight in (
            (shifts, 1, 1),
            (removed, 0, -1),
            (added, 0, 1),
        )
        if df is not None
    )
    banded_shifts = split_bands(reduce(DataFrame.union, weighted_dfs), policy)
    band_sums, wage_exprs = {}, {}
    for version in ("old", "new"):
        bands = Bands.prefixed(version)
        band_sums |= sum_exprs(bands, (f"{version} * {band}" for band in BANDS))
        wage_exprs |= {
            f"{version}_{name}": sql
            for name, sql in wage_sums(compute_day_pay(policy, bands)).items()
        }
    daily = assign_pay_month(summarize(banded_shifts, PERSON_DAY, **band_sums))
    wage_diffs = summarize(daily, PERSON_MONTH, **wage_exprs).selectExpr(
        *PERSON_MONTH,
        "old_salary",
        "new_salary",
        f"{round_to_cents('new_salary - old_salary')} AS salary_change",
        f"{round_to_cents('new_evening_part - old_evening_part')} AS evening_change",
        f"{round_to_cents('new_overtime_part - old_overtime_part')} AS overtime_change",
    )
    return wage_diffs.filter(
        "salary_change != 0 OR evening_change != 0 OR overtime_change != 0"
    )
