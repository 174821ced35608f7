"""Wage calculations for the pay agreements defined in a policy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead

from shiftpay.functions import pay_rules
from shiftpay.functions.pay_rules import BANDS, compute_day_pay, exact
from shiftpay.operators.report import wage_sums
from shiftpay.operators.shifts import PERSON_DAY, PERSON_MONTH, assign_pay_month
from shiftpay.policy import PER_ROW_POLICY, STANDARD_POLICY, TIME_TERMS, PayPolicy
from shiftpay.toolkit.frames import extend, summarize, sum_exprs
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import SALT, HotKeys, is_broadcastable, lookup_join

_DAYTIME = ("day_start_hour", "day_end_hour")
_DAYTIME_CODE = "{} * 100 + {}"


def compute_wages_by_policy(
    shifts: DataFrame, employees: DataFrame, sites: DataFrame, policies: DataFrame
) -> DataFrame:
    """Compute monthly wages per person and policy, using the pay scheme of the employee's home site.

    Each work date uses the scheme version in effect on that date; ties on ``valid_from`` go to the
    highest ``policy_id``. If no version matches, the standard policy applies with a null ID.

    Shifts are pre-aggregated by day, for every daytime range in use, before the join. The join to
    policy terms and the monthly aggregation then share one partitioning, by person ID.
    """
    version_window = Window.partitionBy("pay_scheme").orderBy("valid_from", "policy_id")
    versions = extend(
        _with_rates(policies), valid_until=lead("valid_from").over(version_window)
    )
    site_policies = sites.select("site_id", "pay_scheme").join(versions, "pay_scheme")
    terms = materialize(
        employees.select("person_id", "site_id").join(site_policies, "site_id")
    )

    # Salt hot IDs shared by many names. Salting by name keeps each person-month in one partition.
    hot_keys = (
        HotKeys(("person_id",))
        if is_broadcastable(terms)
        else HotKeys.find(shifts, ["person_id"])
    )
    daily = hot_keys.scatter(
        _aggregate_days_by_daytime(shifts, policies), by=["person_name"]
    )
    replicated_terms = hot_keys.replicate(terms).withColumnsRenamed(
        {"person_id": "registered", SALT: "replica"}
    )
    join_condition = f"""person_id = registered AND {SALT} = replica
        AND valid_from <= work_date AND (valid_until IS NULL OR work_date < valid_until)"""
    daily_with_policy = _fill_default_policy(
        daily.join(replicated_terms, expr(join_condition), "left")
    )
    daytime_index = f"array_position(splits.daytime, {_DAYTIME_CODE.format(*_DAYTIME)})"
    monthly = summarize(
        extend(daily_with_policy, bands=f"element_at(splits, int({daytime_index}))"),
        [SALT, *PERSON_MONTH, "policy_id"],
        days="count(*)",
        **wage_sums(
            compute_day_pay(
                PER_ROW_POLICY, BANDS._make(f"bands.{band}" for band in BANDS)
            )
        ),
    )
    return monthly.drop(SALT)


def compare_policies(shifts: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute each policy's monthly cost and count who gains or loses relative to the standard policy.

    Shifts are shuffled once for all policies. Daily rows fan out per policy only after they
    have been repartitioned by person-month.
    """
    daily = _aggregate_days_by_daytime(shifts, policies)
    standard_bands = BANDS._make(f"splits[0].{band}" for band in BANDS)
    by_daytime = (
        extend(daily, standard=compute_day_pay(STANDARD_POLICY, standard_bands).total)
        .repartition(*PERSON_MONTH)
        .selectExpr(*PERSON_MONTH, "standard", "inline_outer(splits)")
    )
    pay = compute_day_pay(PER_ROW_POLICY)
    monthly = summarize(
        lookup_join(by_daytime, _with_rates(policies), _DAYTIME, "inner"),
        [*PERSON_MONTH, "policy_id"],
        **sum_exprs(
            ["total", "evening", "overtime"], [pay.total, pay.evening, pay.overtime]
        ),
        standard="sum(standard)",
    )
    return summarize(
        monthly,
        ["policy_id", "pay_month"],
        total_pay=exact("sum(total)"),
        evening_pay=exact("sum(evening)"),
        overtime_pay=exact("sum(overtime)"),
        cost_change=exact("sum(total - standard)"),
        gainers="count_if(total > standard)",
        losers="count_if(total < standard)",
    )


def _aggregate_days_by_daytime(shifts: DataFrame, policies: DataFrame) -> DataFrame:
    """Aggregate shifts by person-day into ``splits``: band totals per daytime range, standard range first."""
    # Safe to collect: whole-hour bounds allow at most 253 distinct ranges, regardless of the policy count.
    daytimes = {tuple(row) for row in policies.select(*_DAYTIME).distinct().collect()}
    standard_daytime = (STANDARD_POLICY.day_start_hour, STANDARD_POLICY.day_end_hour)
    splits_sql = ", ".join(
        map(_band_sums_expr, [standard_daytime, *sorted(daytimes - {standard_daytime})])
    )
    return assign_pay_month(
        summarize(shifts, PERSON_DAY, splits=f"array({splits_sql})")
    )


def _with_rates(policies: DataFrame) -> DataFrame:
    return extend(policies, **pay_rules.quarter_rates(PER_ROW_POLICY))


def _fill_default_policy(df: DataFrame) -> DataFrame:
    """Fill null terms and rates with the standard policy's values."""
    defaults = {
        term: getattr(STANDARD_POLICY, term) for term in TIME_TERMS
    } | pay_rules.quarter_rates(STANDARD_POLICY)
    policy_cols = (name for name in df.columns if name in defaults)
    return extend(
        df, **{name: f"coalesce({name}, {defaults[name]})" for name in policy_cols}
    )


def _band_sums_expr(daytime: tuple[int, int]) -> str:
    """Build a SQL aggregate that returns a struct of a daytime range's bounds and band totals."""
    bounds = dict(zip(_DAYTIME, daytime, strict=True))
    policy = PayPolicy(**bounds)
    band_sums = sum_exprs(BANDS, pay_rules.bands(pay_rules.pieces(policy), policy))
    fields = {"daytime": _DAYTIME_CODE.format(*daytime), **bounds, **band_sums}
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"
