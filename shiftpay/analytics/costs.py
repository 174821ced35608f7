"""Wage cost breakdowns by shift, site and team, and overtime rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from shiftpay.functions.pay_rules import (
    BANDS,
    MILLIONTHS_PER_CENT,
    Bands,
    cents,
    compute_day_pay,
    exact,
)
from shiftpay.operators.bands import person_days, split_bands
from shiftpay.operators.graphs import subtree_totals
from shiftpay.operators.shifts import PERSON, PERSON_DAY, PERSON_MONTH, assign_pay_month
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import (
    extend,
    grouping_id,
    to_aliased_columns,
    summarize,
    sum_exprs,
)
from shiftpay.toolkit.groups import Groups, apply_per_group
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import lookup_join

_DIMENSIONS = ("district", "site_id", "pay_month")
GRAINS = {
    "site_month": ("district", "site_id", "pay_month"),
    "site": ("district", "site_id"),
    "district_month": ("district", "pay_month"),
    "district": ("district",),
    "month": ("pay_month",),
    "total": (),
}


def allocate_costs(shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY) -> DataFrame:
    """Allocate each person-day's rounded pay to its shifts in proportion to their paid quarter hours.

    Uses the largest remainder method, breaking ties by lowest ``entry_id``, so shift costs are
    whole cents and sum exactly to the day's pay.
    """

    def allocate_daily_pay(df: DataFrame, groups: Groups) -> DataFrame:
        bands = Bands.prefixed("whole")
        day_cents = f"(({compute_day_pay(policy, bands).total} + {MILLIONTHS_PER_CENT // 2}) div {MILLIONTHS_PER_CENT})"
        weighted = extend(
            groups.totals(df, **sum_exprs(bands, BANDS)),
            claim=f"{day_cents} * {BANDS.total}",
            day_weight=f"greatest({bands.total}, 1)",
        )
        prorated = extend(
            weighted, share="claim div day_weight", remainder="claim % day_weight"
        )
        ranked = groups.running(
            groups.totals(
                prorated.drop("claim", *bands, *BANDS), remainders="sum(remainder)"
            ),
            [desc("remainder"), "entry_id"],
            place="1",
        )
        unallocated_cents = "remainders div day_weight"
        cost = f"(share + int(place <= {unallocated_cents})) * {MILLIONTHS_PER_CENT}"
        return ranked.selectExpr(
            "entry_id", "site_id", "work_date", f"{cents(cost)} AS cost"
        )

    banded_shifts = split_bands(shifts, policy).select(
        "entry_id", "site_id", *PERSON_DAY, *BANDS
    )
    return apply_per_group(banded_shifts, PERSON_DAY, allocate_daily_pay)


def compute_cost_rollup(
    shifts: DataFrame,
    employees: DataFrame,
    sites: DataFrame,
    policy: PayPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Roll up pay and headcount by employee home site, district and month, at all ``GRAINS``.

    Each person has one home site and one first month, so headcounts are additive like the amounts
    and all subtotals can be computed from one small site-month aggregate.
    """
    pay = compute_day_pay(policy)
    measures = {
        "total_pay": pay.total,
        "evening_pay": pay.evening,
        "overtime_pay": pay.overtime,
    }
    daily = assign_pay_month(person_days(shifts, policy))
    monthly = summarize(
        daily, PERSON_MONTH, days="count(*)", **sum_exprs(measures, measures.values())
    )
    monthly = extend(
        monthly, first_month=F.min("pay_month").over(Window.partitionBy(*PERSON))
    )
    home_sites = employees.select("person_id", "site_id")
    site_months = summarize(
        lookup_join(monthly, home_sites, ["person_id"], sample_from=shifts),
        ["site_id", "pay_month"],
        present="count(*)",
        newcomers="count_if(pay_month = first_month)",
        **sum_exprs(["days", *measures]),
    )
    with_district = site_months.join(
        sites.select("site_id", "district"), "site_id", "left"
    )
    grain_cases = " ".join(
        f"WHEN {grouping_id(group_cols, _DIMENSIONS)} THEN '{name}'"
        for name, group_cols in GRAINS.items()
    )
    totals = with_district.groupingSets(list(GRAINS.values()), *_DIMENSIONS).agg(
        *to_aliased_columns(
            grain=f"CASE grouping_id() {grain_cases} END",
            persons="if(grouping(pay_month) = 0, sum(present), sum(newcomers))",
            person_days="sum(days)",
            **{name: exact(f"sum({name})") for name in measures},
        )
    )
    return totals.select("grain", *_DIMENSIONS, "persons", "person_days", *measures)


def compute_team_costs(
    shifts: DataFrame, employees: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute team size and pay per employee, including the employee and all direct and indirect reports."""
    pay = compute_day_pay(policy)
    earnings = summarize(
        person_days(shifts, policy),
        ["person_id"],
        **sum_exprs(["total", "overtime"], [pay.total, pay.overtime]),
    )
    hierarchy = employees.join(earnings, "person_id", "left").selectExpr(
        "person_id AS node",
        "manager_id AS parent",
        "1 AS size",
        f"{exact('coalesce(total, 0)')} AS total",
        f"{exact('coalesce(overtime, 0)')} AS overtime",
    )
    return subtree_totals(
        materialize(hierarchy), ["size", "total", "overtime"]
    ).selectExpr(
        "node AS person_id",
        "bigint(size) AS team_size",
        "cast(total AS decimal(18, 6)) AS team_pay",
        "cast(overtime AS decimal(18, 6)) AS team_overtime_pay",
    )


def rank_overtime_earners(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY, top_n: int = 20
) -> DataFrame:
    """Rank each month's top overtime earners, including ties, with their share of total overtime pay.

    Ranking runs on distinct amounts, so ties cannot skew a window partition. Spark applies the limit
    in every task before the shuffle, so a month's window only receives each task's highest amounts.
    """
    daily = extend(
        assign_pay_month(person_days(shifts, policy)),
        earned=compute_day_pay(policy).overtime,
    )
    monthly = materialize(
        summarize(
            daily.filter("earned > 0"),
            PERSON_MONTH,
            days="count(*)",
            earned="sum(earned)",
        )
    )
    amount_counts = summarize(monthly, ["pay_month", "earned"], persons="count(*)")
    rank_window = Window.partitionBy("pay_month").orderBy(desc("earned"))
    top_amounts = extend(amount_counts, position=row_number().over(rank_window)).filter(
        f"position <= {top_n}"
    )
    ranked = extend(
        top_amounts,
        place=(F.sum("persons").over(rank_window) - expr("persons - 1")).cast("int"),
    )
    month_totals = summarize(monthly, ["pay_month"], earned_by_all="sum(earned)")
    top_ranks = materialize(
        ranked.filter(f"place <= {top_n}").join(month_totals, "pay_month")
    )
    return lookup_join(monthly, top_ranks, ["pay_month", "earned"], "inner").selectExpr(
        "pay_month",
        *PERSON,
        "place",
        "days AS overtime_days",
        f"{exact('earned')} AS overtime_pay",
        "earned / earned_by_all AS overtime_share",
    )
