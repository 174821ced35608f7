"""Entity resolution: IDs with multiple names, names with multiple IDs, and unregistered people."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions.fields import ascii_lower
from shiftpay.functions.pay_rules import BANDS, cents, compute_day_pay, round_to_cents
from shiftpay.operators.bands import person_days
from shiftpay.operators.graphs import connected_components
from shiftpay.operators.shifts import PERSON, PERSON_DAY
from shiftpay.operators.similarity import find_similar_names
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, to_aliased_columns, summarize, sum_exprs
from shiftpay.toolkit.groups import Groups, apply_per_group
from shiftpay.toolkit.scratch import materialize
from shiftpay.toolkit.skew import lookup_join


def find_split_identities(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find IDs paid under multiple names, with their salary under a single daily overtime threshold.

    Grouping sets aggregate each ID by name and by date in one pass, avoiding a join.
    """
    pay = compute_day_pay(policy).total
    daily = person_days(shifts.filter("person_id IS NOT NULL"), policy)
    subtotals = daily.groupingSets(
        [PERSON, ("person_id", "work_date")], *PERSON_DAY
    ).agg(*to_aliased_columns(pay=f"sum({pay})", **sum_exprs(["shifts", *BANDS])))
    most_frequent_name = (
        "min(struct(-shifts, person_name)) FILTER (WHERE person_name IS NOT NULL)"
    )
    id_totals = summarize(
        subtotals,
        ["person_id"],
        spellings="count_if(work_date IS NULL)",
        main_name=f"({most_frequent_name}).person_name",
        salary_split=round_to_cents(
            f"sum({cents('pay')}) FILTER (WHERE work_date IS NULL)"
        ),
        salary_merged=cents(f"sum({pay}) FILTER (WHERE work_date IS NOT NULL)"),
    )
    return extend(
        id_totals.filter("spellings > 1"),
        difference=round_to_cents("salary_merged - salary_split"),
    )


def match_unknown_people(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """Fuzzy-match named people without a registered ID to employee names within edit distance 2.

    ``employee_id`` is the closest of the ``candidates``; ties go to the lexicographically smallest ID.
    Names are deduplicated on both sides before matching.
    """
    normalized_name = ascii_lower("trim(person_name)")
    persons = summarize(
        shifts.filter("person_name IS NOT NULL"), PERSON, shifts="count(*)"
    )
    employee_ids = employees.select("person_id")
    unregistered = lookup_join(
        persons, employee_ids, ["person_id"], "anti", sample_from=shifts
    )
    unregistered = materialize(extend(unregistered, wanted=normalized_name))
    employee_names = summarize(
        extend(employees.filter("person_name IS NOT NULL"), known=normalized_name),
        ["known"],
        namesakes="count(*)",
        employee_id="min(person_id)",
    )
    candidate_pairs = find_similar_names(
        unregistered.select("wanted").distinct(), employee_names.select("known")
    )
    matches = summarize(
        candidate_pairs.join(employee_names, "known"),
        ["wanted"],
        candidates="sum(namesakes)",
        nearest="min(struct(distance, employee_id))",
    )
    return lookup_join(unregistered, matches, ["wanted"]).selectExpr(
        *PERSON,
        "shifts",
        "coalesce(candidates, 0) AS candidates",
        "nearest.employee_id",
        "nearest.distance",
    )


def identity_clusters(shifts: DataFrame) -> DataFrame:
    """Cluster IDs transitively linked by shared names, using the smallest as the cluster ID.

    Each ID is linked only to the smallest ID with the same name, so a common name adds one edge per ID.
    Each name is attributed to that smallest ID, so it is counted once in its cluster.
    """

    def add_first_id(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.totals(
            df, first_id="min(if(person_name IS NULL, null, person_id))"
        )

    def add_cluster_stats(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.totals(
            df,
            cluster_id="min(person_id)",
            cluster_ids="count(*)",
            cluster_names="sum(names)",
            cluster_shifts="sum(shifts)",
        )

    persons = summarize(
        shifts.filter("person_id IS NOT NULL"), PERSON, shifts="count(*)"
    )
    with_first_id = materialize(
        apply_per_group(materialize(persons), ["person_name"], add_first_id)
    )
    edges = with_first_id.filter("person_id != first_id").selectExpr(
        "first_id AS one", "person_id AS other"
    )
    components = connected_components(edges).withColumnRenamed("node", "person_id")
    id_totals = summarize(
        with_first_id,
        ["person_id"],
        shifts="sum(shifts)",
        names="count_if(person_id = first_id)",
    ).join(components, "person_id", "left")
    labelled = materialize(
        extend(id_totals, component="coalesce(component, person_id)")
    )
    return apply_per_group(labelled, ["component"], add_cluster_stats).drop(
        "component", "shifts", "names"
    )
