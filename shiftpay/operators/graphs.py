"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to the shared scratch directory, so losing an executor recomputes
at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftpay.toolkit.frames import extend, summarize, sum_exprs
from shiftpay.toolkit.scratch import materialize, materialize_with
from shiftpay.toolkit.skew import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``one``, ``other``) with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node is mapped to the node with the smallest hash among itself and its
    neighbours, shrinking the graph by a constant factor per iteration until no edges remain.
    """
    leader_mappings: list[DataFrame] = []
    while True:
        leaders_df = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders_df)
        edges, metrics = materialize_with(
            _contract(edges, leaders_df), edges="count(*)"
        )
        if not metrics["edges"]:
            break
    labels_df = leader_mappings[0]
    for leaders_df in leader_mappings[1:]:
        labels_df = _relabel_nodes(labels_df, "leader", leaders_df)
    return labels_df.withColumnRenamed("leader", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"if(xxhash64(one, {seed}) < xxhash64(other, {seed}), one, other)"
    candidates_df = edges.selectExpr(
        "explode(array(one, other)) AS node", f"{min_hash_node} AS leader"
    )
    return summarize(
        candidates_df, ["node"], leader=f"min_by(leader, xxhash64(leader, {seed}))"
    )


def _contract(edges: DataFrame, move: DataFrame) -> DataFrame:
    relabelled_df = _relabel_nodes(
        _relabel_nodes(edges, "one", move), "other", move
    ).filter("one != other")
    return relabelled_df.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()


def _relabel_nodes(rows: DataFrame, column: str, move: DataFrame) -> DataFrame:
    joined_df = lookup_join(rows, move.toDF(column, "_to"), [column])
    return extend(joined_df, **{column: f"coalesce(_to, {column})"}).drop("_to")


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``node`` and all its descendants in the ``parent`` hierarchy.

    A node with a null or unknown parent is a root. Cycles are allowed: every node in a cycle gets
    the total of all nodes that lead into that cycle. Totals are ``decimal(38, 6)``.

    Each pointer-jumping iteration doubles the distance that sums propagate and keeps one row per
    node, so the transitive closure is never materialized.
    """
    own_exprs = {f"own_{name}": f"cast({name} AS decimal(38, 6))" for name in measures}
    state_df = extend(
        nodes,
        lowest="node",
        **own_exprs,
        **dict(zip(measures, own_exprs.values(), strict=True)),
    )
    prev_reached = None
    while True:
        state_df, metrics = materialize_with(
            _pointer_jump(state_df, measures),
            unfinished="count(parent)",
            reached="count_if(reached)",
            relabelled="count_if(reached AND relabelled)",
        )
        # Once the set of reached nodes stops shrinking, it contains exactly the nodes in cycles.
        if not metrics["unfinished"] or (
            metrics["reached"] == prev_reached and not metrics["relabelled"]
        ):
            break
        prev_reached = metrics["reached"]

    cycle_cols = [f"circle_{name}" for name in measures]
    cycle_totals_df = summarize(
        state_df.filter("parent IS NOT NULL"),
        ["circle"],
        **sum_exprs(cycle_cols, own_exprs),
    )
    membership_df = extend(
        state_df, circle="if(reached AND parent IS NOT NULL, circle, null)"
    )
    return lookup_join(membership_df, cycle_totals_df, ["circle"]).selectExpr(
        "node", *(f"coalesce(circle_{name}, {name}) AS {name}" for name in measures)
    )


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration. ``parent`` is the ancestor at the current jump distance.

    ``lowest`` is the minimum node on the path to that ancestor. Once the path is long enough, the
    parent's ``lowest`` identifies the cycle in which the path ends.
    """
    inflow_cols = [f"inflow_{name}" for name in measures]
    inflow_df = summarize(
        state.filter("parent IS NOT NULL"),
        ["parent"],
        **sum_exprs(inflow_cols, measures),
    )
    parents_df = state.selectExpr(
        "node AS parent", "parent AS next_parent", "lowest AS circle"
    )
    joined_df = lookup_join(
        state.drop("circle", "reached"), parents_df, ["parent"]
    ).join(
        extend(inflow_df.withColumnRenamed("parent", "node"), reached="true"),
        "node",
        "left",
    )
    return extend(
        joined_df,
        parent="next_parent",
        lowest="least(lowest, circle)",
        relabelled="circle < lowest",
        **{name: f"{name} + coalesce(inflow_{name}, 0)" for name in measures},
    ).drop("next_parent", *inflow_cols)
