"""An exact Jaccard self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021.

1. Deduplicate documents with identical shingles into one set. Prune sets that have too many
   shingles found nowhere else to reach the threshold.
2. Partition similar sets into groups of bounded size, each stored with the union of its tokens.
3. Look up each set's rarest tokens in that matrix to find candidate groups.
4. Use the set's overlap with a group's union as an upper bound on its overlap with each member.
   Compare individual members only if that bound reaches the threshold.
5. Emit link counts and spanning edges from each task, then compute connected components.

Grouping affects only performance. Exact duplicates add no cost beyond reading them. Near
duplicates of one text must be compared pairwise to count their links; this is done by matrix
multiplication, in bounded batches (cells) distributed across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shiftpay.llm.batches import Batches
from shiftpay.llm.documents import with_doc_key, materialize, with_results
from shiftpay.llm.shingles import count_private_tokens, shingle_summary, shingle_tokens
from shiftpay.llm.token_groups import TokenSetGroup, TokenSets, select_probe_tokens
from shiftpay.operators.graphs import connected_components
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.skew import lookup_join, shuffle_partitions

GROUP_TOKENS = 1 << 18

# Count each set as at least this many tokens, so the number of members per group is also bounded.
_MIN_WEIGHT = 128
_MAX_EXTRA_SPLITS = 16


def link_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links``.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. ``component_id`` is the smallest ``doc_id`` in the row's connected component,
    including its own, and ``n_links`` counts the other rows linked to it, including duplicates.
    Null texts and texts without words have no links. ``component_id`` is null only if every ID in
    the component is null. Extra columns and empty tables follow the package conventions.
    """
    keyed_docs = with_doc_key(docs)
    return with_results(
        docs,
        keyed_docs.join(
            _similarity_join(keyed_docs, width, percent, group_tokens), "doc", "left"
        ),
        n_shingles="coalesce(n_shingles, 0L)",
        component_id="coalesce(leader.doc_id, doc.doc_id)",
        n_links="coalesce(n_links, 0L)",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Keep the row with the smallest ID in each ``link_near_duplicates`` component, unchanged.

    Ties are broken by text hash. Among rows with the same ID and text, an arbitrary one is kept.
    """
    keyed_docs = with_doc_key(docs)
    linked = (
        _similarity_join(keyed_docs, width, percent, group_tokens)
        .where("n_links > 0")
        .select("doc", "leader")
    )
    distinct_docs = extend(
        keyed_docs, copy="row_number() OVER (PARTITION BY doc ORDER BY doc)"
    ).where("copy = 1")
    return with_results(
        docs,
        distinct_docs.join(materialize(linked), "doc", "left").where(
            "coalesce(leader, doc) = doc"
        ),
    )


def _similarity_join(
    keyed_docs: DataFrame, width: int, percent: int, group_tokens: int
) -> DataFrame:
    """Return ``n_shingles``, ``n_links`` and the component's ``leader`` for each ``doc`` with words."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    all_summaries = keyed_docs.select(
        "doc", shingle_summary("text", width).alias("set")
    ).select("doc", "set.*")
    summaries = materialize(all_summaries).where("n_shingles > 0")
    candidates = _find_candidate_sets(keyed_docs, summaries, width, percent)
    groups = _build_groups(keyed_docs, _assign_groups(candidates, group_tokens), width)
    matches = materialize(
        _search_groups(groups, _build_candidate_requests(groups, percent), percent)
    )
    return _map_results_to_documents(summaries, matches)


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return each distinct set with its number of ``copies`` and ``earliest`` document, null IDs last."""
    earliest = "min(struct(doc.doc_id IS NULL AS unnamed, doc))"
    return summarize(
        summaries,
        ["set_id"],
        n_shingles="max(n_shingles)",
        copies="count(*)",
        earliest=earliest,
    )


def _find_candidate_sets(
    keyed_docs: DataFrame, summaries: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets that may share enough tokens with the rest of the corpus to reach the threshold."""
    total_tokens = summaries.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
    # Sample enough of the hash range to prune sets with 2.5 times the private tokens that a link allows.
    hash_fraction = min(1.0, max(0.1, 2.5 * (100 - percent) / 100))
    private_counts = count_private_tokens(
        keyed_docs, width, hash_fraction, total_tokens
    )
    is_candidate = (
        f"100 * (n_shingles - coalesce(n_private, 0)) >= {percent} * n_shingles"
    )
    candidates = (
        _deduplicate_sets(summaries)
        .join(private_counts, "set_id", "left")
        .where(is_candidate)
        .drop("n_private")
    )
    return materialize(
        candidates.join(summaries.select("set_id", "sketch").distinct(), "set_id")
    )


def _assign_groups(candidates: DataFrame, group_tokens: int) -> DataFrame:
    """Assign each set a ``group_id`` by its anchor: its smallest sketch token of near-median frequency.

    The anchor is a MinHash robust to both per-document edits and boilerplate, so near duplicates
    are grouped together. Sets with the same anchor are hash-partitioned into as many groups as their
    total weight requires, or more if extra group pairs are needed to keep all partitions busy.
    """
    weight = f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight"
    sketch_tokens = candidates.selectExpr("set_id", weight, "explode(sketch) AS token")
    token_counts = lookup_join(
        sketch_tokens, summarize(sketch_tokens, ["token"], votes="count(*)"), ["token"]
    )
    tokens_by_frequency = "sort_array(collect_list(struct(votes, token)))"
    near_median = "filter(ballot, entry -> abs(log2(entry.votes / ballot[size(ballot) div 2].votes)) < 1)"
    ranked_sketches = summarize(
        token_counts, ["set_id", "weight"], ballot=tokens_by_frequency
    )
    anchored = materialize(
        ranked_sketches.selectExpr(
            "set_id", "weight", f"array_min({near_median}.token) AS anchor"
        )
    )
    load = f"sum(weight) / {group_tokens}"
    target_splits = math.isqrt(2 * shuffle_partitions(candidates))
    n_splits = (
        f"ceil(greatest({load}, least({_MAX_EXTRA_SPLITS} * {load}, {target_splits})))"
    )
    split_counts = summarize(anchored, ["anchor"], parts=n_splits)
    sets_with_splits = lookup_join(anchored, split_counts, ["anchor"]).join(
        candidates, "set_id"
    )
    group_id = "xxhash64(anchor, pmod(set_id, parts)) AS group_id"
    return sets_with_splits.selectExpr("earliest.doc", "set_id", "copies", group_id)


def _build_groups(
    keyed_docs: DataFrame, assignments: DataFrame, width: int
) -> DataFrame:
    """Materialize the token-group matrix: each group's ``members`` and their sorted ``token_union``."""
    texts = (
        keyed_docs.select("doc", "text")
        .join(assignments, "doc")
        .dropDuplicates(["doc"])
    )
    repartitioned = texts.repartition(shuffle_partitions(keyed_docs), "group_id")
    members = repartitioned.withColumn("tokens", shingle_tokens("text", width))
    groups = summarize(
        members, ["group_id"], members="collect_list(struct(set_id, copies, tokens))"
    )
    return materialize(
        extend(
            groups, token_union="sort_array(array_distinct(flatten(members.tokens)))"
        )
    )


def _build_candidate_requests(groups: DataFrame, percent: int) -> DataFrame:
    """List the ``source`` group members to compare with each target group, in cells of about the target's size."""
    matrix = groups.selectExpr("group_id", "explode(token_union) AS token")
    shared_token_counts = summarize(matrix, ["token"], n_groups="count(*)").where(
        "n_groups > 1"
    )
    ranked_tokens = summarize(
        lookup_join(matrix, shared_token_counts, ["token"], "inner"),
        ["group_id"],
        shared="sort_array(collect_list(struct(n_groups, token))).token",
    )

    def build_probes(
        group_id: pa.Scalar, members: pa.ListScalar, shared_tokens: pa.ListScalar
    ) -> tuple:
        sets = TokenSets(members)
        tokens, member_indices = select_probe_tokens(
            sets, shared_tokens.values.to_numpy(), percent
        )
        group_metadata = (
            group_id.as_py(),
            sets.sizes.min(),
            sets.sizes.max(),
            len(sets.tokens),
        )
        return (
            tokens,
            member_indices,
            *(np.full(len(tokens), value) for value in group_metadata),
        )

    schema = "token long, holders array<int>, group_id long, smallest long, largest long, n_tokens long"
    probes = materialize(
        _flat_map(
            groups.drop("token_union").join(ranked_tokens, "group_id"),
            build_probes,
            schema,
        )
    )
    size_filter = (
        f"100 * most >= {percent} * smallest AND 100 * largest >= {percent} * least"
    )
    candidate_pairs = lookup_join(
        probes.drop("n_tokens").toDF("token", "holders", "source", "least", "most"),
        probes.drop("holders"),
        ["token"],
        "inner",
        condition=f"source < group_id AND {size_filter}",
    )
    query_indices = "array_distinct(flatten(collect_set(holders)))"
    requests = summarize(
        candidate_pairs,
        ["source", "group_id", "most", "n_tokens"],
        asking=query_indices,
    )
    token_offset = "sum(size(asking) * most) OVER (PARTITION BY group_id ORDER BY source) - size(asking) * most"
    return materialize(
        requests.selectExpr(
            "source", "group_id", "asking", f"({token_offset}) div n_tokens AS cell"
        )
    )


def _search_groups(groups: DataFrame, requests: DataFrame, percent: int) -> DataFrame:
    """Find matches within each group, and between each group and its cells of query sets."""
    requests_with_members = lookup_join(
        requests,
        groups.selectExpr("group_id AS source", "members"),
        ["source"],
        "inner",
    )
    cell_keys = ["group_id", "cell"]
    cells = summarize(
        requests_with_members,
        cell_keys,
        queries="flatten(collect_list(transform(asking, n -> members[n])))",
    )
    targets = lookup_join(
        requests.select(*cell_keys).distinct(), groups, ["group_id"], "inner"
    )
    cross_group_inputs = targets.repartition(
        shuffle_partitions(groups), *cell_keys
    ).join(cells, cell_keys)
    search_inputs = cross_group_inputs.unionByName(
        groups.where("size(members) > 1"), allowMissingColumns=True
    )

    def search(
        members: pa.ListScalar, token_union: pa.ListScalar, queries: pa.ListScalar
    ) -> tuple:
        return TokenSetGroup(members, token_union, percent).search(
            TokenSets(queries) if queries.is_valid else None
        )

    schema = "one bigint, other bigint, n_links bigint"
    return _flat_map(
        search_inputs.select("members", "token_union", "queries"), search, schema
    )


def _map_results_to_documents(summaries: DataFrame, matches: DataFrame) -> DataFrame:
    """Join set-level results back to the documents that contain words."""
    sets = _deduplicate_sets(summaries)
    link_counts = summarize(
        matches.withColumnRenamed("one", "set_id"), ["set_id"], n_links="sum(n_links)"
    )
    components = connected_components(matches.select("one", "other"))
    linked = materialize(
        sets.join(link_counts, "set_id").join(
            components.toDF("set_id", "component"), "set_id"
        )
    )
    sets_with_leader = lookup_join(
        linked,
        summarize(linked, ["component"], leader="min(earliest).doc"),
        ["component"],
    )
    results = sets.join(
        sets_with_leader.select("set_id", "leader", "n_links"), "set_id", "left"
    ).selectExpr(
        "set_id",
        "coalesce(leader, earliest.doc) AS leader",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    documents = summaries.select("doc", "set_id", "n_shingles").distinct()
    return lookup_join(documents, results, ["set_id"], sample_from=summaries)


def _flat_map(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Flat-map ``df`` with ``func``, which takes one row's Arrow values and returns a tuple of columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield pa.record_batch(list(func(*row)), arrow_schema)

    return df.mapInArrow(map_batches, schema)
