"""Finding and redacting personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks give the base spans, which always count. Looser generators propose
more spans, which may overlap. Boosted trees score those by format and context, the scores are
calibrated on held-out examples, and each kind has the threshold that met the wanted precision
there. Documents only pass through built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    zip_with,
)

from shiftpay.llm.boosting import (
    TreeEnsemble,
    fit_boosted_trees,
    fit_platt_scaling,
    probability,
)
from shiftpay.llm.documents import with_doc_key, with_results
from shiftpay.llm.pii_candidates import KINDS, generate_candidates
from shiftpay.toolkit.frames import extend, extend_once, summarize

_KIND_NAME = f"array{KINDS}[kind]"
_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class SpanModel:
    """The trees, the line that calibrates their margins, and the least probability for each kind."""

    forest: TreeEnsemble
    slope: float
    intercept: float
    thresholds: tuple[float, ...]


def fit_span_model(
    annotated: DataFrame, precision: float = 0.98, max_examples: int = 50_000
) -> SpanModel:
    """Learn from texts with their true ``spans`` (``kind``, ``start``, ``stop``).

    A candidate is right if it equals a true span. At most ``max_examples`` candidates are drawn,
    by hash; those of a quarter of the texts are kept for the calibration and the thresholds.
    """
    texts = annotated.selectExpr("struct(doc_id, xxhash64(text), spans) AS doc", "text")
    is_same = f"span.kind = {_KIND_NAME} AND span.start = start AND span.stop = stop"
    candidates = (
        generate_candidates(texts)
        .filter("NOT base")
        .selectExpr(
            "features",
            f"coalesce(exists(doc.spans, span -> {is_same}), false) AS label",
            "kind",
            f"pmod(xxhash64(doc), {_HOLDOUT_INTERVAL}) = 0 AS held_out",
            "xxhash64(doc, kind, start) AS turn",
        )
    )
    sample = candidates.orderBy("turn").limit(max_examples).drop("turn").collect()
    if len({row.held_out for row in sample}) < 2:
        raise ValueError("the annotated texts have too few candidates to learn from")
    features, labels, kinds, held_out = map(np.array, zip(*sample, strict=True))

    forest = fit_boosted_trees(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        forest.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    chances = probability(slope * margins + intercept)
    thresholds = (
        _select_threshold(chances[kinds == n], labels[kinds == n], precision)
        for n in range(len(KINDS))
    )
    return SpanModel(forest, slope, intercept, tuple(thresholds))


def _select_threshold(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest probability from a half up at which enough of the chosen candidates are right."""
    for level in np.arange(50, 100) / 100:
        chosen = labels[chances >= level]
        if chosen.sum() >= precision * len(chosen):
            return float(level)
    return 1.0


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: structs of ``start``, ``stop``, ``kind``, ``base`` and ``probability``, by position.

    Positions are in code points, and ``stop`` is excluded. Base spans of different kinds may
    overlap. An added span overlaps nothing: it yields to base spans, then to longer, likelier and
    earlier ones. Null and empty texts have no spans. Repeated rows, other columns and empty tables
    follow the package's rules.
    """
    rows = with_doc_key(docs)
    odds = f"{model.slope!r}D * {model.forest.sql('features')} + {model.intercept!r}D"
    scored = extend_once(
        generate_candidates(rows), probability=f"if(base, 1D, 1 / (1 + exp(-({odds}))))"
    )
    likely = scored.filter(f"probability >= array{model.thresholds}[kind]")
    found = summarize(
        _resolve_overlaps(likely),
        ["doc"],
        spans="sort_array(flatten(collect_list(spans)))",
    )
    return with_results(
        docs, rows.join(found, "doc", "left"), spans="coalesce(spans, array())"
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """One row for each cluster of overlapping spans, with those that a greedy choice keeps."""
    in_order = "PARTITION BY doc ORDER BY start, stop, kind, base ROWS BETWEEN UNBOUNDED PRECEDING AND"
    reached = extend(spans, reach=f"max(stop) OVER ({in_order} 1 PRECEDING)")
    clustered = extend(
        reached, cluster=f"count_if(start >= reach) OVER ({in_order} CURRENT ROW)"
    )
    span = f"struct(start, stop, {_KIND_NAME} AS kind, base, probability) AS span"
    ranked = f"sort_array(collect_list(struct(NOT base, start - stop, -probability, {span}))).span"
    clashes = "NOT next.base AND exists(kept, span -> span.start < next.stop AND next.start < span.stop)"
    return summarize(clustered, ["doc", "cluster"], ranked=ranked).selectExpr(
        "doc",
        f"""aggregate(ranked, slice(ranked, 1, 0),
            (kept, next) -> if({clashes}, kept, concat(kept, array(next)))) AS spans""",
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind, as in ``<EMAIL>``. Null stays null."""

    def rewrite(chars: Column) -> Column:
        # Sorting starts and stops apart leaves no gap between spans that overlap.
        resumes = concat(
            array(lit(0)), sort_array(transform(spans, lambda span: span["stop"]))
        )

        def up_to(resume: Column, span: Column) -> Column:
            length = greatest(coalesce(span["start"], size(chars)) - resume, lit(0))
            mark = concat(lit("<"), upper(span["kind"]), lit(">"))
            return concat_ws("", F.slice(chars, resume + 1, length), mark)

        return array_join(zip_with(resumes, spans, up_to), "")

    rewritten = transform(array(split(text, "")), rewrite)[0]
    return coalesce(when(size(spans) > 0, rewritten), text)
