"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from shiftpay.llm.batches import encode_utf8
from shiftpay.llm.documents import materialize
from shiftpay.toolkit.frames import summarize


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[bytes], list[Any]]:
    """Sample distinct, untruncated texts with their labels from ``labels`` (``doc_id``, ``label``).

    The sample has at most ``max_examples`` texts and ``max_bytes`` in total, with classes roughly
    balanced as far as their sizes allow. Sampling is by text hash, so it is independent of
    partitioning and row order. Rows with a null ID, text or label are excluded, as are texts
    larger than a tenth of ``max_bytes``. A text with multiple labels gets the maximum label.
    """
    valid_docs = docs.filter(f"octet_length(text) BETWEEN 1 AND {max_bytes // 10}")
    sizes = valid_docs.selectExpr(
        "doc_id", "xxhash64(text) AS digest", "octet_length(text) AS n_bytes"
    )
    doc_labels = summarize(
        labels.filter("label IS NOT NULL"), ["doc_id"], label="max(label)"
    )
    candidates = materialize(
        summarize(
            sizes.join(doc_labels, "doc_id"), ["digest", "n_bytes"], label="max(label)"
        )
    )

    # A uniform hash scaled by the class size approximates the text's rank within its class.
    approx_rank = expr("(digest / pow(2, 64) + 0.5) * class_size")
    class_sizes = summarize(candidates, ["label"], class_size="count(*)")
    ranked = (
        candidates.join(class_sizes, "label")
        .withColumn("turn", approx_rank)
        .filter(f"turn <= {max_examples}")
    )
    cumulative_bytes = expr("sum(n_bytes) OVER (ORDER BY turn, digest)")
    top_ranked = (
        ranked.orderBy("turn", "digest")
        .limit(max_examples)
        .withColumn("so_far", cumulative_bytes)
    )
    sampled = top_ranked.filter(f"so_far <= {max_bytes}").select("digest", "label")

    texts = valid_docs.select(
        xxhash64("text").alias("digest"), encode_utf8("text").alias("text")
    )
    table = (
        texts.join(broadcast(sampled), "digest").distinct().toArrow().sort_by("digest")
    )
    return table["text"].to_pylist(), table["label"].to_pylist()
