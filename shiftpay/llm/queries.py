"""Queries that take ``(spark, data_dir)`` and run one operator over a data directory.

The directory contains ``documents`` and, where required, ``labels`` and ``benchmark``. Tokenizer
files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, size, xxhash64

from shiftpay.llm.decontamination import find_contamination
from shiftpay.llm.documents import load_table
from shiftpay.llm.jaccard import link_near_duplicates
from shiftpay.llm.language import fit_language_model, identify_languages
from shiftpay.llm.line_dedup import dedup_lines
from shiftpay.llm.piece_model import PieceModel
from shiftpay.llm.pii import find_pii, fit_span_model
from shiftpay.llm.pii_candidates import KINDS
from shiftpay.llm.pii_examples import generate_synthetic_examples
from shiftpay.llm.sentence_pieces import decode, encode
from shiftpay.llm.substring_dedup import remove_repeats
from shiftpay.llm.token_counts import count_tokens
from shiftpay.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

CONTEXT_TOKENS = 1024
PASSAGE_WORDS = 51
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_N_BYTES = "cast(coalesce(octet_length(text), 0) AS bigint) AS n_bytes"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    linked = link_near_duplicates(load_table(spark, data_dir, "documents"))
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, of=4)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching item IDs."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "n_matched_words", "item_ids"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = load_table(spark, data_dir, "documents")
    with_counts = count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return with_counts.selectExpr(
        "doc_id", _N_BYTES, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus a serialised list of all spans."""

    def serialise_spans(spans: str) -> str:
        by_kind = ", ".join(
            f"filter({spans}, span -> span.kind = '{kind}')" for kind in KINDS
        )
        entry_sql = "concat_ws(':', span.kind, span.start, span.stop)"
        return f"array_join(transform(concat({by_kind}), span -> {entry_sql}), ',')"

    with_spans = find_pii(
        load_table(spark, data_dir, "documents"),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    return with_spans.withColumn(
        "base", expr("filter(spans, span -> span.base)")
    ).selectExpr(
        "doc_id",
        *(
            f"cast(size(filter(base, span -> span.kind = '{kind}')) AS bigint) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({serialise_spans('base')}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on long duplicate substrings and a digest of the remaining text.

    ``n_repeated_words`` covers all repeated passages of over 50 words, even those too short to remove.
    """
    return remove_repeats(
        load_table(spark, data_dir, "documents"), min_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        _N_BYTES,
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "cast(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (total, span) -> total + span.stop - span.start) AS n_repeated_words",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line sequences from each document that already appeared earlier in the corpus."""
    deduplicated = dedup_lines(load_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_lines_removed", "n_chunks_removed", "text"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token IDs and whether they round-trip to the original text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = load_table(spark, data_dir, "documents")
    encoded = encode(
        docs.selectExpr("doc_id", "text", "xxhash64(coalesce(text, '')) AS text_hash"),
        model,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (xxhash64(decode("token_ids", model)) == encoded.text_hash).alias("round_trip"),
        "token_ids",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    scored = score_toxicity(
        load_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third for evaluation."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(docs, labels.filter(~in_fold(1, of=3)))


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null IDs belong to no fold."""
    return expr(f"crc32(cast(cast(doc_id AS string) AS binary)) % {of} <=> {fold}")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
