"""Training corpus pipeline: clean, deduplicate, decontaminate and tokenize raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. It takes the previous stage's output and, if
needed, reads ``labels`` or ``benchmark`` from the data directory ``sf_dir``. Every stage but the last
preserves its input schema, including extra columns. Nulls in any column and empty texts pass
through, duplicate rows are removed in the near-duplicate stage, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.llm.decontamination import drop_contaminated
from shiftpay.llm.documents import load_table, materialize
from shiftpay.llm.jaccard import drop_near_duplicates
from shiftpay.llm.line_dedup import drop_repeated_lines
from shiftpay.llm.piece_model import PieceModel
from shiftpay.llm.queries import (
    PIECE_MODEL,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from shiftpay.llm.sentence_pieces import encode
from shiftpay.llm.toxicity import drop_toxic
from shiftpay.toolkit.scratch import new_scratch_path, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line sequences seen earlier in the corpus, and drop documents left empty as a result."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing its text with ``token_ids``."""
    return encode(docs, PieceModel(resolve_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet, and its intermediate tables are cleaned up.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs
