"""Helpers for loading corpus tables and joining results back to their source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shiftpay.toolkit.scratch import save, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return the documents as ``doc`` and ``text``, with other columns renamed to avoid collisions.

    ``doc`` is a non-null join key that sorts by ``doc_id`` and distinguishes different texts
    with the same ID. ``with_results`` restores the original columns.
    """
    # Stored keys have nullable fields. Match that type, or joins would cast and lose their partitioning.
    key_type = f"struct<doc_id: {dict(docs.dtypes)['doc_id']}, text_hash: bigint>"
    renamed_docs = docs.toDF(*_get_internal_names(docs))
    return renamed_docs.selectExpr(
        f"cast((doc_id, xxhash64(text)) AS {key_type}) AS doc", "*"
    ).drop("doc_id")


def with_results(docs: DataFrame, rows: DataFrame, /, **result_exprs: str) -> DataFrame:
    """Select the columns of ``docs`` and the named results from ``rows``, derived from ``with_doc_key(docs)``."""
    sources = [
        "doc.doc_id" if name == "doc_id" else name for name in _get_internal_names(docs)
    ]
    columns = [
        (name, result_exprs.pop(name.lower(), source))
        for name, source in zip(docs.columns, sources, strict=True)
    ]
    return rows.select(
        *(expr(sql).alias(name) for name, sql in [*columns, *result_exprs.items()])
    )


def get_internal_name(docs: DataFrame, name: str) -> str:
    """Return the internal name of a passthrough column in ``with_doc_key(docs)``."""
    return _get_internal_names(docs)[docs.columns.index(name)]


def _get_internal_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"_other_{i}"
        for i, name in enumerate(docs.columns)
    ]


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows``, by default to the shared checkpoint directory, and delete upstream shuffle files.

    Spark would otherwise keep those files, often a copy of the whole corpus, until garbage collection.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return save(rows, path or new_scratch_path(spark, "table"))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
