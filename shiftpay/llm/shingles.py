"""Build word shingle sets and count the shingles unique to each set.

Shingles and sets are identified by 64-bit hashes. A token is the hash of one shingle.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from shiftpay.llm.batches import (
    Batches,
    map_texts,
    run_bounds,
    slice_by_bytes,
    encode_utf8,
)
from shiftpay.llm.hashing import rolling_hashes
from shiftpay.toolkit.skew import shuffle_partitions

_SKETCH_TOKENS = 15
_TOKENS_PER_BUCKET = 1_500_000
_POSTING_SLICE_BYTES = 16 << 20
_SHARED_OWNER_ID = 0


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return a text's sorted, distinct tokens. A text with fewer than ``width`` words is one shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    tokens = np.sort(rolling_hashes(hashes, min(width, len(words)) or 1).view(np.int64))
    return tokens[run_bounds(tokens)[:-1]]


def set_id(tokens: np.ndarray) -> int:
    return xxh3_64_intdigest(tokens) - 2**63


def shingle_tokens(text: Column | str, width: int) -> Column:
    """Return each text's ``shingle_set`` as an array column."""
    return map_texts(
        lambda texts: [shingle_set(text, width) for text in texts],
        text,
        "array<bigint>",
    )


def shingle_summary(text: Column | str, width: int) -> Column:
    """Return a struct of ``set_id``, ``n_shingles`` and a bottom-k ``sketch`` of the tokens."""

    def summarize_texts(texts: list[bytes]) -> list[tuple]:
        token_sets = (shingle_set(text, width) for text in texts)
        return [
            (set_id(tokens), len(tokens), tokens[:_SKETCH_TOKENS])
            for tokens in token_sets
        ]

    return map_texts(
        summarize_texts,
        text,
        "struct<set_id: bigint, n_shingles: bigint, sketch: array<bigint>>",
    )


def count_private_tokens(
    docs: DataFrame, width: int, hash_fraction: float, total_tokens: int
) -> DataFrame:
    """Compute ``n_private``, a lower bound on the number of tokens unique to each ``set_id``.

    The bound is the exact count within the lowest ``hash_fraction`` of the hash range, minus
    occasional collisions. Tokens are truncated to 32 bits and shuffled to their buckets as packed
    postings. A token shared by several sets in a slice is emitted once, so frequent shingles do
    not cause bucket skew.
    """
    max_hash = min(math.ceil(hash_fraction * 2**64), 2**64) - 2**63 - 1
    num_partitions = shuffle_partitions(docs)
    num_buckets = num_partitions * max(
        1, math.ceil(total_tokens * hash_fraction / _TOKENS_PER_BUCKET / num_partitions)
    )

    def emit_postings(batches: Batches) -> Batches:
        for (texts,) in (batch.columns for batch in batches):
            for rows in slice_by_bytes(texts, _POSTING_SLICE_BYTES):
                token_sets = (shingle_set(text.as_py(), width) for text in texts[rows])
                tokens, owners = _build_postings(
                    {
                        set_id(hashes): hashes[hashes <= max_hash]
                        for hashes in token_sets
                    }
                )
                yield _pack_postings(
                    (tokens >> 32) % num_buckets, tokens.astype(np.int32), owners
                )

    def count_private_in_bucket(postings: pa.Table) -> pa.Table:
        _, owners = _resolve_token_owners(*_unpack_postings(postings))
        owners, counts = np.unique_counts(owners[owners != _SHARED_OWNER_ID])
        return pa.table(
            _pack_postings(owners % num_buckets, counts.astype(np.int32), owners)
        )

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        counts, owners = _unpack_postings(partial_counts)
        owners, owner_indices = np.unique_inverse(owners)
        return pa.table(
            {
                "set_id": owners,
                "n_private": np.bincount(owner_indices, counts).astype(np.int64),
            }
        )

    postings_schema = "bucket int, items binary, owners binary"
    df = docs.select(encode_utf8("text").alias("text")).mapInArrow(
        emit_postings, postings_schema
    )
    for step, schema in (
        (count_private_in_bucket, postings_schema),
        (sum_counts, "set_id bigint, n_private bigint"),
    ):
        df = (
            df.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(step, schema)
        )
    return df


def _build_postings(token_sets: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    owners = np.repeat(
        np.fromiter(token_sets, np.int64), list(map(len, token_sets.values()))
    )
    return _resolve_token_owners(np.concatenate(list(token_sets.values())), owners)


def _resolve_token_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token with its set ID, or ``_SHARED_OWNER_ID`` if several sets contain it."""
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    run_starts = run_bounds(tokens)[:-1]
    min_owners = np.minimum.reduceat(owners, run_starts)
    max_owners = np.maximum.reduceat(owners, run_starts)
    return tokens[run_starts], np.where(
        min_owners == max_owners, min_owners, _SHARED_OWNER_ID
    )


def _pack_postings(
    bucket_ids: np.ndarray, items: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, clustered by owner to improve shuffle compression."""
    order = np.argsort(bucket_ids << 32 | owners >> 32 & 0xFFFFFFFF)
    bounds = run_bounds(bucket_ids[order])
    packed_columns = {
        name: pa.array(
            [values[start:stop].tobytes() for start, stop in pairwise(bounds)],
            pa.binary(),
        )
        for name, values in (("items", items[order]), ("owners", owners[order]))
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32), **packed_columns}
    )


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    items, owners = (
        b"".join(postings[name].to_pylist()) for name in ("items", "owners")
    )
    return np.frombuffer(items, np.int32), np.frombuffer(owners, np.int64)
