"""Document fingerprinting with the winnowing algorithm.

Every k-gram of ``kgram_size`` characters is hashed, and the minimum of each ``window_size``
consecutive hashes is kept with its position, taking the rightmost on ties (Schleimer, Wilkerson and
Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). Two texts with a common
substring of ``kgram_size + window_size - 1`` characters are guaranteed to share a hash from it, and
common substrings shorter than ``kgram_size`` are ignored. The column functions need no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    concat_ws,
    element_at,
    lit,
    size,
    struct,
    transform,
    try_divide,
    zip_with,
)

from shiftpay.llm.batches import decoded, map_texts, run_bounds
from shiftpay.llm.hashing import (
    iter_overlapping_blocks,
    code_points,
    rolling_hashes,
    sliding_minima,
)

KGRAM_SIZE = 16
WINDOW = 35

_POSITION_MASK = np.uint64(2**32 - 1)


def fingerprint(
    text: Column | str, kgram_size: int = KGRAM_SIZE, window_size: int = WINDOW
) -> Column:
    """Return a struct of ``hashes`` and their ``positions`` in code points, for a text of any length.

    A text shorter than one window yields its minimum hash, and one shorter than ``kgram_size`` is
    hashed whole. Null and empty texts yield empty arrays. Fingerprints are deterministic and do
    not depend on other rows or columns.
    """
    if min(kgram_size, window_size) < 1:
        raise ValueError("gram and window must be positive")

    def winnow_batch(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [winnow(decoded(text), kgram_size, window_size) for text in texts]

    schema = "struct<hashes: array<bigint>, positions: array<int>>"
    return map_texts(winnow_batch, text, schema, share_worker=True)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    num_shared = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(num_shared, size(array_union(left["hashes"], right["hashes"]))),
        lit(1.0),
    )


def match_positions(left: Column, right: Column) -> Column:
    """Return each shared hash's first occurrence in ``left`` (``position``) and ``right`` (``other_position``)."""

    def get_position(side: Column, value: Column) -> Column:
        return element_at(
            side["positions"], array_position(side["hashes"], value).cast("int")
        )

    def build_match(value: Column) -> Column:
        return struct(
            get_position(left, value).alias("position"),
            get_position(right, value).alias("other_position"),
        )

    return transform(array_intersect(left["hashes"], right["hashes"]), build_match)


def format_fingerprint(column: Column) -> Column:
    """Format a fingerprint column as comma-separated ``position:hash`` entries."""
    entries = zip_with(
        column["positions"],
        column["hashes"],
        lambda position, value: concat_ws(":", position, F.hex(value)),
    )
    return array_join(entries, ",")


def winnow(
    text: str, kgram_size: int = KGRAM_SIZE, window_size: int = WINDOW
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes of one text and their positions, ordered by position."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    kgram_size = min(kgram_size, len(text))
    window_size = min(window_size, len(text) - kgram_size + 1)
    hash_blocks, position_blocks = [], []
    for offset, block in iter_overlapping_blocks(
        code_points(text), kgram_size + window_size - 1
    ):
        hashes = rolling_hashes(block, kgram_size)
        # Compare hashes by their upper 32 bits. Inverted positions in the lower bits pick the rightmost on ties.
        minima = sliding_minima(
            (hashes | _POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64),
            window_size,
        )
        selected = (~minima[run_bounds(minima)[:-1]] & _POSITION_MASK).astype(np.int32)
        hash_blocks.append(hashes[selected])
        position_blocks.append(selected + offset)
    positions = np.concatenate(position_blocks)
    unique_indices = run_bounds(positions)[:-1]
    return (
        np.concatenate(hash_blocks).view(np.int64)[unique_indices],
        positions[unique_indices],
    )
