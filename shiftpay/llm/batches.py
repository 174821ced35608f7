"""Utilities for running NumPy code on size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8, substituting replacement characters for invalid bytes."""
    return text.decode(errors="replace")


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each. A longer text is never split."""
    lengths = pc.binary_length(texts).to_numpy()
    bounds = run_bounds((np.cumsum(lengths) - lengths) // target_bytes)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def map_texts(
    func: Callable[[list[bytes]], Sequence],
    text: Column | str,
    schema: str,
    share_worker: bool = False,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list of texts and returns one ``schema`` value per text.

    By default, results are emitted per slice and Spark starts one worker per UDF column. With
    ``share_worker``, results are emitted per batch and all such columns in a task share one worker.
    """
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.array(func(texts[row_slice].to_pylist()), arrow_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(list(map_slices([texts])), arrow_type).combine_chunks()

    return arrow_udf(map_batch if share_worker else map_slices, return_type)(
        encode_utf8(text)
    )


def release_memory() -> None:
    """Release unused Arrow pool memory left by earlier tasks, since workers are reused across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy()
