"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

A whole corpus does not fit in one index, so it is sharded by content. Each window of
``min_length`` bytes is anchored at its smallest rolling hash (its minimizer), and consecutive
windows with the same anchor form a segment. Identical windows have the same anchor, so they land
in the same shard, where the index's matching statistics identify them.

Duplicate segments are indexed once, and segments with no possible match are skipped. A skewed
anchor with too many distinct segments, such as at the edge of a very common passage, is spread
across tasks by processing its segments recursively as a separate corpus with longer anchors.

Duplicate word passages are found the same way, using word hashes instead of bytes as symbols.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from shiftpay.llm.batches import (
    Batches,
    lengths_to_offsets,
    run_bounds,
    slice_by_bytes,
    encode_utf8,
)
from shiftpay.llm.documents import with_doc_key, materialize, with_results
from shiftpay.llm.hashing import iter_overlapping_blocks, rolling_hashes, sliding_minima
from shiftpay.llm.run_length_index import RunLengthIndex
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.skew import lookup_join, shuffle_partitions

SHARD_BYTES = 1 << 19

_VARIANT_KEY = ["anchor", "content"]
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_REFINEMENT = 20
_HASH_BYTES = 8
_BUNDLE_BYTES = 1 << 16


class _Window(NamedTuple):
    """The minimum match: ``length`` symbols of ``width`` bytes each, in the output of ``encode``."""

    length: int
    width: int = 1
    encode: Callable[[bytes], bytes] = bytes


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``spans``, the duplicate UTF-8 byte ranges to remove, and ``kept``, the remaining bytes.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs at another
    position, in the same text or any other row. All occurrences are removed, so duplicate rows
    keep no copy. Spans are maximal, sorted and exclusive of ``stop``; they may split a multi-byte
    character. Null texts are treated as empty. Extra columns and empty DataFrames follow the
    package conventions.

    If ``min_words`` is set, also add ``passages``: word-index spans covering every sequence of that
    many words that also occurs at another position. Words are split on any run of ASCII
    whitespace. Passages are reported regardless of their byte length and do not affect ``kept``.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    keyed_df = with_doc_key(docs)
    texts = keyed_df.select(col("doc").alias("key"), encode_utf8("text").alias("bytes"))
    marked_df = keyed_df.join(
        _find_duplicate_spans(texts, _Window(min_length), shard_bytes).toDF(
            "doc", "marks"
        ),
        "doc",
        "left",
    )
    remove_spans_udf = arrow_udf(_remove_spans, f"spans {_SPANS_SCHEMA}, kept binary")
    columns = {
        "cut": remove_spans_udf(
            encode_utf8(expr("if(marks IS NULL, null, text)")), "marks"
        )
    }
    kept_expr = "if(marks IS NULL, cast(coalesce(text, '') AS binary), cut.kept)"
    result_exprs = {"spans": "cut.spans", "kept": kept_expr}
    if min_words is not None:
        word_spans_df = _find_duplicate_spans(
            texts, _Window(min_words, _HASH_BYTES, _hash_words), shard_bytes
        )
        marked_df = marked_df.join(
            word_spans_df.toDF("doc", "word_marks"), "doc", "left"
        )
        columns["passages"] = arrow_udf(_build_merged_span_array, _SPANS_SCHEMA)(
            "word_marks"
        )
        result_exprs["passages"] = "passages"
    return with_results(docs, marked_df.withColumns(columns), **result_exprs)


def _hash_words(text: bytes) -> bytes:
    return b"".join(map(xxh3_64_digest, text.split()))


def _find_duplicate_spans(
    texts: DataFrame, window: _Window, shard_bytes: int
) -> DataFrame:
    """Return each ``key`` that has duplicates, with their possibly overlapping spans in symbol offsets."""
    repeats_df = _repeats(texts, window, max(1, window.length * 4 // 5), shard_bytes)
    span_expr = f"struct(int(start DIV {window.width}) AS start, int(stop DIV {window.width}) AS stop)"
    return summarize(repeats_df, ["key"], marks=f"collect_list({span_expr})")


def _repeats(
    texts: DataFrame, window: _Window, choices: int, shard_bytes: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``stop``) covering the duplicate windows in the encoded ``bytes``.

    Spans may overlap. Each window has ``choices`` candidate anchors. With only one, the anchor
    covers the whole window.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, stop int, anchor bigint, content bigint, periodic boolean"
    segments_df = _find_candidate_segments(
        materialize(
            texts.mapInArrow(partial(_segment_batches, window, choices), schema)
        )
    )
    variants_df = _deduplicate_segments(segments_df)
    segment_bytes_df = _fetch_segment_bytes(
        texts, variants_df.filter("load IS NOT NULL"), window
    )
    is_skewed = f"load > {shard_bytes} AND {choices} > 1"

    shards_df = segment_bytes_df.filter(f"NOT ({is_skewed})").repartition(
        shuffle_partitions(texts), "anchor"
    )
    spans_df = (
        shards_df.select(*_VARIANT_KEY, "bytes")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_shard_duplicates, window, shard_bytes),
            "anchor bigint, content bigint, start int, stop int",
        )
    )
    spans_df = spans_df.union(
        variants_df.filter("copies > 1").selectExpr(*_VARIANT_KEY, "0", "n_bytes")
    )
    if not variants_df.filter(is_skewed).isEmpty():
        skewed_df = segment_bytes_df.filter(is_skewed).select(
            struct(*_VARIANT_KEY).alias("key"), "bytes"
        )
        refined_spans_df = _repeats(
            skewed_df,
            window._replace(encode=bytes),
            max(1, choices // _REFINEMENT),
            shard_bytes,
        )
        spans_df = spans_df.union(refined_spans_df.select("key.*", "start", "stop"))

    locations_df = segments_df.selectExpr("key", "start AS offset", *_VARIANT_KEY)
    return lookup_join(
        locations_df, materialize(spans_df), _VARIANT_KEY, "inner"
    ).selectExpr("key", "offset + start AS start", "offset + stop AS stop")


def _find_candidate_segments(segments_df: DataFrame) -> DataFrame:
    """Return the segments that may contain a duplicate, with their ``n_bytes`` and ``load``.

    ``load`` is the total byte size of the anchor's distinct segments. It is null if there is only
    one and it cannot match itself.
    """
    sized_df = extend(segments_df, n_bytes="stop - start")
    distinct_df = summarize(
        sized_df, [*_VARIANT_KEY, "n_bytes", "periodic"], copies="count(*)"
    )
    load_expr = "if(count(*) > 1 OR any(periodic), sum(n_bytes), null)"
    anchor_stats_df = summarize(
        distinct_df, ["anchor"], uses="sum(copies)", load=load_expr
    )
    candidates_df = lookup_join(
        sized_df,
        anchor_stats_df.filter("uses > 1 OR load IS NOT NULL"),
        ["anchor"],
        "inner",
    )
    return materialize(
        candidates_df.select("key", "start", *_VARIANT_KEY, "n_bytes", "load")
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Return each distinct segment with its occurrence count (``copies``) and one location (``place``)."""
    keys = [*_VARIANT_KEY, "n_bytes", "load"]
    return materialize(
        summarize(segments_df, keys, copies="count(*)", place="min(struct(key, start))")
    )


def _fetch_segment_bytes(
    texts: DataFrame, variants_df: DataFrame, window: _Window
) -> DataFrame:
    """Fetch the encoded ``bytes`` of each distinct segment from its source text."""
    collect_expr = "collect_list(struct(anchor, content, load, start, n_bytes))"
    requests_df = summarize(
        variants_df.select("*", "place.*"), ["key"], wanted=collect_expr
    )
    sources_df = (
        texts.join(requests_df, "key").dropDuplicates(["key"]).select("bytes", "wanted")
    )
    schema = "anchor bigint, content bigint, load bigint, bytes binary"
    return materialize(
        sources_df.mapInArrow(partial(_extract_segment_bytes, window), schema)
    )


def _segment_batches(window: _Window, choices: int, batches: Batches) -> Batches:
    column_names = ["key", "start", "stop", *_VARIANT_KEY, "periodic"]
    for keys, texts in (batch.columns for batch in batches):
        for rows in slice_by_bytes(texts):
            segment_chunks = [
                (rows.start + chunk.start + text_indices, *columns)
                for chunk in slice_by_bytes(texts[rows], _BUNDLE_BYTES)
                for text_indices, *columns in _segment_texts(
                    texts[rows][chunk].to_pylist(), window, choices
                )
            ]
            if segment_chunks:
                text_indices, *columns = map(
                    np.concatenate, zip(*segment_chunks, strict=True)
                )
                yield pa.record_batch([keys.take(text_indices), *columns], column_names)


def _segment_texts(
    texts: list[bytes], window: _Window, choices: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the segments' text indices, starts, stops, anchors, content hashes and periodicity flags.

    Each window belongs to exactly one segment. Texts are concatenated for hashing, and windows
    that cross a text boundary are dropped.
    """
    min_length, width = window.length, window.width
    shared_slice = slice((choices - 1) * width, min_length * width)
    encoded = list(map(window.encode, texts))
    text = b"".join(encoded)
    text_offsets = lengths_to_offsets(list(map(len, encoded))) // width
    start_limits = np.maximum(text_offsets[1:] - min_length + 1, text_offsets[:-1])
    for offset, block in iter_overlapping_blocks(
        np.frombuffer(text, f"u{width}"), min_length
    ):
        anchors = sliding_minima(
            rolling_hashes(block, min_length - choices + 1), choices
        ).view(np.int64)
        text_bounds = np.clip(
            np.append(text_offsets, start_limits) - offset, 0, len(anchors)
        )
        bounds = np.union1d(run_bounds(anchors), text_bounds)
        # Periodic text has the same anchor throughout, so split long runs to bound the segment size.
        long_runs = np.flatnonzero(np.diff(bounds) > choices)
        if len(long_runs):
            split_points = [
                np.arange(bounds[run], bounds[run + 1], choices) for run in long_runs
            ]
            bounds = np.union1d(bounds, np.concatenate(split_points))
        text_indices = np.searchsorted(text_offsets, offset + bounds[:-1], "right") - 1
        in_text = offset + bounds[:-1] < start_limits[text_indices]
        text_indices = text_indices[in_text]
        run_starts = bounds[:-1][in_text]
        run_stops = bounds[1:][in_text]
        starts = (offset + run_starts) * width
        stops = (offset + run_stops + min_length - 1) * width
        segments = list(
            map(text.__getitem__, map(slice, starts.tolist(), stops.tolist()))
        )
        content_hashes = np.fromiter(map(xxh3_64_intdigest, segments), np.uint64).view(
            np.int64
        )
        # If two windows in a segment are equal, the bytes shared by all its windows occur again.
        is_periodic = np.array(
            [
                segment.rfind(segment[shared_slice]) > shared_slice.start
                for segment in segments
            ]
        )
        spans = np.int32([starts, stops] - text_offsets[text_indices] * width)
        yield text_indices, *spans, anchors[run_starts], content_hashes, is_periodic


def _extract_segment_bytes(window: _Window, batches: Batches) -> Batches:
    for texts, requests in (batch.columns for batch in batches):
        for rows in slice_by_bytes(texts):
            *columns, starts, lengths = requests[rows].flatten().flatten()
            sources = list(map(window.encode, texts[rows].to_pylist()))
            text_indices = requests[rows].value_parent_indices()
            locations = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (text_indices, starts, lengths)
                ),
                strict=True,
            )
            segments = pa.array(
                [
                    sources[index][start : start + length]
                    for index, start, length in locations
                ]
            )
            yield pa.record_batch(
                [*columns, segments], [*_VARIANT_KEY, "load", "bytes"]
            )


def _find_shard_duplicates(
    window: _Window, shard_bytes: int, batches: Batches
) -> Batches:
    """Index each shard and yield the spans covered by matches of at least ``window.length`` symbols."""
    for shard in _iter_shards(batches, shard_bytes):
        *variant_keys, segments = zip(*shard, strict=True)
        index = RunLengthIndex(list(segments), window.width)
        is_duplicate = index.matching_statistics() >= window.length
        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(index.starts, run_starts, "right") - 1
        spans = (
            np.int32(
                [run_starts, run_stops - 1 + window.length]
                - index.starts[segment_indices]
            )
            * window.width
        )
        yield pa.record_batch(
            [*np.array(variant_keys)[:, segment_indices], *spans],
            [*_VARIANT_KEY, "start", "stop"],
        )


def _iter_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Group rows sorted by anchor into shards, never splitting an anchor across shards."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    shard, size_bytes = [], 0
    for _, anchor_rows in groupby(rows, itemgetter(0)):
        for row in anchor_rows:
            shard.append(row)
            size_bytes += len(row[2])
        if size_bytes >= shard_bytes:
            yield shard
            shard, size_bytes = [], 0
    if shard:
        yield shard


def _remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
    """Merge each text's duplicate spans and concatenate the bytes outside them."""
    results = [([], b"")] * len(texts)
    for row in np.flatnonzero(marks.is_valid()):
        starts, stops = _merge_spans(marks[row])
        remaining_bytes = b"".join(
            map(
                texts[row].as_py().__getitem__, map(slice, [0, *stops], [*starts, None])
            )
        )
        results[row] = list(zip(starts, stops, strict=True)), remaining_bytes
    return pa.array(
        results, pa.struct({"spans": _ARROW_SPANS_TYPE, "kept": pa.binary()})
    )


def _build_merged_span_array(marks: pa.Array) -> pa.Array:
    spans = [
        list(zip(*_merge_spans(row), strict=True)) if row.is_valid else []
        for row in marks
    ]
    return pa.array(spans, _ARROW_SPANS_TYPE)


def _merge_spans(marks: pa.ListScalar) -> tuple[list[int], list[int]]:
    """Merge one text's overlapping or adjacent spans and return their starts and stops."""
    starts, stops = (np.sort(column.to_numpy()) for column in marks.values.flatten())
    gaps = starts[1:] > stops[:-1]
    return starts[np.append(True, gaps)].tolist(), stops[np.append(gaps, True)].tolist()
