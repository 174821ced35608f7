"""A run-length compressed Burrows-Wheeler transform (BWT) index of one text shard.

The index stores one entry per BWT run, using suffix array samples at both ends of the run
(Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs
bounded space", 2020). Matching statistics are computed in a right-to-left streaming pass, and the
samples are only needed at run boundaries (Boucher et al., "PHONI", 2021).
"""

from __future__ import annotations

import numpy as np

from shiftpay.llm.batches import lengths_to_offsets, run_bounds

# Sentinel bytes that never occur in valid UTF-8.
_SEPARATOR, _TERMINATOR = b"\xff", b"\xfe"
_WORD_BYTES = 8


class RunLengthIndex:
    """An index over segments of UTF-8 text, or of 64-bit hashes if the symbol ``width`` is 8 bytes.

    Positions and lengths are measured in symbols. Segment ``n`` starts at position ``starts[n]``.
    """

    def __init__(self, segments: list[bytes], width: int = 1) -> None:
        text = (_SEPARATOR * width).join([*segments, _TERMINATOR * width])
        self._lengths = np.array(
            [len(segment) // width for segment in segments], np.int64
        )
        self.starts = lengths_to_offsets(self._lengths + 1)
        sort_keys = _pack_sort_keys(text, width)
        suffix_array, ranks = _build_suffix_array(sort_keys, width)
        self._end_rows = ranks[self.starts[1:] - 1]

        bwt = np.frombuffer(text, f">u{width}")[suffix_array - 1]
        bounds = run_bounds(bwt)
        self._first_rows = bounds[:-1]
        self._last_rows = bounds[1:] - 1
        first_samples = suffix_array[self._first_rows]
        last_samples = suffix_array[self._last_rows]

        # The LF mapping shifts each run by a constant offset and orders the runs by symbol.
        lf_order = np.argsort(bwt[self._first_rows], kind="stable")
        self._moves = np.empty(self.runs, np.int64)
        self._moves[lf_order] = (
            lengths_to_offsets(np.diff(bounds)[lf_order])[:-1]
            - self._first_rows[lf_order]
        )
        prev_runs, next_runs = lf_order[:-1], lf_order[1:]
        boundary_lcp = _common_prefix_lengths(
            sort_keys, last_samples[prev_runs] - 1, first_samples[next_runs] - 1, width
        )
        self._match_above, self._match_below = np.zeros((2, self.runs), np.int64)
        self._match_above[next_runs] = self._match_below[prev_runs] = boundary_lcp

    @property
    def runs(self) -> int:
        return len(self._first_rows)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        This is the longest common prefix (LCP) with an adjacent suffix in sorted order. Within a
        run, the LF mapping preserves both neighbours and each LCP grows by one; at a run boundary
        the neighbour changes. Matches never extend past the end of a segment. The computation is
        vectorised across segments.
        """
        longest_first = np.argsort(-self._lengths, kind="stable")
        rows = self._end_rows[longest_first]
        ends = self.starts[1:][longest_first] - 1
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        match_lengths = np.zeros(self.starts[-1], np.int32)
        row_to_run = np.repeat(
            np.arange(self.runs, dtype=np.int32), self._last_rows - self._first_rows + 1
        )
        active_counts = len(rows) - np.cumsum(np.bincount(self._lengths))[:-1]
        for step, count in enumerate(active_counts.tolist(), start=1):
            rows = rows[:count]
            lcp_above = lcp_above[:count] + 1
            lcp_below = lcp_below[:count] + 1
            runs = row_to_run[rows].astype(np.int64)
            np.minimum(
                lcp_above,
                self._match_above[runs],
                out=lcp_above,
                where=rows == self._first_rows[runs],
            )
            np.minimum(
                lcp_below,
                self._match_below[runs],
                out=lcp_below,
                where=rows == self._last_rows[runs],
            )
            match_lengths[ends[:count] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._moves[runs]
        return match_lengths


def _pack_sort_keys(text: bytes, width: int) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64 that preserves lexicographic order."""
    return np.ndarray(
        len(text) // width, ">u8", text + bytes(_WORD_BYTES), strides=width
    ).astype(np.uint64)


def _build_suffix_array(
    sort_keys: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    size = len(sort_keys)
    ranks = np.empty(size, np.int32)
    tied_rows = np.arange(size)
    positions = np.arange(size)
    keys = sort_keys
    prefix_length = _WORD_BYTES // width
    while len(tied_rows):
        keys, order = _sort_with_indices(keys)
        positions = positions[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = group_ranks = np.maximum.accumulate(
            tied_rows * is_group_start[:-1]
        )
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied_rows = tied_rows[still_tied]
        positions = positions[still_tied]
        keys = group_ranks[still_tied] * size + ranks[prefix_length:][positions]
        prefix_length *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return suffix_array, ranks


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices, packing both into an int64 for speed if they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys.view(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _common_prefix_lengths(
    sort_keys: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return the longest common prefix length, in symbols, for each pair of distinct positions."""
    lengths = np.zeros(len(left), np.int64)
    diff_bits = sort_keys[left] ^ sort_keys[right]
    matching = np.flatnonzero(diff_bits == 0)
    while len(matching):
        lengths[matching] = offset = lengths[matching[0]] + _WORD_BYTES // width
        diff_bits[matching] = (
            sort_keys[left[matching] + offset] ^ sort_keys[right[matching] + offset]
        )
        matching = matching[diff_bits[matching] == 0]
    for trailing_bytes in range(width, _WORD_BYTES, width):
        lengths += diff_bits < 256**trailing_bytes
    return lengths
