"""Vectorized rolling hashes and sliding-window minima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_INVERSE_BASE = pow(_BASE, -1, 2**64)

BLOCK_SYMBOLS = 1 << 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each window of ``length`` symbols.

    Uses the Karp-Rabin hash, computed for all positions at once as a difference of prefix sums.
    """
    n_windows = max(len(symbols) - length + 1, 0)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _compute_powers(_BASE, len(symbols)), out=prefix_sums[1:])
    hashes = (prefix_sums[length:] - prefix_sums[:n_windows]) * _compute_powers(
        _INVERSE_BASE, n_windows
    ) + np.uint64(length)
    for multiplier in _MIXERS:
        hashes ^= hashes >> 31
        hashes *= np.uint64(multiplier)
    return hashes


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def ngram_hashes(symbols: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes for each n from 1 to ``max_length``. Their high bits are well mixed."""
    hashes = np.full(len(symbols) + 1, _MIXERS[0], np.uint64)
    for shift in range(max_length):
        hashes = (hashes[:-1] ^ symbols[shift:]) * np.uint64(_BASE)
        yield hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def iter_overlapping_blocks(
    symbols: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield offsets and bounded blocks, overlapping so each window of ``width`` lies in exactly one block."""
    for offset in range(0, len(symbols) - width + 1, BLOCK_SYMBOLS):
        yield offset, symbols[offset : offset + BLOCK_SYMBOLS + width - 1]
