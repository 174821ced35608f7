"""SentencePiece vocabulary, merge ranks and word splitting used by the token lattice."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shiftpay.llm.batches import decoded, lengths_to_offsets
from shiftpay.llm.hashing import code_points

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_PAIR_BITS = 20

# A merge is identified by the rank and end offset of the resulting piece.
Merge = tuple[int, int]


class PieceModel:
    """A BPE model with byte fallback. SentencePiece is only used to load the model and normalise text."""

    def __init__(self, model_file: str) -> None:
        self._processor = processor = SentencePieceProcessor(model_file=model_file)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(normal_ids))
        if not all(processor.is_byte(self._byte_ids)) or np.any(scores % 1):
            raise ValueError("only BPE models with byte fallback are supported")
        self.id_type = np.min_scalar_type(len(processor))
        self.unknown_id = processor.unk_id()
        self.adds_prefix = processor.normalize("a").startswith(SPACE)
        self._ids = dict(
            zip(processor.id_to_piece(normal_ids), normal_ids, strict=True)
        )
        self._ranks = dict(
            zip(
                self._ids,
                np.unique_inverse(-scores).inverse_indices.tolist(),
                strict=True,
            )
        )

        # Hash collisions between character pairs are harmless: they only produce longer words.
        bigrams = np.array(
            [*{pair for piece in self._ids for pair in pairwise(map(ord, piece))}]
        )
        self._has_neighbours = (
            np.bincount(bigrams.ravel(), minlength=bigrams.max() + 2) > 0
        )
        self._may_join = np.zeros(1 << _PAIR_BITS, bool)
        self._may_join[_pair_slots(*bigrams.T.astype(np.uint32))] = True

    def pieces(self) -> Iterator[tuple[str, int, list[Merge]]]:
        """Yield every piece the encoder can produce, with its token ID and merge sequence."""
        for piece, token_id in self._ids.items():
            ids, merges = self.merge(piece)
            if merges != sorted(merges):
                raise ValueError(
                    f"the piece {piece!r} ranks before one of its own parts"
                )
            if ids == [token_id]:
                yield piece, token_id, merges

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token ID."""
        surfaces = [b""] * len(self._processor)
        surfaces[self.unknown_id] = self._processor.decode([self.unknown_id]).encode()
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte])
        for piece, token_id in self._ids.items():
            surfaces[token_id] = piece.replace(SPACE, " ").encode()
        return surfaces

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split texts, returning the words and the word count per text.

        Splits occur only between characters that are never adjacent in a piece, so each word can
        be encoded independently.
        """
        normalised = [self._processor.normalize(decoded(text)) for text in texts]
        joined_text = "".join(normalised)
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        symbols = code_points(joined_text)
        has_neighbours = self._has_neighbours.take(symbols, mode="clip")
        may_join = self._may_join.take(_pair_slots(symbols[:-1], symbols[1:]))
        is_boundary = np.ones(len(joined_text) + 1, bool)
        is_boundary[1:-1] = ~(may_join & has_neighbours[:-1] & has_neighbours[1:])
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        data = np.frombuffer(f"{joined_text} ".encode(), np.uint8)
        offsets = np.flatnonzero(data & 0xC0 != 0x80)[bounds].astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, (offsets, data))]
        )
        return words, np.diff(np.searchsorted(bounds, text_offsets))

    def merge(self, word: str) -> tuple[list[int], list[Merge]]:
        """Encode a word by repeatedly merging the best-ranked pair, choosing the leftmost on ties."""
        stops = list(range(1, len(word) + 2))
        starts = list(range(-1, len(word)))
        heap, merges = [], []

        def push_candidate(middle: int) -> None:
            if 0 < middle < len(word):
                rank = self._ranks.get(word[starts[middle] : stops[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, starts[middle], middle, stops[middle]))

        for middle in range(len(word)):
            push_candidate(middle)
        while heap:
            rank, start, middle, stop = heapq.heappop(heap)
            if stops[start] == middle and stops[middle] == stop:
                stops[start], starts[stop], stops[middle] = stop, start, 0
                merges.append((rank, stop))
                push_candidate(start)
                push_candidate(stop)
        symbols = (word[start:stop] for start, stop in enumerate(stops[:-1]) if stop)
        return [
            token_id for symbol in symbols for token_id in self._ids_of(symbol)
        ], merges

    def _ids_of(self, symbol: str) -> list[int]:
        if symbol in self._ids:
            return [self._ids[symbol]]
        return [self._byte_ids[byte] for byte in symbol.encode()]


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * 1021 + second) & ((1 << _PAIR_BITS) - 1)
