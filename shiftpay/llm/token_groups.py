"""Task-local probe selection, candidate pruning and exact matching for one group of the token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from shiftpay.llm.batches import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)

_QUERY_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2048


class TokenSets:
    """An Arrow list of (``set_id``, ``copies``, ``tokens``) as NumPy arrays, with the tokens flattened."""

    def __init__(self, records: pa.ListScalar) -> None:
        ids, copies, tokens = map(records.values.field, ("set_id", "copies", "tokens"))
        self.ids = ids.to_numpy()
        self.copies = copies.to_numpy()
        self.tokens = flatten_lists(tokens)
        self.sizes = tokens.value_lengths().to_numpy().astype(np.int64)
        self.owners = np.repeat(np.arange(len(self.ids)), self.sizes)

    def within(self, sorted_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token also in ``sorted_tokens``, return its set index and its position in that array."""
        positions = np.searchsorted(sorted_tokens, self.tokens)
        found = sorted_tokens.take(positions, mode="clip") == self.tokens
        return self.owners[found], positions[found]


class TokenSetGroup:
    """Token sets and their sorted ``union``. Two sets match at a Jaccard similarity of at least ``threshold_pct``."""

    def __init__(
        self, members: pa.ListScalar, union: pa.ListScalar, threshold_pct: int
    ) -> None:
        self.members = TokenSets(members)
        self._union = union.values.to_numpy()
        self._percent = threshold_pct

    def links(self, queries: TokenSets) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate query indices, each with a boolean query-by-member match matrix.

        A query's overlap with the union is an upper bound on its overlap with any member, so exact
        overlaps are computed only for queries whose bound reaches the threshold.
        """
        query_indices, columns = queries.within(self._union)
        upper_bounds = np.bincount(query_indices, minlength=len(queries.ids))
        scaled_min_overlaps = self._percent * np.maximum(
            queries.sizes, self.members.sizes.min()
        )
        candidates = np.flatnonzero(100 * upper_bounds >= scaled_min_overlaps)
        offsets = lengths_to_offsets(upper_bounds)
        for start in range(0, len(candidates), _QUERY_BATCH_SIZE):
            batch = candidates[start : start + _QUERY_BATCH_SIZE]
            overlaps = self._overlaps(
                upper_bounds[batch],
                columns[concat_ranges(offsets[batch], upper_bounds[batch])],
            )
            size_sums = queries.sizes[batch, None] + self.members.sizes
            yield batch, (100 + self._percent) * overlaps >= self._percent * size_sums

    def search(
        self, queries: TokenSets | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match ``queries`` against the members, or self-join the members if ``queries`` is None.

        Return the ID of every set with a match, the representative of its connected component,
        and the number of documents it matches. The list of pairs is never materialized.
        """
        members = self.members
        query_sets = queries or self.members
        roots = np.arange(len(members.ids))
        first_matches = np.zeros(len(query_sets.ids), np.int64)
        member_counts = np.zeros_like(roots)
        query_counts = np.zeros_like(first_matches)
        for batch, matches in self.links(query_sets):
            query_counts[batch] = matches @ members.copies
            member_counts += (matches * query_sets.copies[batch, None]).sum(axis=0)
            first_matches[batch] = matches.argmax(axis=1)
            for row in matches[
                (matches & (roots != roots[first_matches[batch], None])).any(axis=1)
            ]:
                merge_mask = np.zeros(len(roots), bool)
                merge_mask[roots[row]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        if queries is None:
            ids = members.ids
            counts = member_counts - members.copies
        else:
            ids = np.append(members.ids, query_sets.ids)
            counts = np.append(member_counts, query_counts)
            roots = np.append(roots, roots[first_matches])
        return ids[counts > 0], members.ids[roots[counts > 0]], counts[counts > 0]

    def _overlaps(self, counts: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute exact overlaps by matrix multiplication. ``counts`` is the number of ``columns`` per query."""
        unique_columns, inverse = np.unique_inverse(columns)
        column_map = np.full(len(self._union), -1)
        column_map[unique_columns] = np.arange(len(unique_columns))
        query_coords = np.repeat(np.arange(len(counts)), counts), inverse
        member_coords = self.members.owners, column_map[self._columns]
        overlaps = np.zeros((len(counts), len(self.members.ids)), np.int64)
        for start in range(0, len(unique_columns), _COLUMN_BATCH_SIZE):
            bounds = start, min(start + _COLUMN_BATCH_SIZE, len(unique_columns))
            overlaps += (
                _build_incidence_matrix(*query_coords, *bounds)
                @ _build_incidence_matrix(*member_coords, *bounds).T
            ).astype(np.int64)
        return overlaps

    @cached_property
    def _columns(self) -> np.ndarray:
        return np.searchsorted(self._union, self.members.tokens)


def select_probe_tokens(
    members: TokenSets, shared_tokens: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the prefix-filter tokens for finding matches in other groups, with the member indices for each.

    ``shared_tokens`` holds the group's tokens that also occur in other groups, rarest first; all its
    other tokens rank as rarer still. Two matching sets must have a common token in their prefixes.
    A set's prefix is its rarest tokens: as many as it can leave unmatched, plus one.
    """
    order = np.argsort(shared_tokens)
    member_indices, positions = members.within(shared_tokens[order])
    ranks = np.sort(member_indices * len(shared_tokens) + order[positions]) % len(
        shared_tokens
    )
    shared_counts = np.bincount(member_indices, minlength=len(members.ids))
    min_overlaps = -(-threshold_pct * members.sizes // 100)
    prefix_indices = concat_ranges(
        lengths_to_offsets(shared_counts)[:-1],
        np.maximum(shared_counts - min_overlaps + 1, 0),
    )
    prefix_indices = prefix_indices[np.argsort(ranks[prefix_indices], kind="stable")]
    bounds = run_bounds(ranks[prefix_indices])
    return shared_tokens[ranks[prefix_indices[bounds[:-1]]]], to_list_array(
        bounds, member_indices[prefix_indices].astype(np.int32)
    )


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Build columns ``start:stop`` of a matrix with ones at the given coordinates, which must be sorted by row."""
    matrix = np.zeros((rows[-1] + 1, stop - start), np.float32)
    in_range = (start <= columns) & (columns < stop)
    matrix[rows[in_range], columns[in_range] - start] = 1
    return matrix
