"""Gradient-boosted symmetric trees, fitted on a small table and applied as one SQL expression.

In a symmetric (oblivious) tree, all nodes at one depth share a split, so the split outcomes form
the bits of the leaf index. The model is thus a small array, evaluated by two nested aggregates.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np

_L2_PENALTY = 1.0
_MAX_THRESHOLDS = 24
_TREES_SCHEMA = "array<struct<splits: array<struct<feature: int, above: double>>, leaves: array<double>>>"


@dataclass(frozen=True)
class Split:
    feature: int
    above: float


@dataclass(frozen=True)
class Tree:
    splits: tuple[Split, ...]
    leaves: tuple[float, ...]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to log-odds."""

    trees: tuple[Tree, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            np.array(tree.leaves)[_leaf_indices(features, tree.splits)]
            for tree in self.trees
        )

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the margin from the array column ``features_col``."""
        trees_expr = f"from_json('{json.dumps(list(map(asdict, self.trees)))}', '{_TREES_SCHEMA}')"
        split_bit = f"if({features_col}[split.feature] > split.above, 1, 0)"
        leaf_index = f"aggregate(tree.splits, 0, (n, split) -> 2 * n + {split_bit})"
        return f"aggregate({trees_expr}, 0D, (total, tree) -> total + tree.leaves[{leaf_index}])"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> TreeEnsemble:
    """Minimise the logistic loss by Newton boosting. Duplicate rows are merged and weighted by count."""
    rows, weights = np.unique(
        np.column_stack([features, labels]), axis=0, return_counts=True
    )
    features, labels = rows[:, :-1], rows[:, -1]
    thresholds = [_candidate_thresholds(column) for column in features.T]
    bins = [
        np.searchsorted(edges, column)
        for edges, column in zip(thresholds, features.T, strict=True)
    ]
    margins, fitted_trees = np.zeros(len(rows)), []
    for _ in range(trees):
        probs = probability(margins)
        residuals, hessians = weights * (labels - probs), weights * probs * (1 - probs)
        splits = ()
        for _ in range(depth):
            leaf_ids = _leaf_indices(features, splits)
            gains = np.array(
                [
                    _compute_split_gains(leaf_ids, column, residuals, hessians)
                    for column in bins
                ]
            )
            feature, threshold_index = map(
                int, np.unravel_index(gains.argmax(), gains.shape)
            )
            splits += (Split(feature, float(thresholds[feature][threshold_index])),)
        leaf_ids = _leaf_indices(features, splits)
        leaf_values = np.bincount(leaf_ids, residuals, 2**depth) / (
            np.bincount(leaf_ids, hessians, 2**depth) + _L2_PENALTY
        )
        leaf_values = np.round(learning_rate * leaf_values, 4)
        margins += leaf_values[leaf_ids]
        fitted_trees.append(Tree(splits, tuple(leaf_values.tolist())))
    return TreeEnsemble(tuple(fitted_trees))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to calibrated log-odds."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = probability(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def probability(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    return np.quantile(
        np.unique(column), np.linspace(0, 1, _MAX_THRESHOLDS), method="nearest"
    )


def _leaf_indices(features: np.ndarray, splits: tuple[Split, ...]) -> np.ndarray:
    indices = np.zeros(len(features), np.int64)
    for split in splits:
        indices = 2 * indices + (features[:, split.feature] > split.above)
    return indices


def _compute_split_gains(
    leaf_ids: np.ndarray, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Compute the gain from splitting every leaf at each candidate threshold of one feature."""
    histogram_indices = leaf_ids * _MAX_THRESHOLDS + bins
    size = (leaf_ids.max() + 1) * _MAX_THRESHOLDS
    left_residual, left_hessian = (
        np.bincount(histogram_indices, values, size)
        .reshape(-1, _MAX_THRESHOLDS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    right_gain = (left_residual[:, -1:] - left_residual) ** 2 / (
        left_hessian[:, -1:] - left_hessian + _L2_PENALTY
    )
    return (left_residual**2 / (left_hessian + _L2_PENALTY) + right_gain).sum(axis=0)
