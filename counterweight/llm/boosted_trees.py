"""Histogram-based gradient-boosted trees for binary classification, scored with array lookups.

The model is a few small arrays, so a single task can both score and decode the nodes of a page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from counterweight.llm.arrays import sigmoid
from counterweight.llm.binning import (
    gradient_histogram,
    leaf_gain,
    leaf_value,
    quantile_cuts,
    to_bins,
)

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i`` and ``2i + 1``."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit each tree on an importance-weighted sample that favours rows with large residuals."""
        cuts = quantile_cuts(features, _NUM_BINS)
        bins = to_bins(features, cuts).astype(np.uint8)
        edges = np.array(
            [
                np.append(col_cuts, [np.inf] * (_NUM_BINS - len(col_cuts)))
                for col_cuts in cuts
            ]
        )
        shape = (n_trees, 1 << depth)
        model = cls(np.zeros(shape, np.intp), np.zeros(shape), np.zeros(shape))
        rng = np.random.default_rng(0)
        logits = np.zeros(len(labels))
        features = np.ascontiguousarray(features)
        for tree in range(n_trees):
            probs = sigmoid(logits)
            sample_probs = np.clip(np.abs(labels - probs), 0.05, 1)
            rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            grad_hess = (
                np.array([labels - probs, probs * (1 - probs)]) / sample_probs
            )[:, rows]
            columns, splits, values = _grow_tree(bins[:, rows], grad_hess, depth)
            model.columns[tree], model.thresholds[tree] = (
                columns,
                edges[columns, splits],
            )
            model.leaves[tree] = learning_rate * values
            logits += model._tree_odds(tree, features)
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        features = np.ascontiguousarray(features)
        return sum(self._tree_odds(tree, features) for tree in range(len(self.leaves)))

    def _tree_odds(self, tree: int, features: np.ndarray) -> np.ndarray:
        n_leaves = self.leaves.shape[1]
        row_offsets = np.arange(len(features)) * features.shape[1]
        node = np.ones(len(features), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = features.ravel()[row_offsets + self.columns[tree][node]]
            node = 2 * node + (values > self.thresholds[tree][node])
        return self.leaves[tree][node - n_leaves]


def _grow_tree(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise. Return each split's column and last left bin, and the leaf values."""
    columns, splits = np.zeros((2, 1 << depth), np.intp)
    rows = np.arange(bins.shape[1])
    node_idx = np.zeros(bins.shape[1], np.intp)
    grad_hess = np.ascontiguousarray(grad_hess)
    for width in (1 << level for level in range(depth)):
        offsets = node_idx * _NUM_BINS
        histograms = [
            gradient_histogram(offsets + column, *grad_hess, width * _NUM_BINS)
            for column in bins
        ]
        left = (
            np.array(histograms)
            .reshape(-1, 2, width, _NUM_BINS)
            .transpose(1, 2, 0, 3)
            .cumsum(axis=3)
        )
        gains = leaf_gain(left) + leaf_gain(left[..., -1:] - left)
        column, split = np.divmod(gains.reshape(width, -1).argmax(axis=1), _NUM_BINS)
        columns[width : 2 * width], splits[width : 2 * width] = column, split
        node_idx = 2 * node_idx + (bins[column[node_idx], rows] > split[node_idx])
    return (
        columns,
        splits,
        leaf_value(gradient_histogram(node_idx, *grad_hess, 1 << depth)),
    )
