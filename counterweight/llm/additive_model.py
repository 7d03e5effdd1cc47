"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Shallow trees are boosted on one feature at a time and summed into one lookup table per feature.
The feature pairs that best explain the residuals then get two-dimensional tables in the same way.
A score is the sum of one entry from each table, so every table can be inspected and plotted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from counterweight.llm.arrays import sigmoid
from counterweight.llm.binning import (
    gradient_histogram,
    leaf_gain,
    leaf_value,
    quantile_cuts,
    to_bins,
)

_NUM_BINS = 64
_NUM_PAIR_BINS = 16


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds sum a ``bias``, main effects and pairwise interactions."""

    cuts: list[np.ndarray]
    bias: float
    tables: np.ndarray
    pairs: np.ndarray
    pair_tables: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 8,
        n_rounds: int = 60,
        learning_rate: float = 0.05,
    ) -> AdditiveModel:
        """Fit 0/1 ``labels`` with ``n_rounds`` of cyclic boosting over features, then pairs."""
        cuts = quantile_cuts(features, _NUM_BINS)
        bins = to_bins(features, cuts)
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), bias)

        def boost(term_bins: np.ndarray, n_bins: int, fit_tree: Callable) -> np.ndarray:
            tables = np.zeros((len(term_bins), n_bins))
            for _ in range(n_rounds):
                for table, bin_ids in zip(tables, term_bins):
                    update = learning_rate * fit_tree(
                        gradient_histogram(
                            bin_ids, *_compute_gradients(labels, log_odds), n_bins
                        )
                    )
                    table += update
                    log_odds[:] += update[bin_ids]
            return tables

        tables = boost(bins, _NUM_BINS, _fit_main_effect_tree)
        pairs = _rank_interactions(bins, *_compute_gradients(labels, log_odds))[
            :n_pairs
        ]
        pair_tables = boost(
            _pair_bin_indices(bins, pairs), _NUM_PAIR_BINS**2, _fit_interaction_tree
        )
        return cls(cuts, bias, tables, pairs, pair_tables)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        bins = to_bins(features, self.cuts)
        main_effects = np.take_along_axis(self.tables, bins, axis=1)
        interactions = np.take_along_axis(
            self.pair_tables, _pair_bin_indices(bins, self.pairs), axis=1
        )
        return sigmoid(sum([*main_effects, *interactions], self.bias))


def _compute_gradients(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probs = sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _pair_bin_indices(bins: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    first, second = bins[pairs.T] // (_NUM_BINS // _NUM_PAIR_BINS)
    return first * _NUM_PAIR_BINS + second


def _fit_main_effect_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with two splits on one feature and return its value for each bin."""
    cumulative = np.cumsum(histogram, axis=1)
    low_sums = cumulative[:, :, None]
    high_sums = cumulative[:, None, :]
    gains = (
        leaf_gain(low_sums)
        + leaf_gain(high_sums - low_sums)
        + leaf_gain(cumulative[:, -1:, None] - high_sums)
    )
    low, high = np.unravel_index(np.triu(gains).argmax(), gains.shape)
    leaf_sums = np.diff(cumulative[:, [low, high, -1]], axis=1, prepend=0)
    return leaf_value(leaf_sums)[np.searchsorted([low, high], np.arange(_NUM_BINS))]


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return residual and Hessian sums, indexed by (statistic, quadrant, row cut, column cut)."""
    top_left = (
        histogram.reshape(2, _NUM_PAIR_BINS, _NUM_PAIR_BINS)
        .cumsum(axis=1)
        .cumsum(axis=2)
    )
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its value per 2-D bin."""
    quadrants = _quadrant_sums(histogram)
    row_cut, col_cut = divmod(leaf_gain(quadrants).sum(axis=0).argmax(), _NUM_PAIR_BINS)
    bin_ids = np.arange(_NUM_PAIR_BINS)
    leaf_ids = 2 * (bin_ids[:, None] > row_cut) + (bin_ids > col_cut)
    return leaf_value(quadrants[:, :, row_cut, col_cut])[leaf_ids.ravel()]


def _rank_interactions(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    def best_gain(pair: np.ndarray) -> float:
        pair_bins = _pair_bin_indices(bins, pair)
        histogram = gradient_histogram(
            pair_bins, residuals, hessians, _NUM_PAIR_BINS**2
        )
        return leaf_gain(_quadrant_sums(histogram)).sum(axis=0).max()

    pairs = np.array(list(combinations(range(len(bins)), 2)), np.int64).reshape(-1, 2)
    return pairs[np.argsort([-best_gain(pair) for pair in pairs], kind="stable")]
