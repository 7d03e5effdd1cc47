"""Quantile binning and gradient histograms for histogram-based tree fitting."""

from __future__ import annotations

import numpy as np


def quantile_cuts(features: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Return fewer than ``n_bins`` cut points per column, each midway between observed values."""
    cuts = []
    for column in np.sort(features, axis=0).T:
        values = np.unique(column)
        lower_idx = np.arange(len(values))
        if len(values) > n_bins:
            quantiles = column[np.arange(1, n_bins) * len(column) // n_bins]
            lower_idx = np.searchsorted(values, quantiles)
        lower_idx = (
            np.unique(np.minimum(lower_idx, len(values) - 2))
            if len(values) > 1
            else lower_idx[:0]
        )
        cuts.append((values[lower_idx].astype(np.float64) + values[lower_idx + 1]) / 2)
    return cuts


def to_bins(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Return bin indices of shape (columns, rows): the number of cut points each value exceeds."""
    return np.array(
        [
            np.searchsorted(column_cuts, column)
            for column_cuts, column in zip(cuts, features.T)
        ]
    )


def gradient_histogram(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the residual and Hessian sums per bin, with shape (2, ``n_bins``)."""
    return np.array(
        [np.bincount(bins, residuals, n_bins), np.bincount(bins, hessians, n_bins)]
    )


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's Newton step from its residual and Hessian sums, with an L2 penalty of 1."""
    return sums[0] / (np.abs(sums[1]) + 1.0)


def leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return the loss reduction from a leaf's Newton step, up to a constant factor."""
    return sums[0] * leaf_value(sums)
