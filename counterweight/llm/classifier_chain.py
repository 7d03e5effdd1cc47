"""Classifier chains of sparse logistic models (Read et al., 2011) with out-of-fold stacking.

Each stage predicts one category from a row's features and the probabilities predicted by the
previous stages. Stages are trained on out-of-fold probabilities, so they learn how reliable the
previous stages are on unseen rows.

Feature weights are constrained to be non-negative, so no amount of harmless text can offset
harmful text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from counterweight.llm.arrays import (
    counts_to_offsets,
    lookup_sorted,
    find_run_offsets,
    sigmoid,
)

_MAX_FEATURES = 2048
# Critical value of the G-test of independence between a feature and the category at p = 0.001.
_MIN_CHI_SQUARED = 10.83
# Adaptive lasso: each feature's penalty is this value divided by its G statistic. A predictive word
# keeps its full weight even if it always co-occurs with others, while spurious features get none.
_L1_PENALTY = 20.0
# Ridge penalties. An unregularised bias would drop too low for one predictive word to outweigh it.
_CHAIN_RIDGE, _BIAS_RIDGE = 0.002, 1.0
_DAMPING = 0.02
_SWEEPS, _FULL_SWEEP_EVERY = 40, 13


@dataclass(frozen=True)
class ChainStage:
    """A logistic model over sorted ``features`` and the probabilities from previous stages."""

    features: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class ClassifierChain:
    """A multi-label classifier with one stage per category, stored in prediction order."""

    links: dict[str, ChainStage]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: Mapping[str, np.ndarray],
        folds: int,
    ) -> ClassifierChain:
        """Fit on sparse rows of distinct 32-bit ``features``, with row offsets in ``bounds``."""
        index = _InvertedIndex(features, bounds)
        n_rows = len(bounds) - 1
        fold_ids = np.random.default_rng(0).permutation(n_rows) % folds
        stages, chain_probs = {}, np.zeros((n_rows, 0))
        for name, label in labels.items():
            stages[name], _ = index.fit_link(
                chain_probs, label > 0, np.ones(n_rows, bool)
            )
            if len(stages) < len(labels):
                oof_probs = np.zeros(n_rows)
                for val_mask in (fold_ids == fold for fold in range(folds)):
                    oof_probs[val_mask] = index.fit_link(
                        chain_probs, label > 0, ~val_mask
                    )[1][val_mask]
                chain_probs = np.column_stack([chain_probs, oof_probs])
        return cls(stages)

    def predict(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return a rows x categories probability matrix from distinct (row, feature) pairs."""
        probs = np.zeros((n_rows, len(self.links)))
        for i, stage in enumerate(self.links.values()):
            weights = np.append(stage.weights, 0.0)[
                lookup_sorted(stage.features, features)
            ]
            chain_logits = probs[:, :i] @ stage.chain_weights
            probs[:, i] = sigmoid(
                stage.bias + np.bincount(rows, weights, n_rows) + chain_logits
            )
        return probs


class _InvertedIndex:
    """Maps each feature that occurs in more than one training row to the rows containing it."""

    def __init__(self, features: np.ndarray, bounds: np.ndarray):
        pairs = np.empty((len(features), 2), "<i4")
        pairs[:, 0] = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
        )
        pairs[:, 1] = features
        pairs.view("<i8").ravel().sort()
        run_offsets = find_run_offsets(pairs[:, 1])
        counts = np.diff(run_offsets)
        self._features = pairs[run_offsets[:-1][counts > 1], 1]
        self._rows = pairs[:, 0][np.repeat(counts > 1, counts)]
        self._bounds = counts_to_offsets(counts[counts > 1])

    def fit_link(
        self, chain_probs: np.ndarray, label: np.ndarray, train_mask: np.ndarray
    ) -> tuple[ChainStage, np.ndarray]:
        """Fit a stage on the ``train_mask`` rows by coordinate descent, and also score all rows."""
        selected, g_stats = self._most_telling(label, train_mask)
        postings = [self._rows[self._bounds[i] : self._bounds[i + 1]] for i in selected]
        dense = np.column_stack([chain_probs, np.ones(len(label))])
        weights = np.zeros(len(selected))
        dense_weights = np.zeros(dense.shape[1])
        dense_weights[-1] = np.log(
            ((label & train_mask).sum() + 0.01) / ((~label & train_mask).sum() + 1)
        )
        l2_penalties = np.array([_CHAIN_RIDGE] * chain_probs.shape[1] + [_BIAS_RIDGE])
        logits = dense @ dense_weights
        for sweep in range(_SWEEPS if (label & train_mask).any() else 0):
            active = (
                np.flatnonzero(weights)
                if sweep % _FULL_SWEEP_EVERY
                else range(len(selected))
            )
            for i in active:
                rows = postings[i]
                probs = sigmoid(logits[rows])
                is_train = train_mask[rows]
                grad = (probs - label[rows]) @ is_train + _L1_PENALTY / g_stats[i]
                hess = (probs * (1 - probs)) @ is_train + _DAMPING
                step = max(min(-grad / hess, 2.0), -1.0, -weights[i])
                weights[i] += step
                logits[rows] += step
            probs = sigmoid(logits)
            dense_grad = (
                (probs - label) * train_mask
            ) @ dense + l2_penalties * dense_weights
            dense_hess = (dense.T * probs * (1 - probs) * train_mask) @ dense + np.diag(
                l2_penalties
            )
            dense_step = np.linalg.solve(dense_hess, -dense_grad)
            dense_step /= max(np.abs(dense_step).max(), 1.0)
            dense_weights += dense_step
            logits += dense @ dense_step
        nonzero = np.flatnonzero(weights)
        nonzero = nonzero[np.argsort(selected[nonzero])]
        features = self._features[selected[nonzero]]
        return ChainStage(
            features, weights[nonzero], dense_weights[:-1], dense_weights[-1]
        ), sigmoid(logits)

    def _most_telling(
        self, label: np.ndarray, train_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select features positively associated with the label, using a G-test.

        Return their indices and G statistics, strongest first.
        """
        if not len(self._features):
            return np.zeros(0, np.int64), np.zeros(0)
        class_masks = (label & train_mask, ~label & train_mask)
        class_sizes = np.array([[mask.sum()] for mask in class_masks])
        starts = self._bounds[:-1]
        feature_counts = np.array(
            [
                np.add.reduceat(mask[self._rows], starts, dtype=np.int32)
                for mask in class_masks
            ]
        )
        g_stats = np.zeros(len(starts))
        for observed in (feature_counts, class_sizes - feature_counts):
            expected = class_sizes * observed.sum(axis=0) / max(class_sizes.sum(), 1)
            g_stats += 2 * (
                observed * np.log((observed + 1e-9) / (expected + 1e-9))
            ).sum(axis=0)
        g_stats[
            feature_counts[0] * class_sizes[1] <= feature_counts[1] * class_sizes[0]
        ] = 0
        significant = np.flatnonzero(g_stats >= _MIN_CHI_SQUARED)
        selected = significant[
            np.argsort(-g_stats[significant], kind="stable")[:_MAX_FEATURES]
        ]
        return selected, g_stats[selected]
