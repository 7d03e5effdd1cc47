"""Shingling, MinHash signatures and pairwise similarity checks for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from counterweight.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    unique_counts,
)
from counterweight.llm.words import NON_WHITESPACE, TokenizedTexts

_MAX_SKETCH_BITS = 1 << 16


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate criterion: shingle sets with Jaccard similarity of at least ``min_percent``.

    Texts are split into words on ASCII whitespace, with ASCII letters lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle. Signatures have ``coordinates`` values, and
    ``miss_chance`` bounds the false negative rate for a pair exactly at the similarity threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )
        if self.min_collisions < 1:
            raise ValueError(
                "So low a min_percent or miss_chance needs more coordinates"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The collision threshold, derived from the binomial CDF at the similarity threshold."""
        n, p = self.coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted distinct shingle hashes of each text."""
        words = TokenizedTexts.split([text.lower() for text in texts], NON_WHITESPACE)
        shingles, offsets = words.shingles(self.shingle_words, keep_short=True)
        return [
            unique_counts(shingles[start:end])[0]
            for start, end in pairwise(offsets.tolist())
        ]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of 32-bit MinHash values per shingle set, all zeros for an empty set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(shingle_sets), self.coordinates), np.int32)
        signatures[sizes > 0] = mix64(np.array(min_hashes).T).astype(np.int32)
        return signatures

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum symmetric difference size for near-duplicate sets of these sizes."""
        return (
            (size + other_size) * (100 - self.min_percent) // (100 + self.min_percent)
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_common >= self.min_percent * (len(left) + len(right) - n_common)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Return a bitmap of each hash bucket's count parity, sized at a few bits per shingle."""
    n_bits = min(max(1 << (3 * len(shingles)).bit_length(), 64), _MAX_SKETCH_BITS)
    counts = np.bincount((shingles & (n_bits - 1)).view(np.int64), minlength=n_bits)
    return np.packbits(counts & 1).tobytes()


def symmetric_difference_lower_bound(left: bytes, right: bytes) -> int:
    """Return a guaranteed lower bound on the symmetric difference size from two parity sketches."""
    diff_bits = int.from_bytes(left) ^ int.from_bytes(right)
    target_width, width = sorted((8 * len(left), 8 * len(right)))
    while width > target_width:
        width //= 2
        diff_bits = (diff_bits >> width) ^ (diff_bits & ((1 << width) - 1))
    return diff_bits.bit_count()
