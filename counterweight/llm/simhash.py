"""SimHash fingerprints of sliding word windows, and an index for exact Hamming radius search.

The index uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): fingerprints within
``radius`` bits of each other are within ``radius // 4`` bits on at least one of their four blocks.
"""

from __future__ import annotations

import numpy as np

from counterweight.llm.arrays import counts_to_offsets, ranges

# Each per-bit count within a window must fit in one byte.
MAX_WINDOW = 255
_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_BLOCK_FLAG_BITS = np.array(
    [1 << block for block in range(_NUM_BLOCKS)], np.uint8
).view(np.uint32)[0]


class BitPrefixSums:
    """Per-bit prefix sums of word hashes, giving any window's bit counts in one subtraction."""

    def __init__(self, hashes: np.ndarray):
        # Eight counters are packed into each uint64. Carries between them cancel on subtraction.
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8).T.ravel())
        self._totals = np.zeros((8, len(hashes) + 1), np.uint64)
        np.cumsum(bits.view(np.uint64).reshape(8, -1), axis=1, out=self._totals[:, 1:])

    def fingerprints(
        self, window_size: int, windows: slice = slice(None)
    ) -> np.ndarray:
        """Return the SimHash (bitwise majority) of each selected ``window_size``-word window."""
        bit_counts = (
            self._totals[:, window_size:][:, windows]
            - self._totals[:, :-window_size][:, windows]
        )
        majority_bits = np.packbits(
            bit_counts.ravel().view(np.uint8) > window_size // 2
        )
        return majority_bits.reshape(8, -1).T.ravel().view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a probe."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
        )
        block_values = (
            fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS, 1) ^ flip_masks
        )
        keys = (block_values * _NUM_BLOCKS + np.arange(_NUM_BLOCKS)[:, None]).ravel()
        counts = np.bincount(keys, minlength=_BLOCK_VALUES * _NUM_BLOCKS)
        self._bounds = counts_to_offsets(counts).astype(np.int32)
        self._members = (np.argsort(keys) // (_NUM_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        # Per block value, a bitmask of the blocks with a non-empty bucket. Rejects most lookups.
        self._filled = np.packbits(
            counts.reshape(-1, _NUM_BLOCKS) > 0, 1, bitorder="little"
        ).ravel()

    def close_pairs(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, stored) indices of pairs within the radius, once per matching block."""
        block_values = probes.view(np.uint16)
        flags = (
            self._filled.take(block_values, mode="clip").view(np.uint32)
            & _BLOCK_FLAG_BITS
        )
        hits = np.flatnonzero(flags.view(np.uint8) > 0)
        keys = block_values.take(hits).astype(np.intp) * _NUM_BLOCKS + (
            hits & (_NUM_BLOCKS - 1)
        )
        starts = self._bounds.take(keys)
        counts = self._bounds[1:].take(keys) - starts
        probe_idx = (hits // _NUM_BLOCKS).repeat(counts)
        stored_idx = self._members.take(ranges(starts, counts))
        distances = np.bitwise_count(
            probes.take(probe_idx) ^ self._fingerprints.take(stored_idx)
        )
        matches = np.flatnonzero(distances <= self._radius)
        return probe_idx[matches], stored_idx[matches]
