"""Fixed-depth blockwise suffix sorting with a difference cover.

Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. Given a difference cover
modulo a period, any two positions have a shift smaller than the period that moves both into the
cover. Once the suffixes starting in the cover are ranked, two suffixes that share their first
period of bytes can be ordered by a single rank comparison, however long their common prefix is.
"""

from __future__ import annotations

import numpy as np

from counterweight.llm.arrays import sliding_uint64_view

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    8: (0, 1, 2, 4),
    16: (0, 1, 2, 5, 8),
    32: (0, 1, 2, 3, 7, 11, 19),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}
MIN_DEPTH = 2 * min(DIFFERENCE_COVERS)


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes, storing only the cover ranks."""

    def __init__(self, text: bytes, depth: int):
        self._depth = depth
        self._period = max(
            period for period in DIFFERENCE_COVERS if 2 * period <= depth
        )
        self._octets = sliding_uint64_view(text, ">u8")
        cover = DIFFERENCE_COVERS[self._period]
        residues = np.arange(self._period)
        in_cover = np.isin((residues[:, None] + residues) % self._period, cover)
        self._shifts = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
        self._slots = np.searchsorted(cover, residues)

        # Rank on this many bytes so that the ranked prefix ends within the depth after any shift.
        prefix_len = depth - self._period + 1
        cover_positions = np.arange(0, len(text), self._period)[:, None] + cover
        sample = cover_positions[cover_positions <= len(text) - prefix_len]
        is_run_start = np.arange(len(sample)) == 0
        self._sort_by_bytes(sample, is_run_start, prefix_len)
        self._ranks = np.zeros(cover_positions.shape, np.int32)
        self._ranks[self._cell(sample)] = np.cumsum(is_run_start)

    def sort(
        self, suffixes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``suffixes`` sorted within each bucket, and the start of each run of equal ones.

        ``bounds`` holds the bucket offsets. Every suffix must be at least ``depth`` bytes long.
        """
        order = suffixes.copy()
        is_run_start = np.zeros(len(suffixes), bool)
        is_run_start[bounds[:-1]] = True
        self._sort_by_bytes(order, is_run_start, self._period)
        self._settle_ties(order, is_run_start)
        return order, np.flatnonzero(is_run_start)

    def _cell(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return positions // self._period, self._slots[positions & (self._period - 1)]

    def _sort_by_bytes(
        self, order: np.ndarray, is_run_start: np.ndarray, n_bytes: int
    ) -> None:
        for offset in [*range(0, n_bytes - 8, 8), n_bytes - 8]:
            _split_runs(
                order, is_run_start, self._octets[order + offset].astype(np.uint64)
            )

    def _settle_ties(self, order: np.ndarray, is_run_start: np.ndarray) -> None:
        """Break ties with a three-way quicksort, vectorised across all runs."""
        rng = np.random.default_rng(0)
        tied = np.flatnonzero(_non_singleton_mask(is_run_start))
        while len(tied):
            suffixes = order[tied]
            start_mask = is_run_start[tied]
            starts = np.flatnonzero(start_mask)
            sizes = np.diff(starts, append=len(suffixes))
            pivots = np.repeat(suffixes[starts + rng.integers(sizes)], sizes)
            signs = self._compare(suffixes, pivots)
            _split_runs(suffixes, start_mask, signs)
            order[tied], is_run_start[tied] = suffixes, start_mask
            tied = tied[(signs != 0) & _non_singleton_mask(start_mask)]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first period of bytes, returning -1, 0 or 1.

        Pairs are compared by cover rank, then by their last period of bytes.
        """
        shift = self._shifts[left & (self._period - 1), right & (self._period - 1)]
        ranks = self._ranks
        signs = np.sign(
            ranks[self._cell(left + shift)] - ranks[self._cell(right + shift)]
        )
        for offset in range(self._depth - self._period, self._depth, 8):
            tied = np.flatnonzero((signs == 0) & (left != right))
            left_keys = self._octets[left[tied] + offset]
            right_keys = self._octets[right[tied] + offset]
            signs[tied] = (left_keys > right_keys).astype(np.int32) - (
                left_keys < right_keys
            )
        return signs


def _non_singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _split_runs(order: np.ndarray, is_run_start: np.ndarray, keys: np.ndarray) -> None:
    """Sort each run by ``keys`` and start a new run wherever the key changes, all in place."""
    run_ids = np.cumsum(is_run_start)
    is_unsorted = np.zeros(len(order) + 1, bool)
    is_unsorted[run_ids[1:][~is_run_start[1:] & (keys[1:] < keys[:-1])]] = True
    unsorted_idx = np.flatnonzero(is_unsorted[run_ids])
    by_key = unsorted_idx[np.argsort(keys[unsorted_idx])]
    sorted_idx = by_key[
        np.sort(run_ids[by_key] << 32 | np.arange(len(unsorted_idx))) & 0xFFFFFFFF
    ]
    order[unsorted_idx], keys[unsorted_idx] = order[sorted_idx], keys[sorted_idx]
    is_run_start[1:] |= keys[1:] != keys[:-1]
