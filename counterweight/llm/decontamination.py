"""Detect benchmark items in documents using sliding-window SimHash and exact verification.

An item's window size is the length of its shortest verbatim excerpt that would count as a leak,
rounded down to a geometric series so that a few sizes cover all items. Every window of that size
in the item is indexed, and every window of every document is looked up. Verbatim leaks are
therefore always found, and edited leaks are found whenever a window's fingerprint stays within the
Hamming radius. Each candidate is verified by weighted containment: the fraction of the item's total
shingle weight found in a single item-length span of the document. Shingles shared by many items,
such as a common prompt, are down-weighted.

The corpus is never shuffled. The benchmark is sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    log1p,
    sort_array,
    struct,
)

from counterweight.llm.arrays import (
    counts_to_offsets,
    from_list_array,
    lookup_sorted,
    mix64,
    ranges,
    find_run_offsets,
    unique_counts,
)
from counterweight.llm.batches import map_text_batches, text_digest
from counterweight.llm.simhash import MAX_WINDOW, BitPrefixSums, HammingIndex
from counterweight.llm.tables import (
    split_by_size,
    broadcast_if_few,
    aggregate_for_skew_join,
    materialize,
)
from counterweight.llm.words import TokenizedTexts, rolling_hashes
from counterweight.runtime import union_all

_LEAKS_SCHEMA = "array<struct<item_id: bigint, similarity: double, first_word: bigint>>"
_DIGEST_BYTES = 64
_WINDOW_GROWTH_FACTOR = 1.25
_WINDOWS_PER_BATCH = 1 << 13
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and candidate search settings for contamination detection.

    Word comparison ignores case and punctuation. Fingerprints are 64 bits and match within a
    Hamming distance of ``radius``. With a single hash function, matches of adjacent windows would
    be correlated, so windows are assigned round-robin to ``n_hashes`` independent ones. The corpus
    is scanned once per ``block_words`` words of the benchmark.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    n_hashes: int = 3
    block_words: int = 200_000

    def window_size(self, n_words: int) -> int:
        """Return the window size used to index an item of ``n_words`` words."""
        n_shingles = n_words - self.shingle_words + 1
        min_leak_words = (
            math.ceil(self.min_similarity * n_shingles - _TOLERANCE)
            + self.shingle_words
            - 1
        )
        size = 1
        # Odd sizes avoid ties in the per-bit SimHash majority vote.
        while (next_size := math.ceil(size * _WINDOW_GROWTH_FACTOR) | 1) <= min(
            min_leak_words, MAX_WINDOW
        ):
            size = next_size
        return size


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: matched items, similarities and word offsets.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items that are null or shorter than one
    shingle never match, and duplicate items count once. Each row of ``docs`` is evaluated
    independently on its full text, regardless of its id; null and empty texts have no leaks. If
    several spans are equally similar, the first is reported.
    """
    leaks = _find_leaks_by_text(docs, benchmark, config)
    leaks = broadcast_if_few(leaks, _DIGEST_BYTES * (1 + F.size("leaks")))
    joined = docs.select("doc_id", text_digest().alias("digest")).join(
        leaks, "digest", "left"
    )
    return joined.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` in which ``detect_contamination`` finds no benchmark item."""
    contaminated = _find_leaks_by_text(docs, benchmark, config).select("digest")
    contaminated = broadcast_if_few(contaminated, lit(_DIGEST_BYTES))
    return docs.join(contaminated, text_digest() == contaminated["digest"], "anti")


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    block_leaks = []
    items = _weight_benchmark_shingles(benchmark, config)
    for block in split_by_size(items, "item", F.size("words"), config.block_words):
        scanned = docs.select(
            "text",
            map_text_batches(
                _BenchmarkBlock(block.toArrow(), config).leaks, _LEAKS_SCHEMA
            ),
        )
        leaks = scanned.toDF("text", "leaks").filter(F.size("leaks") > 0)
        block_leaks.append(
            materialize(leaks.select(text_digest().alias("digest"), "leaks"), "leaks")
        )
    exploded = union_all(block_leaks).select("digest", explode("leaks").alias("leak"))
    merged = exploded.groupBy("digest").agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    return materialize(merged, "leaks")


def _weight_benchmark_shingles(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each item's hashed ``words``, sorted distinct ``shingles`` and IDF ``weights``."""

    def hash_items(texts: list[bytes]) -> list[tuple]:
        words = TokenizedTexts.normalised(texts)
        items = np.split(words.hashes(), words.bounds[1:-1])
        return [
            (item.view(np.int64), unique_counts(_shingles(item, config))[0])
            for item in items
        ]

    hashed = map_text_batches(
        hash_items, "words array<bigint>, shingles array<bigint>"
    ).alias("hashed")
    item_key = struct("item_id", text_digest().alias("digest")).alias("item")
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", item_key, hashed)
    )
    items = items.select("item_id", "item", "hashed.*")
    items = materialize(items.filter(F.size("shingles") > 0), "items")
    item_shingles = items.select("item", explode("shingles").alias("shingle"))
    weights = aggregate_for_skew_join(
        item_shingles, "shingle", log1p(items.count() / count("*")).alias("weight")
    )
    weighted = (
        item_shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(sort_array(collect_list(struct("shingle", "weight"))).alias("pairs"))
        .selectExpr("item", "pairs.shingle AS shingles", "pairs.weight AS weights")
    )
    return materialize(items.drop("shingles").join(weighted, "item"), "weighted-items")


def _shingles(hashes: np.ndarray, config: ContaminationConfig) -> np.ndarray:
    return rolling_hashes(hashes, config.shingle_words).view(np.int64)


class _BenchmarkBlock:
    """An in-memory block of benchmark items that tasks match documents against."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        self._rule = config
        self._ids = items["item_id"].to_pylist()
        self._words, self._word_bounds = from_list_array(items["words"])
        self._shingles, self._shingle_bounds = from_list_array(items["shingles"])
        self._weights = from_list_array(items["weights"])[0]

    def leaks(self, texts: list[bytes]) -> list[list[tuple]]:
        words = TokenizedTexts.normalised(texts)
        hashes = words.hashes()
        # Pad so that every text starts on the first hash function, whatever precedes it in a batch.
        padded_offsets = counts_to_offsets(
            words.counts + -words.counts % self._rule.n_hashes
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[ranges(padded_offsets[:-1], words.counts)] = hashes
        starts, ends, items = np.hstack(
            [np.zeros((3, 0), np.int64), *self._candidates(padded)]
        )
        rows = np.searchsorted(padded_offsets, starts, side="right") - 1
        in_bounds = ends <= padded_offsets[rows] + words.counts[rows]
        starts += words.bounds[rows] - padded_offsets[rows]
        order = np.lexsort((starts, items, rows))
        order = order[in_bounds[order]]
        starts = starts[order]
        items = items[order]
        rows = rows[order]
        matches = [[] for _ in texts]
        for run_start, run_end in pairwise(find_run_offsets(rows, items)):
            row, item = rows[run_start], items[run_start]
            length = self._word_bounds[item + 1] - self._word_bounds[item]
            low = max(starts[run_start] - length, words.bounds[row])
            high = min(starts[run_end - 1] + 2 * length, words.bounds[row + 1])
            similarity, offset = self._closest_stretch(hashes[low:high], item, length)
            if similarity >= self._rule.min_similarity - _TOLERANCE:
                matches[row].append(
                    (self._ids[item], similarity, low + offset - words.bounds[row])
                )
        return matches

    @cached_property
    def _indexes(self) -> list[list[tuple[int, np.ndarray, HammingIndex]]]:
        """Build a Hamming index and a window-to-item mapping per hash function and window size."""
        windows = defaultdict(list)
        for item, (start, end) in enumerate(pairwise(self._word_bounds.tolist())):
            size = self._rule.window_size(end - start)
            windows[size] += [(item, pos) for pos in range(start, end - size + 1)]
        by_size = [(size, *np.array(pairs).T) for size, pairs in windows.items()]
        return [
            [
                (
                    size,
                    items,
                    HammingIndex(
                        bit_sums.fingerprints(size)[starts], self._rule.radius
                    ),
                )
                for size, items, starts in by_size
            ]
            for bit_sums in self._votes(self._words.view(np.uint64))
        ]

    def _votes(self, hashes: np.ndarray) -> Iterator[BitPrefixSums]:
        return (
            BitPrefixSums(mix64(hashes + salt)) for salt in range(self._rule.n_hashes)
        )

    def _candidates(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``[starts, ends, items]`` arrays for windows within the radius of an item window."""
        n_hashes = self._rule.n_hashes
        step = _WINDOWS_PER_BATCH * n_hashes
        for batch_start in range(0, len(hashes), step):
            for hash_idx, bit_sums in enumerate(
                self._votes(hashes[batch_start : batch_start + step + MAX_WINDOW])
            ):
                for size, items, index in self._indexes[hash_idx]:
                    fingerprints = bit_sums.fingerprints(
                        size, slice(hash_idx, None, n_hashes)
                    )
                    query_idx, window_idx = index.close_pairs(fingerprints)
                    starts = batch_start + hash_idx + query_idx * n_hashes
                    yield np.array([starts, starts + size, items[window_idx]])

    def _closest_stretch(
        self, hashes: np.ndarray, item: int, length: int
    ) -> tuple[float, int]:
        """Return the highest similarity of any ``length``-word span and the match's start offset."""
        item_slice = slice(*self._shingle_bounds[item : item + 2])
        shingle_idx = lookup_sorted(
            self._shingles[item_slice], _shingles(hashes, self._rule)
        )
        matches = np.flatnonzero(shingle_idx >= 0)
        if not len(matches):
            return 0.0, 0
        positions = matches[np.argsort(shingle_idx[matches], kind="stable")]
        # Count a match only in spans that contain it and no earlier match of the same shingle.
        prev_positions = np.where(
            np.diff(shingle_idx[positions], prepend=-1) == 0, np.roll(positions, 1), -1
        )
        span_starts = np.maximum(
            prev_positions + 1, positions - length + self._rule.shingle_words
        )
        weights = (
            self._weights[item_slice][shingle_idx[positions]]
            / self._weights[item_slice].sum()
        )
        similarities = np.cumsum(
            np.bincount(
                np.append(span_starts, positions + 1), np.append(weights, -weights)
            )
        )
        best = similarities.round(9).argmax()
        return similarities[best].round(9), matches[np.searchsorted(matches, best)]
