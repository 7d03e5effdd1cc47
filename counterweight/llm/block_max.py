"""Inverted index shards and exact top-k BM25 search using block-max WAND.

Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011. A document is scored
only if the upper bounds of the query's posting lists at that document add up to the threshold, the
k-th best score so far. Here the check is vectorised over all documents instead of advancing one
cursor per list. A long posting list is bounded by its maximum over each block of documents and is
read only for the documents that pass; a short list has one block per posting. When many documents
pass, the top candidates are scored first to raise the threshold before the rest are checked again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa

from counterweight.llm.arrays import (
    counts_to_offsets,
    lookup_sorted,
    offsets_to_segment_ids,
    find_run_offsets,
    unique_counts,
)

MAX_SHARD_DOCS = 1 << 14
# A block's upper bound grows with its token count. For document-length queries, pruning is only
# effective for blocks of up to about this many times the mean document length.
_BLOCK_SIZE_FACTOR = 1.4
_LONG_POSTING_LIST_SIZE = 512
_QUERIES_PER_STEP, _LISTS_PER_STEP = 512, 256
_CANDIDATES_PER_RESULT = 3
# A posting is a float64 holding a float32 impact score, with the doc index in the unused low bits.
_DOC_ID_MASK = MAX_SHARD_DOCS - 1
# Impact scores are multiples of this, so their sums are exact and equal texts tie in every shard.
_SCORE_QUANTUM = 2.0**-30
# Upper bounds are summed in float32 and inflated by more than the possible rounding error.
_UPPER_BOUND_MARGIN = np.float32(1.0001)


@dataclass(frozen=True)
class Shard:
    """Posting lists of hashed terms, stored as flat ``docs`` and ``counts`` split at ``bounds``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, doc_ids: np.ndarray, lengths: np.ndarray, token_hashes: np.ndarray
    ) -> Shard:
        """Build a shard from the documents' concatenated ``token_hashes``.

        Documents are ordered by their most frequent term and then by length. This clusters similar
        documents in the same block, which keeps the block maxima close to the true impact scores.
        """
        encoded = pa.array(token_hashes).dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        term_doc_keys, term_freqs = unique_counts(
            term_ids * MAX_SHARD_DOCS
            + offsets_to_segment_ids(counts_to_offsets(lengths))
        )
        terms, docs = np.divmod(term_doc_keys, MAX_SHARD_DOCS)
        top_term_keys = np.zeros(len(doc_ids), np.int64)
        np.maximum.at(top_term_keys, docs, term_freqs << 32 | terms)
        order = np.lexsort((lengths, top_term_keys & 0xFFFFFFFF))
        return cls(
            doc_ids[order],
            lengths[order].astype(np.int32),
            encoded.dictionary.to_numpy(),
            find_run_offsets(terms).astype(np.int32),
            np.argsort(order).astype(np.int16)[docs],
            term_freqs.astype(np.int32),
        )


@dataclass(frozen=True)
class QueryBatch:
    """A batch of queries, with the corpus statistics that keep scores consistent across shards.

    Query ``i`` has the ``terms`` and ``counts`` in ``bounds[i]:bounds[i + 1]``. A term is an index
    into the sorted ``vocabulary`` and into ``idf``.
    """

    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray
    mean_length: float
    k1: float
    b: float


class TopKCollector:
    """Collects the top ``k`` documents per query, best first. Unfilled slots have score 0."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = np.zeros((n_queries, k))
        self.doc_ids = np.zeros((n_queries, k), np.int64)

    def thresholds(self, query_ids: np.ndarray) -> np.ndarray:
        """Return the minimum score a document needs to enter each query's top k."""
        return np.maximum(self.scores[query_ids, -1], _SCORE_QUANTUM)

    def offer(
        self, query_ids: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge in scored documents, each new to its query. Ties go to the smaller document id."""
        is_competitive = scores >= self.thresholds(query_ids)
        updated_queries = unique_counts(query_ids[is_competitive])[0]
        query_ids = np.append(
            query_ids[is_competitive], np.repeat(updated_queries, self.k)
        )
        doc_ids = np.append(doc_ids[is_competitive], self.doc_ids[updated_queries])
        scores = np.append(scores[is_competitive], self.scores[updated_queries])
        order = np.lexsort((doc_ids, -scores, query_ids))
        top_idx = order[
            np.searchsorted(query_ids[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            scores[top_idx],
            doc_ids[top_idx],
        )


class ShardSearcher:
    """Searches one shard for one batch of queries. ``n_scored`` counts the documents scored."""

    def __init__(self, shard: Shard, queries: QueryBatch):
        self._doc_ids = shard.doc_ids
        self._queries = queries
        self.n_scored = 0
        vocab_idx = lookup_sorted(queries.vocabulary, shard.terms)
        impacts = _compute_impact_scores(
            shard, queries, np.append(queries.idf, 0.0)[vocab_idx]
        )
        postings = (impacts.astype(np.float64).view(np.int64) | shard.docs).tobytes()

        # Number the posting lists used by any query in descending order of length.
        used_terms = np.flatnonzero(vocab_idx >= 0)
        byte_offsets = 8 * shard.bounds.astype(np.int64)
        used_terms = used_terms[
            np.argsort(
                byte_offsets[used_terms] - byte_offsets[used_terms + 1], kind="stable"
            )
        ]
        spans = zip(
            byte_offsets[used_terms].tolist(), byte_offsets[used_terms + 1].tolist()
        )
        self._lists = np.array([postings[start:end] for start, end in spans], object)
        self._list_of_term = np.full(len(queries.vocabulary), -1, np.int32)
        self._list_of_term[vocab_idx[used_terms]] = np.arange(len(used_terms))

        block_offsets = _compute_block_offsets(
            shard.lengths, _BLOCK_SIZE_FACTOR * queries.mean_length
        )
        self._block_of_doc = offsets_to_segment_ids(block_offsets)
        self._block_sizes = np.diff(block_offsets)
        self._long_gains = np.zeros(
            (len(shard.doc_ids), _LONG_POSTING_LIST_SIZE), np.float32
        )
        self._block_maxima = np.zeros(
            (_LONG_POSTING_LIST_SIZE, len(block_offsets) - 1), np.float32
        )
        for list_id, (docs, impacts) in enumerate(
            map(_unpack_postings, self._lists[:_LONG_POSTING_LIST_SIZE])
        ):
            self._long_gains[docs, list_id] = impacts
            maxima = self._block_maxima[list_id]
            np.maximum.at(maxima, self._block_of_doc[docs], impacts.astype(np.float32))

    def improve(self, collector: TopKCollector) -> None:
        """Update ``collector`` with every document in the shard that could enter the top k."""
        queries = self._queries
        for start in range(0, len(queries.bounds) - 1, _QUERIES_PER_STEP):
            offsets = queries.bounds[start : start + _QUERIES_PER_STEP + 1]
            list_ids = self._list_of_term[queries.terms[offsets[0] : offsets[-1]]]
            counts = queries.counts[offsets[0] : offsets[-1]]
            rows = offsets_to_segment_ids(offsets)
            is_long = (list_ids >= 0) & (list_ids < _LONG_POSTING_LIST_SIZE)
            weights = np.zeros((len(offsets) - 1, _LONG_POSTING_LIST_SIZE), np.float32)
            weights[rows[is_long], list_ids[is_long]] = counts[is_long]
            upper_bounds = weights * _UPPER_BOUND_MARGIN @ self._block_maxima

            repeats = counts * (list_ids >= _LONG_POSTING_LIST_SIZE)
            split_points = counts_to_offsets(repeats)[offsets[1:-1] - offsets[0]]
            short_list_ids = np.split(np.repeat(list_ids, repeats), split_points)
            query_ids = start + np.arange(len(weights))
            search = partial(self._contenders, collector.k)
            results = map(
                search,
                short_list_ids,
                weights,
                upper_bounds,
                collector.thresholds(query_ids),
            )
            docs, scores = zip(*results)
            query_ids = np.repeat(query_ids, list(map(len, docs)))
            collector.offer(
                query_ids, self._doc_ids[np.concatenate(docs)], np.concatenate(scores)
            )

    def _contenders(
        self,
        k: int,
        short_list_ids: np.ndarray,
        weights: np.ndarray,
        upper_bounds: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate documents for one query's top k and their exact scores."""
        partial_scores = self._sum_lists(short_list_ids)
        docs = (
            partial_scores
            >= (threshold - upper_bounds).take(self._block_of_doc, mode="clip")
        ).nonzero()[0]
        if not len(docs):
            return docs, partial_scores[docs]

        def tighten_threshold(scores: np.ndarray) -> float:
            return max(threshold, np.partition(scores, -k)[-k] / _UPPER_BOUND_MARGIN)

        if len(docs) > (n_top_candidates := _CANDIDATES_PER_RESULT * k):
            block_ids = self._block_of_doc[docs]
            estimates = (
                partial_scores[docs] + (upper_bounds / self._block_sizes)[block_ids]
            )
            top_candidates = docs[
                np.argpartition(-estimates, n_top_candidates)[:n_top_candidates]
            ]
            threshold = tighten_threshold(
                self._scores(partial_scores, weights, top_candidates)
            )
            docs = docs[partial_scores[docs] + upper_bounds[block_ids] >= threshold]
        self.n_scored += len(docs)
        if len(docs) > k:
            approx_scores = self._scores(partial_scores, weights, docs)
            docs = docs[
                approx_scores * _UPPER_BOUND_MARGIN >= tighten_threshold(approx_scores)
            ]
        return docs, self._scores(partial_scores, weights.astype(np.float64), docs)

    def _sum_lists(self, list_ids: np.ndarray) -> np.ndarray:
        packed = self._lists[list_ids].tolist()
        starts = range(0, len(list_ids) or 1, _LISTS_PER_STEP)
        chunks = (b"".join(packed[start : start + _LISTS_PER_STEP]) for start in starts)
        return reduce(
            np.add,
            (
                np.bincount(*_unpack_postings(data), len(self._doc_ids))
                for data in chunks
            ),
        )

    def _scores(
        self, partial_scores: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        return partial_scores[docs] + self._long_gains.take(docs, axis=0) @ weights


def _unpack_postings(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    postings = np.frombuffer(data, np.int64)
    return postings & _DOC_ID_MASK, (postings & ~_DOC_ID_MASK).view(np.float64)


def _compute_block_offsets(lengths: np.ndarray, block_size: float) -> np.ndarray:
    """Return the offsets of blocks of about ``block_size`` tokens.

    A document longer than half the block size gets its own block.
    """
    long_doc_keys = np.arange(1, len(lengths) + 1) * (lengths > block_size / 2)
    return find_run_offsets(np.cumsum(lengths) // block_size, long_doc_keys)


def _compute_impact_scores(
    shard: Shard, queries: QueryBatch, idf: np.ndarray
) -> np.ndarray:
    """Return each posting's BM25 contribution per occurrence of its term in the query."""
    length_norms = queries.k1 * (
        1 - queries.b + queries.b * shard.lengths / queries.mean_length
    )
    impacts = np.repeat(idf * (queries.k1 + 1) / _SCORE_QUANTUM, np.diff(shard.bounds))
    impacts *= shard.counts
    impacts /= length_norms[shard.docs] + shard.counts
    return np.ceil(impacts, out=impacts).astype(np.float32) * np.float32(_SCORE_QUANTUM)
