"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own input partition, so the text is never shuffled and frequent terms cause
no skew. Document frequencies and the mean document length are aggregated over all shards and sent
to the shards with the queries, in blocks of bounded size. Because every shard scores with the same
global statistics, merging the per-shard results gives the exact top k for the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, size

from counterweight.llm.arrays import from_list_array, unique_counts
from counterweight.llm.batches import map_text_batches, iter_text_chunks, utf8_bytes
from counterweight.llm.block_max import (
    MAX_SHARD_DOCS,
    TopKCollector,
    QueryBatch,
    Shard,
    ShardSearcher,
)
from counterweight.llm.tables import split_by_size, deduplicate_by_doc_id, materialize
from counterweight.llm.words import TokenizedTexts
from counterweight.runtime import union_all

_SHARD_DTYPES = {
    "doc_ids": np.int64,
    "lengths": np.int32,
    "terms": np.int64,
    "bounds": np.int32,
    "docs": np.int16,
    "counts": np.int32,
}
_SHARD_SCHEMA = ", ".join(
    ["n_docs bigint, n_words bigint", *[f"{name} binary" for name in _SHARD_DTYPES]]
)
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"


@dataclass(frozen=True)
class SearchIndex:
    """Index shards (one per row), per-term document frequencies and corpus totals."""

    shards: DataFrame
    frequencies: DataFrame
    n_docs: int
    n_words: int


def build_index(docs: DataFrame, shard_words: int = 4_000_000) -> SearchIndex:
    """Build an inverted index of all words, in shards of about ``shard_words`` words.

    Matching ignores case and punctuation. Null and empty texts count as documents of length 0.
    Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null id
    are dropped because results could not reference them. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), utf8_bytes().alias("text")
    )
    texts = deduplicate_by_doc_id(texts.filter("doc_id IS NOT NULL"))
    shards = texts.mapInArrow(partial(_build_shards, shard_words), _SHARD_SCHEMA)
    shards = materialize(shards, "shards", rows_per_file=1)
    shard_frequencies = shards.select("terms", "bounds").mapInArrow(
        _count_document_frequencies, "term bigint, n_docs int"
    )
    frequencies = materialize(
        shard_frequencies.groupBy("term").agg(F.sum("n_docs").alias("n_docs")),
        "frequencies",
    )
    n_docs, n_words = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    return SearchIndex(shards, frequencies, n_docs or 0, n_words or 0)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 2_000_000,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``query_id`` and ``text``; null and duplicate ids are handled as in
    ``build_index``. Each occurrence of a query term is weighted by the IDF
    ln(1 + (N - n + 0.5) / (n + 0.5)). Ties are broken by ascending ``doc_id``. Only documents that
    share a term with the query match, so a null or empty query returns no rows. The index is
    scanned once per ``block_terms`` query terms, in ``n_tasks`` tasks (default: one per core).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = deduplicate_by_doc_id(
        queries.selectExpr("bigint(query_id) AS doc_id", "text").dropna()
    )
    term_counts = map_text_batches(
        _count_terms, "terms array<bigint>, counts array<int>"
    ).alias("counted")
    term_counts = materialize(
        texts.select("doc_id", term_counts).select("doc_id", "counted.*"), "queries"
    )
    # A task reuses its score thresholds across shards and emits only its local top k, so more
    # shards per task means more pruning and fewer hits to merge.
    shards = index.shards.coalesce(
        n_tasks or queries.sparkSession.sparkContext.defaultParallelism
    )
    hits = []
    for block in split_by_size(term_counts, "doc_id", size("terms") + 1, block_terms):
        search_block = partial(
            _search_shards, *_collect_query_batch(block, index, k1, b), k
        )
        hits.append(
            materialize(
                _rank_top_k(shards.mapInArrow(search_block, _HITS_SCHEMA), k), "hits"
            )
        )
    return union_all(hits)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _collect_query_batch(
    block: DataFrame, index: SearchIndex, k1: float, b: float
) -> tuple[np.ndarray, QueryBatch]:
    query_terms = block.select(explode("terms").alias("term")).distinct()
    term_stats = (
        query_terms.join(index.frequencies, "term", "left")
        .fillna(0)
        .toArrow()
        .sort_by("term")
    )
    vocabulary = term_stats["term"].to_numpy()
    doc_freqs = term_stats["n_docs"].to_numpy()
    rows = block.toArrow()
    terms, offsets = from_list_array(rows["terms"])
    return rows["doc_id"].to_numpy(), QueryBatch(
        bounds=offsets,
        terms=np.searchsorted(vocabulary, terms).astype(np.int32),
        counts=from_list_array(rows["counts"])[0],
        vocabulary=vocabulary,
        idf=np.log1p((index.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        mean_length=index.n_words / index.n_docs if index.n_words else 1.0,
        k1=k1,
        b=b,
    )


def _build_shards(
    shard_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks, n_docs, n_words = [], 0, 0
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            if chunks and (
                n_words >= shard_words or n_docs + len(texts) > MAX_SHARD_DOCS
            ):
                yield _serialize_shard(chunks)
                chunks, n_docs, n_words = [], 0, 0
            words = TokenizedTexts.normalised(texts)
            doc_ids = batch["doc_id"][rows].to_numpy().copy()
            chunks.append((doc_ids, words.counts, words.hashes().view(np.int64)))
            n_docs = n_docs + len(texts)
            n_words = n_words + len(words.starts)
    if chunks:
        yield _serialize_shard(chunks)


def _serialize_shard(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    shard = Shard.build(*map(np.concatenate, zip(*chunks)))
    totals = {"n_docs": [len(shard.doc_ids)], "n_words": [int(shard.lengths.sum())]}
    return pa.record_batch(
        totals | {name: [vars(shard)[name].tobytes()] for name in _SHARD_DTYPES}
    )


def _deserialize_shard_arrays(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        names = [name for name in batch.column_names if name in _SHARD_DTYPES]
        for row in range(batch.num_rows):
            buffers = {name: batch[name][row].as_py() for name in names}
            yield {
                name: np.frombuffer(data, _SHARD_DTYPES[name])
                for name, data in buffers.items()
            }


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for arrays in _deserialize_shard_arrays(batches):
        yield pa.record_batch(
            {"term": arrays["terms"], "n_docs": np.diff(arrays["bounds"])}
        )


def _count_terms(texts: list[bytes]) -> list[tuple]:
    words = TokenizedTexts.normalised(texts)
    hashes = words.hashes().view(np.int64)
    term_counts = (
        unique_counts(hashes[start:end])
        for start, end in pairwise(words.bounds.tolist())
    )
    return [(terms, counts.astype(np.int32)) for terms, counts in term_counts]


def _search_shards(
    query_ids: np.ndarray,
    queries: QueryBatch,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    top_k = TopKCollector(len(query_ids), k)
    for arrays in _deserialize_shard_arrays(batches):
        ShardSearcher(Shard(**arrays), queries).improve(top_k)
    hit_indices = np.nonzero(top_k.scores)
    columns = [
        query_ids[hit_indices[0]],
        top_k.doc_ids[hit_indices],
        top_k.scores[hit_indices],
    ]
    yield pa.record_batch(columns, ["query_id", "doc_id", "score"])
