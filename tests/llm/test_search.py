from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from counterweight.llm.block_max import TopKCollector, QueryBatch, Shard, ShardSearcher
from counterweight.llm.queries import read_table, similar_documents
from counterweight.llm.search import build_index, search
from tests.llm.corpora import documents, make_text, with_conflicting_columns, words


def brute_force_search(texts, queries, k):
    """Return the expected top-k rows per query by scoring every query-document pair with BM25."""

    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").casefold()))

    term_freqs = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    mean_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)
    doc_freq = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    rows = []
    for query_id, query_tf in sorted(
        (key, count_terms(text)) for key, text in queries.items()
    ):
        scores = {}
        for doc_id, tf in term_freqs.items():
            norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            if matched_terms := sorted(query_tf.keys() & tf):
                term_scores = (
                    query_tf[t] * idf[t] * tf[t] * 2.2 / (tf[t] + norm)
                    for t in matched_terms
                )
                scores[doc_id] = sum(term_scores)
        top_k = sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:k]
        rows += [
            (query_id, rank, doc_id, pytest.approx(scores[doc_id]))
            for rank, doc_id in enumerate(top_k, 1)
        ]
    return rows


def make_queries(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "query_id")


def test_search_matches_brute_force_across_shards_and_query_blocks(spark):
    vocabulary = words("vocabulary", 3000)
    zipf_weights = [1 / rank for rank in range(1, 3001)]
    token_lists = (
        random.Random(n).choices(vocabulary, zipf_weights, k=3 + n % 200)
        for n in range(900)
    )
    texts = list(map(" ".join, token_lists))
    texts += [texts[40]] * 30 + [None, "", make_text("long", 40_000)]
    random.Random(0).shuffle(texts)
    queries = [
        *texts[::25],
        vocabulary[0].upper(),
        "unheard-of",
        "",
        None,
        make_text("long", 3000),
    ]
    index = build_index(documents(spark, texts, partitions=2), shard_words=10_000)
    assert index.shards.count() > 2
    result_df = search(index, make_queries(spark, queries), k=7, block_terms=2000)
    expected = brute_force_search(dict(enumerate(texts)), dict(enumerate(queries)), 7)
    assert sorted(result_df.collect()) == expected


def test_block_max_pruning_skips_most_documents():
    terms = np.random.default_rng(0).zipf(1.3, 4000 * 50) % 5000
    shard = Shard.build(np.arange(4000), np.full(4000, 50), terms)
    query_terms = np.unique(terms[:50])
    doc_freq = np.array(
        [(terms.reshape(-1, 50) == term).any(axis=1).sum() for term in query_terms]
    )
    query_tf = np.ones(len(query_terms), int)
    idf = np.log1p((4000.5 - doc_freq) / (doc_freq + 0.5))
    offsets = np.array([0, len(query_terms)])
    term_indices = np.arange(len(query_terms))
    query = QueryBatch(
        offsets,
        term_indices,
        query_tf,
        query_terms,
        idf,
        mean_length=50,
        k1=1.2,
        b=0.75,
    )
    searcher = ShardSearcher(shard, query)
    collector = TopKCollector(1, 5)
    searcher.improve(collector)
    assert collector.doc_ids[0, 0] == 0 and searcher.n_scored < 1000


def test_handles_edge_case_ids_conflicting_columns_and_empty_tables(spark):
    rows = [(5, "b c"), (5, "b c"), (5, "a"), (None, "b"), (2**40, "c c"), (-1, None)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "rank", "terms", "query_id"
    )
    index = build_index(docs_df)
    queries_df = make_queries(spark, [(1, "a b c"), (1, "a b c"), (None, "b")])
    expected = brute_force_search({5: "b c", 2**40: "c c", -1: None}, {1: "a b c"}, 10)
    assert sorted(search(index, queries_df).collect()) == expected
    assert search(index, queries_df.limit(0)).count() == 0
    for no_text_df in (docs_df.limit(0), docs_df.filter("text IS NULL")):
        assert search(build_index(no_text_df), queries_df).count() == 0


def test_job_matches_brute_force(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 20 == 0}
    assert sorted(similar_documents(spark, small_data).collect()) == brute_force_search(
        texts, queries, 10
    )
