from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from counterweight.llm.decontamination import (
    ContaminationConfig,
    detect_contamination,
    drop_contaminated,
)
from counterweight.llm.queries import benchmark_leaks, read_table
from counterweight.llm.simhash import BitPrefixSums, HammingIndex
from counterweight.runtime import create_local_dataframe
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    make_text,
    with_conflicting_columns,
)


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").casefold())
    return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]


def brute_force_similarities(texts, items):
    """Return similarities of at least 0.8 by (doc_id, item_id), using an item-length sliding window."""
    items = {
        item_id: shingles(text) for item_id, text in items.items() if shingles(text)
    }
    item_freq = Counter(shingle for item in items.values() for shingle in set(item))
    similarities = {}
    for doc_id, text in texts.items():
        doc_shingles = shingles(text)
        for item_id, item in items.items():
            weights = {
                shingle: math.log1p(len(items) / item_freq[shingle]) for shingle in item
            }
            starts = [i for i, shingle in enumerate(doc_shingles) if shingle in weights]
            overlaps = [
                weights.keys() & doc_shingles[i : i + len(item)] for i in starts
            ]
            max_weight = max(
                (sum(map(weights.get, overlap)) for overlap in overlaps), default=0
            )
            if max_weight >= (0.8 - 1e-9) * sum(weights.values()):
                similarities[doc_id, item_id] = max_weight / sum(weights.values())
    return similarities


def benchmark(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts), "item_id bigint, text string"
    )


def collect_similarities(df):
    rows = df.collect()
    return {
        (row.doc_id, leak.item_id): leak.similarity
        for row in rows
        for leak in row.leaks
    }


def test_fingerprints_match_bitwise_majority_vote():
    hashes = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    for window_size in (1, 9, 255):
        votes = np.lib.stride_tricks.sliding_window_view(bits, window_size, axis=0).sum(
            axis=2
        )
        expected = np.packbits(2 * votes > window_size).view(np.uint64)
        assert (BitPrefixSums(hashes).fingerprints(window_size) == expected).all()
    assert len(BitPrefixSums(hashes[:3]).fingerprints(9)) == 0


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_returns_exactly_the_pairs_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(50)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 13)) for n in range(3000)
    ]
    probes = np.tile(fingerprints, 60) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).close_pairs(probes))) == set(
        zip(*expected)
    )


def test_leaks_match_brute_force_regardless_of_block_size(spark):
    prompt = make_text("prompt", 12)
    items = [make_text(f"item{size}", size) for size in (5, 8, 15, 40, 90, 700)]
    items += [f"{prompt} {make_text(f'question{n}', 10)}" for n in range(3)] + [
        "too short",
        "",
        None,
    ]
    texts = [
        f"{make_text(n, 30)} {item} {make_text(-n, 30)}" for n, item in enumerate(items)
    ]
    texts += [
        items[3].upper().replace(" ", " —\n"),
        " ".join(items[4].split()[:75]),
        prompt,
    ]
    texts += [
        " ".join(items[4].split()[:45]),
        " ".join(items[4].split()[45:]),
        "",
        None,
    ]
    texts += [
        " ".join(reversed(items[3].split())),
        f"{make_text(1, 40_000)} {items[2]} {items[3]}",
    ]
    expected = brute_force_similarities(dict(enumerate(texts)), dict(enumerate(items)))
    assert len(expected) == 13
    for config in (ContaminationConfig(), ContaminationConfig(block_words=400)):
        report_df = detect_contamination(
            documents(spark, texts), benchmark(spark, items), config
        )
        assert collect_similarities(report_df) == pytest.approx(expected)
    assert collect_by_id(report_df)[3].leaks[0].first_word == 30


def test_high_recall_for_edited_leaks_near_similarity_threshold(spark):
    items = [make_text(f"item{n}", 29 + n % 70) for n in range(300)]
    texts = [
        f"{make_text(n, 20)} {replace_random_words(item, n, (len(item.split()) - 4) // 25)} {make_text(-n, 20)}"
        for n, item in enumerate(items)
    ]
    expected = brute_force_similarities(dict(enumerate(texts)), dict(enumerate(items)))
    actual = collect_similarities(
        detect_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.98 * len(expected) > 290


def test_handles_edge_case_rows_conflicting_columns_and_empty_tables(spark):
    item = make_text("item", 20)
    rows = [(1, item), (1, item), (1, "clean"), (None, item), (None, None)]
    docs_df = with_conflicting_columns(documents(spark, rows), "digest", "leaks")
    items_df = benchmark(spark, [item])
    report_rows = detect_contamination(docs_df, items_df.union(items_df)).collect()
    assert sorted(len(row.leaks) for row in report_rows) == [0, 0, 1, 1, 1]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert {row.text for row in clean_df.collect()} == {"clean", None}
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 5
    assert detect_contamination(docs_df.limit(0), items_df).count() == 0


def test_job_matches_brute_force(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    items = dict(read_table(spark, small_data, "benchmark").collect())
    rows = benchmark_leaks(spark, small_data).collect()
    assert len(rows) == len(texts)
    actual = {
        (row.doc_id, item_id)
        for row in rows
        if row.contaminated
        for item_id in row.item_ids
    }
    assert actual == set(brute_force_similarities(texts, items)) != set()
