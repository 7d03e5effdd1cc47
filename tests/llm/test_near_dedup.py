from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from counterweight.llm.components import connected_components
from counterweight.llm.minhash import (
    MinHashConfig,
    symmetric_difference_lower_bound,
    parity_sketch,
)
from counterweight.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from counterweight.llm.queries import near_duplicates, read_table
from counterweight.runtime import create_local_dataframe
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    make_text,
    with_conflicting_columns,
    words,
)


def brute_force_components(texts, shingle_size):
    """Return expected rows (shingle count and component) by doc_id, using all-pairs Jaccard similarity."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        n_shingles = max(len(tokens) - shingle_size + 1, bool(tokens))
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + shingle_size]) for i in range(n_shingles)
        }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if components[a] != components[b] and shingle_sets[a]:
            if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                low, high = sorted((components[a], components[b]))
                components = {
                    key: low if value == high else value
                    for key, value in components.items()
                }
    return {
        key: (key, len(shingle_sets[key]), components[key], key == components[key])
        for key in texts
    }


def test_groups_match_brute_force_with_small_tiles(spark, as_if_large):
    base = make_text("base", 150)
    chain = words("chain", 400)
    boundary = words("limit", 104)
    texts = [replace_random_words(base, n, n % 7) for n in range(60)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(boundary), " ".join(boundary[:84]), " ".join(boundary[21:])]
    texts += [f"{make_text('notice', 40)} {make_text(n, 15)}" for n in range(20)]
    texts += [None, "", " \n", "One two", "one\tTWO", "two one", "É", "é"]
    texts += [
        make_text("long", 30_000),
        replace_random_words(make_text("long", 30_000), 1, 300),
    ]
    random.Random(0).shuffle(texts)
    result = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts), tile_rows=7)
    )
    assert result == brute_force_components(dict(enumerate(texts)), 5)
    original, at_threshold, below_threshold = (
        result[texts.index(" ".join(tokens))].component_id
        for tokens in (boundary, boundary[:84], boundary[21:])
    )
    assert original == at_threshold != below_threshold


def test_large_groups_below_similarity_threshold_are_not_merged(spark):
    first = make_text("first", 300)
    second = replace_random_words(first, "second", 11)
    texts = [f"{text} {n}" for n in range(300) for text in (first, second)]
    result = collect_by_id(find_near_duplicate_groups(documents(spark, texts)))
    assert [result[n].component_id for n in range(600)] == [0, 1] * 300


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_text(1, 200)
    rows = [
        (7, text),
        (7, text),
        (7, None),
        (9, replace_random_words(text, 1, 1)),
        (None, text),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "row", "count"
    )
    docs_df = docs_df.select(
        "kept", *[f"`{name}`" for name in docs_df.columns if name != "kept"]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        doc_id: (row.text, row.kept)
        for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {
        3: (None, "mine"),
        7: (text, "mine"),
        None: (text, "mine"),
    }


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(near_duplicates(spark, small_data)) == brute_force_components(
        texts, 4
    )


def test_minhash_collisions_follow_binomial_distribution():
    config = MinHashConfig()
    hashes = np.random.default_rng(0).integers(0, 2**64, (500, 100), np.uint64)
    left, right = (
        config.signatures(list(subsets)) for subsets in (hashes[:, :90], hashes[:, 10:])
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=1)
    assert collisions.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, abs=0.5)
    assert collisions.min() >= config.min_collisions > 64
    with pytest.raises(ValueError, match="more coordinates"):
        MinHashConfig(min_percent=10, coordinates=16)


def test_parity_sketches_never_overestimate_symmetric_difference():
    hashes = np.random.default_rng(1).integers(0, 2**64, 400, np.uint64)
    for size in range(20, 380, 7):
        bound = symmetric_difference_lower_bound(
            parity_sketch(hashes[:size]), parity_sketch(hashes[5 : size + 15])
        )
        assert 10 <= bound <= 20


def test_shuffled_path_graph_is_one_connected_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = [*zip(nodes, nodes[1:]), (50, 50), (61, 60), (60, 61)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == [
        *[(node, 0) for node in range(1, 40)],
        (61, 60),
    ]
