from __future__ import annotations

from collections import Counter

import pytest

from counterweight.llm.mixing import (
    MixtureConfig,
    allocate_word_budget,
    mix_sources,
    cyclic_weights,
)
from counterweight.llm.queries import TRAINING_MIXTURE, source_mix
from counterweight.runtime import create_local_dataframe
from tests.llm.corpora import collect_by_id, make_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def docs(spark):
    sources = ["hot", "hot", "hot", "hot", "Z", "é", None]
    rows = [(n, make_text(n, 1 + n % 23), sources[n % 7]) for n in range(400)]
    return create_local_dataframe(spark, rows, SCHEMA)


def assert_exact_budgets(rows):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == int(source_rows[0].target)
        epochs = int(source_rows[0].target) // max(source_rows[0].source_size, 1)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
            for row in source_rows
        )
        assert sum(1 for row in source_rows if row.size and row.taken % row.size) <= 1


def test_redistributes_excess_budget_from_capped_sources():
    config = MixtureConfig(cyclic_weights(3, 1, 2), volume=1.5, max_epochs=2)
    source_sizes = {None: 500, "a": 10, "b": 1000, "c": 490}
    assert config.targets(source_sizes) == {"a": 20, "b": 1000, "c": 980, None: 1000}
    assert MixtureConfig({"a": 1, "b": 3}, 0.1).targets(
        {"a": 100, "b": 100, "c": 200}
    ) == {
        "a": 10,
        "b": 30,
        "c": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"a": -1}).targets({"a": 1})


def test_budgets_are_exact_regardless_of_partitioning(docs, configure):
    baseline = collect_by_id(allocate_word_budget(docs, TRAINING_MIXTURE))
    assert_exact_budgets(list(baseline.values()))
    configure("spark.sql.shuffle.partitions", "23")
    assert (
        collect_by_id(allocate_word_budget(docs.repartition(5), TRAINING_MIXTURE))
        == baseline
    )


def test_different_seeds_sample_different_documents(docs):
    first_ids, second_ids = (
        set(
            collect_by_id(mix_sources(docs, MixtureConfig({"hot": 1}, 0.25, seed=seed)))
        )
        for seed in (1, 2)
    )
    assert 0.2 < len(first_ids & second_ids) / len(first_ids) < 0.7


def test_mixed_texts_match_word_allocations(docs):
    allocations = collect_by_id(allocate_word_budget(docs, TRAINING_MIXTURE))
    word_counts = Counter()
    mixed_rows = mix_sources(docs, TRAINING_MIXTURE).collect()
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    for row in mixed_rows:
        assert row.text.split() == allocations[row.doc_id].text.split()[: row.n_words]
        word_counts[row.doc_id] += row.n_words
    assert word_counts == {
        doc_id: row.taken for doc_id, row in allocations.items() if row.taken
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, " a\tb\x0bc\xa0d ", "x")] * 3 + [(None, "e f", "x"), (2, None, None)]
    rows += [(3, "", "empty"), (4, make_text(4, 50_000), "long")]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "size", "own", "rest", "Epoch"
    )
    allocations = allocate_word_budget(docs_df, TRAINING_MIXTURE).collect()
    assert sorted(row.size for row in allocations) == [0, 0, 2, 3, 3, 3, 50_000]
    assert_exact_budgets(allocations)
    mixed_rows = mix_sources(docs_df, TRAINING_MIXTURE).collect()
    assert sum(row.n_words for row in mixed_rows) == sum(
        row.taken for row in allocations
    )
    assert {(row.size, row.own, row.rest, row["odd.name"]) for row in mixed_rows} == {
        ("mine",) * 4
    }
    assert "Epoch" not in mixed_rows[0]
    assert mix_sources(docs_df.limit(0), TRAINING_MIXTURE).count() == 0


def test_job_meets_every_source_budget(spark, small_data):
    assert_exact_budgets(source_mix(spark, small_data).collect())
