from __future__ import annotations

import pytest

import corpus_pipeline
from counterweight.llm.queries import read_table
from counterweight.llm.tables import materialize
from counterweight.runtime import create_local_dataframe
from tests.llm.corpora import replace_random_words, make_text, with_conflicting_columns

BENCHMARK_ITEM = make_text("item", 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus of 60 labelled documents plus edge cases and return its path."""
    texts = {n: make_text(n, 60) + " you idiot" * (n % 4 == 0) for n in range(60)}
    texts |= {
        100: f"{make_text(100, 50)} Idiot!",
        101: make_text("copied", 200),
        102: replace_random_words(make_text("copied", 200), 1, 1),
        103: f"{make_text(103, 50)} {BENCHMARK_ITEM}",
        104: f'{make_text(104, 50)} pwd = "n0t!real"',
        105: None,
        106: "",
        107: make_text(107, 20_000),
        None: make_text(108, 50),
    }
    rows = [
        (doc_id, text, "en", ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = create_local_dataframe(spark, rows, schema)
    label_rows = [(n, int(n % 4 == 0)) for n in range(60)]
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "kept", "digest", "taken", "toxicity"
        ),
        "labels": create_local_dataframe(spark, label_rows, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    toxic_ids = {100, *range(0, 60, 4)}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {102}, {103}, set()]
    ):
        output_df = materialize(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, output_df)
        )
        assert input_ids - output_ids == dropped_ids
        docs_df = output_df
    assert docs_df.count() == len(output_ids)
    redacted = docs_df.filter("doc_id = 104").first()
    assert redacted.text.endswith('pwd = "[REDACTED]"') and redacted.n_chars == len(
        redacted.text
    )

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in mixed_rows} == output_ids - {105, 106}
    assert all(
        row.n_chars == len(row.text) and row.taken == "mine" for row in mixed_rows
    )
    n_words = sum(len((row.text or "").split()) for row in docs_df.collect())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * n_words, abs=3
    )


def test_all_stages_handle_empty_input(spark, folder):
    docs_df = read_table(spark, folder, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder), name)
    assert docs_df.count() == 0
