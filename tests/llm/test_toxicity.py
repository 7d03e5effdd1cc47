from __future__ import annotations

import numpy as np
from pyspark.sql.functions import avg, col

from counterweight.llm.arrays import counts_to_offsets
from counterweight.llm.classifier_chain import ClassifierChain
from counterweight.llm.queries import read_table, toxicity_scores
from counterweight.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity
from counterweight.runtime import create_local_dataframe
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
)


def fit(rows, labels, folds=3):
    features = np.array([feature for row in rows for feature in row], np.int32)
    return ClassifierChain.fit(
        features, counts_to_offsets([len(row) for row in rows]), labels, folds
    )


def test_downstream_classifier_uses_upstream_predictions():
    is_positive = np.arange(600) % 4 == 0
    chain = fit(
        [[n % 40] for n in range(600)], {"first": is_positive, "second": is_positive}
    )
    assert chain.links["second"].chain_weights[0] > 3
    probabilities = chain.predict(np.array([0, 1]), np.array([4, 5], np.int32), 3)
    assert (probabilities.round() == [[1, 1], [0, 0], [0, 0]]).all()


def test_overfitted_upstream_classifier_gets_low_weight():
    # Each feature is just frequent enough to be selected on the full data, but not if one of its rows is held out.
    is_positive = np.arange(120) < 6
    rows = [[n // 2] if n < 6 else [] for n in range(120)]
    chain = fit(rows, {"first": is_positive, "second": is_positive}, folds=120)
    assert len(chain.links["first"].features) == 3
    assert chain.links["second"].chain_weights[0] < 0.5


def test_classifies_held_out_documents_accurately(spark, medium_data):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    english_df = docs_df.filter("lang = 'en'")
    chain = fit_toxicity_model(english_df, labels_df.filter("doc_id % 3 > 0"))
    assert list(chain.links) == ["insult", "contempt", "obscenity", "threat", "toxic"]
    held_out_df = with_toxicity(english_df, chain).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    positive_rate = avg((col("toxicity.toxic") >= 0.5).cast("int"))
    rates_by_label = dict(held_out_df.groupBy("toxic").agg(positive_rate).collect())
    assert rates_by_label[1] >= 0.9 and rates_by_label[0] <= 0.02


def test_handles_custom_categories_and_edge_case_rows(spark):
    # The two marker words are synthetic.
    examples = [
        ("grumblewort", 1, 0, 1),
        ("snarfle", 0, 1, 1),
        ("", 0, 0, 0),
        ("", 0, 0, 0),
    ] * 30
    docs_df = documents(
        spark,
        [f"{make_text(n, 30)} {example[0]}" for n, example in enumerate(examples)],
    )
    label_rows = [(n, *example[1:]) for n, example in enumerate(examples)] + [
        (2, None, 1, 1),
        (None, 1, 1, 1),
    ]
    labels_df = create_local_dataframe(
        spark, label_rows * 2, "doc_id bigint, rude int, cruel int, any int"
    )
    chain = fit_toxicity_model(
        docs_df.union(docs_df), labels_df, ["rude", "cruel", "any"], {}, max_rows=100
    )

    texts = [
        "GRUMBLEWORTS!",
        f"{make_text('long', 30_000)} snarfle",
        make_text("long", 30_000),
        "",
        None,
    ]
    edge_cases_df = with_conflicting_columns(documents(spark, texts), "toxicity", "any")
    predictions = collect_by_id(with_toxicity(edge_cases_df, chain))
    assert [tuple(map(round, predictions[n].toxicity)) for n in range(5)] == [
        (1, 0, 1),
        (0, 1, 1),
        *[(0, 0, 0)] * 3,
    ]
    non_toxic_df = drop_toxic(edge_cases_df.union(edge_cases_df), chain)
    assert non_toxic_df.columns == edge_cases_df.columns
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [2, 2, 3, 3, 4, 4]
    assert drop_toxic(edge_cases_df.limit(0), chain).count() == 0
    assert (
        drop_toxic(
            edge_cases_df, fit_toxicity_model(docs_df.limit(0), labels_df, ["any"])
        ).count()
        == 5
    )


def test_job_scores_every_document(spark, small_data):
    rows = collect_by_id(toxicity_scores(spark, small_data)).values()
    assert len(rows) == read_table(spark, small_data, "documents").count()
    assert all(0 <= row.score <= 1 and row.toxic == (row.score >= 0.5) for row in rows)
    assert 0 < sum(row.toxic for row in rows) < len(rows) / 4
