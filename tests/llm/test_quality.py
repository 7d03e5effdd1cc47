from __future__ import annotations

import zlib

import numpy as np
import pytest

from counterweight.llm.additive_model import AdditiveModel
from counterweight.llm.quality import (
    FEATURE_NAMES,
    extract_text_features,
    fit_quality_model,
    with_quality_score,
)
from counterweight.llm.queries import quality_scores, read_table
from counterweight.runtime import create_local_dataframe
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
)


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:4000], labels[:4000], n) for n in (0, 1)
    )
    assert pairwise_model.pairs.tolist() == [[1, 3]]
    assert (
        main_effects_model.predict(features[4000:]).round() == labels[4000:]
    ).mean() < 0.6
    assert (
        pairwise_model.predict(features[4000:]).round() == labels[4000:]
    ).mean() > 0.95


def test_additive_model_fits_non_monotonic_shape_function():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 1))
    model = AdditiveModel.fit(features, (np.abs(features[:, 0]) < 0.4).astype(int))
    assert model.predict(np.array([[-5], [-0.6], [0], [0.6]])).round().tolist() == [
        0,
        0,
        1,
        0,
    ]


def test_extracts_text_features():
    non_empty, empty = (
        dict(zip(FEATURE_NAMES, row))
        for row in extract_text_features([b"Go go 12.\nGo go 12.", b""])
    )
    expected = {
        "n_words": 6,
        "digits": 4 / 19,
        "doubled_words": 2 / 6,
        "repeated_lines": 0.5,
    }
    assert {name: non_empty[name] for name in expected} == pytest.approx(expected)
    assert empty == dict.fromkeys(FEATURE_NAMES, 0)


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    predictions = collect_by_id(quality_scores(spark, medium_data))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    labels = (
        read_table(spark, medium_data, "labels")
        .select("doc_id", "quality")
        .dropna()
        .collect()
    )
    for expected_label in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id, label in labels
            if label == expected_label and predictions[doc_id].held_out
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id].predicted == expected_label
                    for doc_id in held_out_ids
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, label ^ predictions[doc_id].held_out) for doc_id, label in labels
    ]
    create_local_dataframe(
        spark, flipped_labels, "doc_id bigint, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, medium_data, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == predictions


def test_handles_edge_case_rows_conflicting_columns_and_empty_tables(spark):
    # The spam text is synthetic.
    texts = [make_text(n, 40) if n % 2 else "$$$ BUY " * (9 + n) for n in range(60)]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (70, None),
        (71, ""),
        (None, make_text(1, 30_000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "quality", "features"
    )
    label_rows = [(n, n % 2) for n in range(60)] * 2 + [(70, None), (None, 1), (99, 0)]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, quality int")
    model = fit_quality_model(docs_df, labels_df, max_rows=50)
    scored_rows = with_quality_score(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and 0 <= scores[70] == scores[71] <= 1
    assert [round(scores[n]) for n in (*range(60), None)] == [0, 1] * 30 + [1]
    assert with_quality_score(docs_df.limit(0), model).count() == 0
    untrained_scores_df = with_quality_score(
        docs_df, fit_quality_model(docs_df, labels_df.limit(0))
    )
    assert {row.score for row in untrained_scores_df.collect()} == {0.5}
