from __future__ import annotations

import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import NaiveBayes

from counterweight import TableSpec
from counterweight.learning.classifiers import Classifier
from counterweight.learning.examples import prepare_training_set
from counterweight.learning.learners import (
    LEARNER_KINDS,
    BoostedTrees,
    DecisionTree,
    SparkEstimator,
    build_learner,
)
from counterweight.learning.search import search_models
from counterweight.lifestyle import CLASSES, RECORDS_SPEC, TRAIN_ROWS
from counterweight.operators.sampling import with_stratified_folds
from tests.helpers import assert_same_rows, to_pandas

LEARNERS = {kind: build_learner(kind).with_trees(2) for kind in LEARNER_KINDS}
LEARNERS["own"] = SparkEstimator(NaiveBayes, {"modelType": "gaussian"})


@pytest.fixture(scope="module")
def awkward_examples(spark, awkward_data):
    return prepare_training_set(TRAIN_ROWS.read(spark, awkward_data), RECORDS_SPEC)[1]


@pytest.fixture(scope="module")
def examples(spark, small_data):
    return prepare_training_set(
        TRAIN_ROWS.read(spark, small_data), RECORDS_SPEC, n_folds=2
    )[1]


def predict_probabilities(model, examples):
    return model.with_probabilities(examples.rows).select("id", "proba")


@pytest.mark.parametrize("name", LEARNERS)
def test_learner_fits_edge_case_data_and_reloads(
    spark, awkward_examples, tmp_path, name
):
    model = LEARNERS[name].fit(awkward_examples)
    model.save(spark, str(tmp_path))

    proba_df = predict_probabilities(model, awkward_examples)
    np.testing.assert_allclose(np.stack(to_pandas(proba_df).proba).sum(axis=1), 1)
    assert_same_rows(
        predict_probabilities(Classifier.load(spark, str(tmp_path)), awkward_examples),
        proba_df,
    )


@pytest.mark.parametrize("name", ["boosted_trees", "random_forest", "one_hot_logistic"])
@pytest.mark.parametrize("present", [[0], [0, 1]])
def test_probability_vector_includes_classes_missing_from_training(
    awkward_examples, name, present
):
    model = LEARNERS[name].fit(awkward_examples.of_classes(present))
    proba = np.stack(to_pandas(predict_probabilities(model, awkward_examples)).proba)
    assert proba.shape[1] == 3
    np.testing.assert_allclose(proba[:, present].sum(axis=1), 1, atol=0.01)


def test_class_balancing_produces_uniform_priors(examples):
    def get_priors(balanced):
        model = DecisionTree(depth=0, balanced=balanced).fit(examples)
        return predict_probabilities(model, examples).first().proba

    assert get_priors(True) == pytest.approx([1 / 3] * 3)
    assert get_priors(False) == pytest.approx(
        np.divide(examples.class_sizes, examples.n_rows)
    )


def test_search_with_zero_time_limit_keeps_first_candidate(examples):
    candidates = {"first": DecisionTree(depth=2), "second": DecisionTree()}
    assert search_models(examples, candidates, time_limit=0).tried == {"first": 1.0}


def test_search_cancels_candidate_exceeding_time_limit(examples):
    candidates = {"first": DecisionTree(depth=1), "slow": BoostedTrees(trees=5000)}
    start_time = time.monotonic()
    result = search_models(
        examples, candidates | {"last": DecisionTree()}, time_limit=6
    )
    assert time.monotonic() - start_time < 30
    assert (list(result.tried), result.skipped) == (["first"], ["slow", "last"])


def test_early_stopping_keeps_iteration_with_lowest_validation_loss(examples):
    binary_examples = examples.of_classes([1, 2])
    learner = BoostedTrees(
        trees=800, depth=3, early_stop=True, balanced=False, row_share=0.8
    )
    model = learner.fit(binary_examples)
    [losses] = model.losses
    assert model.n_trees == np.argmin(losses) + 1
    for iteration in range(len(losses) - learner.patience, len(losses)):
        assert losses[iteration] >= min(losses[:iteration]) - learner.min_improvement

    validation_pdf = to_pandas(
        model.with_probabilities(binary_examples.where_set_aside(True).rows)
    )
    true_class_proba = np.stack(validation_pdf.proba)[
        range(len(validation_pdf)), validation_pdf.label_code
    ]
    assert -np.log(true_class_proba).mean() == pytest.approx(min(losses))


def test_boosting_reaches_max_trees_while_loss_decreases(examples):
    learner = BoostedTrees(
        trees=24, depth=1, learning_rate=0.01, early_stop=True, min_improvement=0
    )
    assert learner.fit(examples.of_classes([0, 2])).n_trees == 24


def test_feature_importances_match_total_gain_of_saved_trees(spark, examples, tmp_path):
    model = BoostedTrees(trees=2, depth=3).fit(examples)
    model.save(spark, str(tmp_path))
    gains = np.zeros(len(examples.layout.names))
    for stage_dir in tmp_path.glob("stage_*/data"):
        for node in pq.read_table(stage_dir)["nodeData"].to_pylist():
            if node["leftChild"] >= 0:
                gains[node["split"]["featureIndex"]] += (
                    node["gain"] * node["impurityStats"][0]
                )
    np.testing.assert_allclose(model.importances(), gains / gains.sum())


@pytest.mark.parametrize("n_categories", [30, 300])
def test_categorical_handling_is_independent_of_cardinality(spark, n_categories):
    df = spark.range(3000).selectExpr(
        "id",
        f"string(id % {n_categories}) AS kind",
        "if(id % 3 = 0, 'fit', 'at-risk') AS label",
    )
    _, examples = prepare_training_set(
        df, TableSpec("id", "label", CLASSES, categorical=("kind",))
    )
    for unordered in (False, True):
        learner = DecisionTree(depth=2, min_leaf_rows=1, unordered_codes=unordered)
        [tree] = learner.fit(examples).stages
        assert ("feature 0 in {" if unordered else "feature 0 <=") in tree.toDebugString

    logistic_model = LEARNERS["one_hot_logistic"].fit(examples)
    assert logistic_model.stages[0].numFeatures == n_categories
    predictions_pdf = to_pandas(logistic_model.with_probabilities(examples.rows))
    assert (
        np.stack(predictions_pdf.proba).argmax(axis=1) == predictions_pdf.label_code
    ).all()


def test_tree_allows_fewer_bins_than_categories(examples):
    assert DecisionTree(bins=2).fit(examples).importances().sum() == pytest.approx(1)


def test_build_learner_rejects_unknown_kind():
    with pytest.raises(ValueError, match="Unknown learner kind"):
        build_learner("perceptron")
