"""End-to-end tests for the training jobs, evaluated by accuracy on held-out records."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from counterweight import TableSpec
from counterweight.lifestyle import RECORDS_SPEC
from counterweight.plans.predictability import run_predictability
from counterweight.queries import streams
from tests.helpers import (
    assert_valid_probabilities,
    balanced_accuracy,
    predict_labels,
    read_table,
    score_against_rule,
    to_pandas,
)


@pytest.fixture
def run(spark, medium_data):
    return lambda job, **options: to_pandas(job(spark, medium_data, **options))


@pytest.fixture(scope="module")
def truth(medium_data):
    return (
        read_table(medium_data, "train_rows")
        .set_index("id")
        .health_condition.sort_index()
    )


def assert_valid_submission(submission, data_dir, thresholds=(1, 1, 1), min_score=0.9):
    assert sorted(submission.id) == sorted(read_table(data_dir, "score_rows").id)
    assert_valid_probabilities(submission)
    assert (submission.health_condition == predict_labels(submission, thresholds)).all()
    assert score_against_rule(submission, data_dir) >= min_score


def assert_stratified(predictions, n_folds):
    counts = pd.crosstab(predictions.fold, predictions.actual)
    assert list(counts.index) == list(range(n_folds))
    assert (counts.max() - counts.min() <= 1).all()


@pytest.mark.parametrize("job", [streams.stream_model_scoring])
def test_scoring_with_saved_model(run, medium_data, job):
    assert_valid_submission(run(job), medium_data)


def test_predicts_all_target_classes_within_cardinality_limit(spark, tmp_path):
    def evaluate_predictability(n_classes):
        df = spark.range(4000).selectExpr("id", f"double(id % {n_classes}) AS clue")
        df = df.selectExpr("*", "string(clue) AS kind")
        spec = TableSpec("id", "label", RECORDS_SPEC.classes, ("clue",), ("kind",))
        return run_predictability(
            df, spec, "kind", {"all": ["clue"]}, str(tmp_path)
        ).first()

    assert evaluate_predictability(40).balanced_accuracy == 1.0
    with pytest.raises(ValueError, match="at most 100 values of kind"):
        evaluate_predictability(101)
