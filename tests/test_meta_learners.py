from __future__ import annotations

import numpy as np
import pytest
from counterweight.queries import stacks, stacks_sql
from tests.helpers import (
    LABELS,
    PROBABILITY_COLUMNS,
    assert_valid_probabilities,
    balanced_accuracy,
    predict_labels,
    run_sql,
    score_against_rule,
    to_pandas,
)


@pytest.fixture(scope="module")
def meta_features(medium_data):
    return run_sql(stacks_sql.STACK_META_FEATURES, medium_data).to_pandas()


def fit_reference_logistic(features: np.ndarray, labels: np.ndarray):
    """Fit a class-balanced, L2-regularized multinomial logistic model using Newton's method."""

    def add_intercept(x):
        return np.column_stack([x, np.ones(len(x))])

    def predict_proba(x):
        exp_logits = np.exp(add_intercept(x) @ coefficients)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    x = add_intercept(features)
    weights = (len(labels) / 3 / np.bincount(labels))[labels, None]
    coefficients = np.zeros((x.shape[1], 3))
    l2_penalty = np.repeat([1.0] * features.shape[1] + [1e-9], 3)
    for _ in range(25):
        p = predict_proba(features)
        gradient = ((x * weights).T @ (p - np.eye(3)[labels])).ravel()
        softmax_jacobian = p[:, :, None] * (np.eye(3) - p[:, None, :])
        hessian = np.einsum(
            "ri,rab,rj->iajb", x * weights, softmax_jacobian, x, optimize=True
        )
        step = np.linalg.solve(
            hessian.reshape(len(l2_penalty), -1) + np.diag(l2_penalty),
            gradient + l2_penalty * coefficients.ravel(),
        )
        coefficients -= step.reshape(coefficients.shape)
    return predict_proba


def test_logistic_stack_matches_reference_solution(spark, medium_data, meta_features):
    actual = to_pandas(stacks.meta_logistic(spark, medium_data)).merge(meta_features)
    train_pdf = actual[actual.dataset == "train"]
    labels = train_pdf.label_code.to_numpy(int)
    expected = fit_reference_logistic(np.stack(train_pdf.meta), labels)(
        np.stack(actual.meta)
    )

    assert len(actual) == len(meta_features)
    assert_valid_probabilities(actual)
    assert (
        np.quantile(np.abs(actual[PROBABILITY_COLUMNS] - expected).max(axis=1), 0.99)
        < 0.01
    )
    assert balanced_accuracy(np.array(LABELS)[labels], train_pdf.predicted) >= 0.91


def test_boosted_stack_is_accurate(spark, medium_data, meta_features):
    actual = to_pandas(stacks.meta_boosted(spark, medium_data)).merge(meta_features)
    train_pdf = actual[actual.dataset == "train"]
    score_pdf = actual[actual.dataset == "score"]

    assert len(actual) == len(meta_features)
    assert_valid_probabilities(actual)
    assert (actual.predicted == predict_labels(actual)).all()
    assert (
        balanced_accuracy(
            np.take(LABELS, train_pdf.label_code.astype(int)), train_pdf.predicted
        )
        >= 0.91
    )
    assert (
        score_against_rule(
            score_pdf.assign(health_condition=score_pdf.predicted), medium_data
        )
        >= 0.9
    )


def test_class_weights_are_a_local_optimum(spark, medium_data, meta_features):
    train_pdf = meta_features[meta_features.dataset == "train"]
    actual = to_pandas(stacks.meta_class_weights(spark, medium_data))
    weights = actual.pivot(index="model", columns="health_condition", values="weight")[
        LABELS
    ]
    weights = weights.to_numpy().ravel()

    def score_weights(candidate):
        class_scores = (
            (np.stack(train_pdf.meta) * candidate).reshape(-1, 4, 3).sum(axis=1)
        )
        return balanced_accuracy(train_pdf.label_code, class_scores.argmax(axis=1))

    assert (weights >= 0).all()
    assert actual.start_ba[0] == pytest.approx(score_weights(np.ones(12)))
    assert actual.tuned_ba[0] == pytest.approx(score_weights(weights))
    assert actual.tuned_ba[0] > actual.start_ba[0]
    for mask in np.eye(12, dtype=bool):
        for factor in (0.5, 2):
            assert (
                score_weights(np.where(mask, factor, 1) * weights)
                <= actual.tuned_ba[0] + 0.001
            )
