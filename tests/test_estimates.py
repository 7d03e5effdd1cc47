"""Tests that approximate jobs match exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from counterweight.lifestyle import CLASSES, RECORDS_SPEC
from counterweight.operators import roc
from counterweight.queries import blends, blends_sql, evaluation, preparation, profiling
from counterweight.runtime import create_local_dataframe
from tests.helpers import LABELS, read_table, run_sql, to_pandas


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate: float, values: pd.Series, q: float) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    train_pdf = read_table(data_dir, "train_rows")
    scopes = {"all": train_pdf, **dict(list(train_pdf.groupby("health_condition")))}
    groups = {
        (f, s): pdf[f].dropna()
        for f in RECORDS_SPEC.numeric
        for s, pdf in scopes.items()
    }

    actual = to_pandas(profiling.approx_feature_quantiles(spark, data_dir)).sort_values(
        "pct"
    )

    assert len(actual) == 5 * sum(len(values) > 0 for values in groups.values())
    assert actual.groupby(["feature", "scope"]).estimate.is_monotonic_increasing.all()
    for row in actual.itertuples():
        assert row.n_values == len(groups[row.feature, row.scope])
        assert_near_quantile(
            row.estimate, groups[row.feature, row.scope], row.pct / 100
        )


def test_approx_winsorize_clips_near_exact_quantiles(spark, data_dir):
    train_pdf = read_table(data_dir, "train_rows").sort_values("id")
    clipped_pdf = to_pandas(preparation.approx_winsorize(spark, data_dir)).sort_values(
        "id"
    )
    for feature in RECORDS_SPEC.numeric:
        lower = clipped_pdf[feature].min()
        upper = clipped_pdf[feature].max()
        np.testing.assert_array_equal(
            clipped_pdf[feature], train_pdf[feature].clip(lower, upper)
        )
        if train_pdf[feature].notna().any():
            assert_near_quantile(lower, train_pdf[feature].dropna(), 0.01)
            assert_near_quantile(upper, train_pdf[feature].dropna(), 0.99)


def test_approx_distinct_counts_are_within_relative_error(spark, data_dir):
    tables = {name: read_table(data_dir, f"{name}_rows") for name in ("train", "score")}
    actual = profiling.approx_distinct_values(spark, data_dir).collect()

    assert len(actual) == 39
    for row in actual:
        table_names = tables if row.dataset == "both" else [row.dataset]
        values = [
            value
            for name in table_names
            for value in tables[name][row.feature].dropna()
        ]
        assert row.n_values == len(values)
        assert abs(row.n_distinct - len(set(values))) <= 0.05 * len(set(values))


def test_density_curves_match_gaussian_kde(spark, data_dir):
    train_pdf = read_table(data_dir, "train_rows")
    actual = to_pandas(profiling.class_density_curves(spark, data_dir)).sort_values(
        "point_no"
    )

    curves = actual.groupby(["feature", "health_condition"])
    has_variance = (
        train_pdf.groupby("health_condition")[list(RECORDS_SPEC.numeric)].nunique() > 1
    )
    assert len(curves) == has_variance.to_numpy().sum()
    for (feature, label), curve in curves:
        values = (
            train_pdf[feature][train_pdf.health_condition == label].dropna().to_numpy()
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
        kernels = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2)
        density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.x, x, atol=1e-9 * bandwidth)
        np.testing.assert_allclose(
            curve.density, density, rtol=0, atol=1e-4 * density.max()
        )


def test_approx_auc_is_close_to_pairwise_auc(spark, data_dir):
    oof_pdf = read_table(data_dir, "oof_probs").drop_duplicates(["model", "id"])
    by_model = oof_pdf.merge(read_table(data_dir, "train_rows"), on="id").groupby(
        "model"
    )
    actual = evaluation.approx_roc_auc(spark, data_dir).collect()

    assert len(actual) == 3 * len(by_model)
    for row in actual:
        model_pdf = by_model.get_group(row.model)
        scores = np.stack(model_pdf.proba)[:, LABELS.index(row.health_condition)]
        is_positive = (model_pdf.health_condition == row.health_condition).to_numpy()
        pair_signs = np.sign(scores[is_positive][:, None] - scores[~is_positive])
        assert (row.n_positive, row.n_negative) == pair_signs.shape
        assert row.auc == (
            pytest.approx((pair_signs.mean() + 1) / 2, abs=0.002)
            if pair_signs.size
            else None
        )


def test_approx_auc_is_exact_when_scores_share_one_bucket(spark):
    rows = [
        (i % 3, *[0.3 + 1e-6 * (code == i % 3) for code in range(3)]) for i in range(30)
    ]
    schema = "label_code int, p_fit double, p_at_risk double, p_unhealthy double"
    actual = roc.approximate_auc(
        create_local_dataframe(spark, rows, schema), CLASSES
    ).collect()
    assert [row.auc for row in actual] == [1.0, 1.0, 1.0]


def test_approx_blend_search_finds_near_optimal_candidate(spark, data_dir):
    exact_pdf = (
        run_sql(blends_sql.BLEND_WEIGHT_SEARCH, data_dir)
        .to_pandas()
        .set_index("candidate")
    )
    (actual,) = blends.approx_blend_search(spark, data_dir).collect()

    assert actual.balanced_accuracy >= exact_pdf.balanced_accuracy.max() - 0.0005
    assert actual[1:5] == pytest.approx(tuple(exact_pdf.loc[actual.candidate])[:4])
