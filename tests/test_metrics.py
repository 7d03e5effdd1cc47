from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from counterweight.functions.probabilities import one_hot
from counterweight.functions.statistics import chi_squared_p_value
from counterweight.lifestyle import CLASSES
from counterweight.operators.metrics import build_classification_report, evaluate
from counterweight.operators.roc import exact_auc
from counterweight.runtime import create_local_dataframe


def predictions(spark, y_true, y_pred):
    return create_local_dataframe(
        spark, zip(y_true, y_pred), "label_code int, predicted_code int"
    )


def test_zero_support_class_counts_in_macro_averages_but_not_balanced_accuracy(spark):
    df = predictions(spark, [0, 0, 1, 1], [0, 2, 1, 1])
    metrics = evaluate(df, CLASSES).first()
    report = {
        row.entry: row for row in build_classification_report(df, CLASSES).collect()
    }

    assert metrics.balanced_accuracy == 0.75
    assert metrics.macro_f1 == pytest.approx((2 / 3 + 1 + 0) / 3)
    assert metrics.label_auc is None
    assert report["macro avg"].recall == 0.5
    assert report["weighted avg"].recall == 0.75


def test_label_auc_equals_auc_of_one_hot_predictions(spark):
    df = predictions(spark, [0, 0, 1, 1, 1, 2, 2], [0, 1, 1, 1, 2, 2, 0])
    one_hot_df = df.select("label_code", *one_hot(col("predicted_code"), CLASSES))
    expected_auc = exact_auc(one_hot_df, CLASSES).first().macro_auc
    assert evaluate(df, CLASSES).first().label_auc == pytest.approx(expected_auc)


def test_evaluate_selects_metrics_by_name(spark):
    df = predictions(spark, [0], [0])
    assert evaluate(df, CLASSES, metrics=["macro_f1"]).columns == ["n_rows", "macro_f1"]
    with pytest.raises(ValueError, match="Unknown metrics.*log_loss"):
        evaluate(df, CLASSES, metrics=["accuracy", "log_loss"])


@pytest.mark.parametrize(("statistic", "dof"), [(3.841, 1), (5.991, 2), (124.342, 100)])
def test_chi_squared_p_value_is_five_percent_at_critical_values(spark, statistic, dof):
    p_value = (
        spark.range(1).select(chi_squared_p_value(lit(statistic), lit(dof))).first()[0]
    )
    assert p_value == pytest.approx(0.05, abs=1e-4)
