"""Queries for evaluating stored out-of-fold probabilities against the training labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from counterweight.lifestyle import (
    CLASSES,
    RECORDS_SPEC,
    RULE_FEATURE_NAMES,
    read_stored_predictions,
    read_training_labels,
)
from counterweight.operators import labels, metrics, predictions, roc
from counterweight.sources.inputs import OOF_PROBS


def oof_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model has exactly one valid probability vector per training record."""
    oof_probs = OOF_PROBS.read(spark, data_dir)
    return predictions.audit_oof_coverage(
        oof_probs, read_training_labels(spark, data_dir), CLASSES
    )


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true labels per model and fold to show whether the folds are stratified."""
    by_fold = read_stored_predictions(spark, data_dir).groupBy("model", "fold")
    return by_fold.agg(*labels.count_by_class(CLASSES))


def oof_predictions_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's out-of-fold predictions joined to the true labels."""
    return predictions.describe_predictions(
        read_stored_predictions(spark, data_dir), CLASSES
    )


def model_metrics(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(metrics.METRICS)
) -> DataFrame:
    """Compute the named metrics (all four by default) on each model's hard predictions."""
    return metrics.evaluate(
        read_stored_predictions(spark, data_dir), CLASSES, ["model"], names
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.compute_confusion_matrix(
        read_stored_predictions(spark, data_dir), CLASSES, ["model"]
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus their averages."""
    return metrics.build_classification_report(
        read_stored_predictions(spark, data_dir), CLASSES, ["model"]
    )


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variation in each model's balanced accuracy across folds."""
    return metrics.summarize_fold_scores(
        read_stored_predictions(spark, data_dir), CLASSES, ["model"]
    )


def recall_by_missing_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class recall, grouped by which rule features are null."""
    missing_flags = {
        f"{prefix}_missing": isnull(name) for prefix, name in RULE_FEATURE_NAMES.items()
    }
    predictions_df = read_stored_predictions(
        spark, data_dir, [flag.alias(n) for n, flag in missing_flags.items()]
    )
    return metrics.recall_by_class(predictions_df, CLASSES, ["model", *missing_flags])


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model and class."""
    n_rows = OOF_PROBS.read(spark, data_dir).count()
    return roc.exact_auc(
        read_stored_predictions(spark, data_dir), CLASSES, ["model"], n_rows
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the one-vs-rest ROC AUC to within 0.002, using histograms instead of ranking."""
    predictions_df = read_stored_predictions(spark, data_dir)
    n_rows = OOF_PROBS.read(spark, data_dir).count()
    auc_df = roc.approximate_auc(predictions_df, CLASSES, ["model"], n_rows=n_rows)
    label = CLASSES.decode("class_code").alias(RECORDS_SPEC.target)
    return auc_df.select("model", label, "n_positive", "n_negative", "auc")
