"""Jobs that stack the four stored base models with each type of meta-learner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from counterweight.functions.probabilities import predicted_label
from counterweight.learning import meta
from counterweight.learning.learners import Learner, Logistic
from counterweight.lifestyle import (
    CLASSES,
    RECORDS_SPEC,
    STACKED_MODELS,
    read_held_out_panel,
    read_scoring_panel,
)
from counterweight.operators.blending import fit_blend
from counterweight.operators.panel import ProbabilityPanel
from counterweight.plans.stacking import unweighted_fold_scores
from counterweight.runtime import create_local_dataframe, union_all
from counterweight.sources.inputs import WEIGHT_DRAWS


def stack_meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve base-model probabilities (meta-features) per training or scoring record."""
    panel = _with_scoring_rows(read_held_out_panel(spark, data_dir), data_dir)
    return panel.rows.select(
        "dataset", "id", array(*panel.columns).alias("meta"), "label_code"
    )


def stack_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unweighted sum of the base models on each fold, without a meta-learner."""
    return unweighted_fold_scores(read_held_out_panel(spark, data_dir))


def meta_simple_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the unlabelled records from the unweighted mean of the base-model probabilities."""
    panel = read_scoring_panel(spark, data_dir)
    label_col = predicted_label(CLASSES).alias(RECORDS_SPEC.target)
    return (
        meta.simple_average(panel)
        .combine(panel)
        .select("id", *CLASSES.columns("p"), label_col)
    )


def stack_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base model's score and weight in the best blend, plus the blend's score."""
    weight_draws_df = WEIGHT_DRAWS.read(spark, data_dir)
    blend_fit = fit_blend(
        read_held_out_panel(spark, data_dir), weight_draws_df, tune_thresholds=False
    )
    model_rows = zip(
        blend_fit.model_scores, blend_fit.model_scores.values(), blend_fit.blend.weights
    )
    rows = [*model_rows, ("meta_blend", blend_fit.blend_ba, None)]
    return create_local_dataframe(
        spark, rows, "model string, oof_ba double, weight double"
    )


def meta_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight per model and class, and report the score before and after fitting."""
    panel = read_held_out_panel(spark, data_dir).checkpointed()
    meta_model, start_ba, tuned_ba = meta.fit_class_weights(panel)
    rows = [
        (model, label, weight, start_ba, tuned_ba)
        for model, weights in zip(STACKED_MODELS, meta_model.weights)
        for label, weight in zip(CLASSES.names, weights)
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"model string, {RECORDS_SPEC.target} string, weight double, start_ba double, tuned_ba double",
    )


def meta_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all records with a class-balanced logistic regression meta-learner."""
    return _fit_and_predict_stack(Logistic(), spark, data_dir)


def meta_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all records with a class-balanced boosting meta-learner that uses early stopping."""
    return _fit_and_predict_stack(meta.META_BOOSTER, spark, data_dir)


def _fit_and_predict_stack(
    learner: Learner, spark: SparkSession, data_dir: str
) -> DataFrame:
    oof_panel = read_held_out_panel(spark, data_dir).checkpointed()
    meta_model = meta.fit_stacked_classifier(oof_panel, learner)
    return meta_model.combine(_with_scoring_rows(oof_panel, data_dir)).select(
        "dataset",
        "id",
        *CLASSES.columns("p"),
        predicted_label(CLASSES).alias("predicted"),
    )


def _with_scoring_rows(oof_panel: ProbabilityPanel, data_dir: str) -> ProbabilityPanel:
    panels = {
        "train": oof_panel,
        "score": read_scoring_panel(oof_panel.rows.sparkSession, data_dir),
    }
    combined_df = union_all(
        panel.rows.withColumn("dataset", lit(name)) for name, panel in panels.items()
    )
    return ProbabilityPanel(combined_df, STACKED_MODELS, CLASSES)
