"""Queries for blending three stored models and tuning decision thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from counterweight.functions.probabilities import predicted_label
from counterweight.lifestyle import (
    CLASSES,
    RECORDS_SPEC,
    RELEASED_BLEND,
    SCORE_ROWS,
    read_record_tables,
    read_held_out_panel,
    read_scoring_panel,
    read_stored_predictions,
)
from counterweight.operators import predictions, weight_search
from counterweight.operators.blending import Blend, fit_blend
from counterweight.operators.thresholds import ThresholdSearch
from counterweight.plans.ensemble import run_stored_blend
from counterweight.runtime import create_local_dataframe, new_work_folder
from counterweight.sources.inputs import OOF_PROBS, SCORE_PROBS, WEIGHT_DRAWS

_MODELS = RELEASED_BLEND.models


def fold_mean_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the class probabilities across folds for each model and scoring record."""
    return predictions.fold_means(SCORE_PROBS.read(spark, data_dir), CLASSES)


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's scoring records by predicted class, along with its unscored records."""
    ids = SCORE_ROWS.read(spark, data_dir).select(RECORDS_SPEC.key)
    return predictions.compute_predicted_distribution(
        SCORE_PROBS.read(spark, data_dir), ids, CLASSES
    )


def blend_predict_frozen(
    spark: SparkSession, data_dir: str, blend: Blend = RELEASED_BLEND
) -> DataFrame:
    """Predict labels with fixed weights and thresholds, alongside the plain argmax label."""
    predictions_df = blend.predict(
        read_scoring_panel(spark, data_dir, blend.models), RECORDS_SPEC.target
    )
    argmax_label = predicted_label(CLASSES).alias("plain_label")
    return predictions_df.select(
        "id", *CLASSES.columns("p"), argmax_label, RECORDS_SPEC.target
    )


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact balanced accuracy of every candidate blend and flag the best one."""
    panel = read_held_out_panel(spark, data_dir, _MODELS)
    weight_draws = WEIGHT_DRAWS.read(spark, data_dir)
    scores = weight_search.score_blends(panel, weight_draws)
    is_best = (
        col("candidate")
        == weight_search.best_blend(scores).select("candidate").scalar()
    )
    return scores.select(
        "candidate", *_weights(), "balanced_accuracy", is_best.alias("is_best")
    )


def approx_blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the candidates to find a blend within 0.0005 of the best balanced accuracy."""
    panel = read_held_out_panel(spark, data_dir, _MODELS)
    weight_draws = WEIGHT_DRAWS.read(spark, data_dir)
    best = weight_search.nearly_best_blend(panel, weight_draws)
    return best.select("candidate", *_weights(), "balanced_accuracy", "n_rows")


def blend_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the blend and report the best single model, weights, thresholds and scores in one row."""
    panel = read_held_out_panel(spark, data_dir, _MODELS).checkpointed()
    fit = fit_blend(panel, WEIGHT_DRAWS.read(spark, data_dir))
    baseline_fields = (fit.n_rows, fit.single_best, fit.single_best_ba)
    blend_fields = (*fit.blend.weights, fit.blend_ba, fit.accepted)
    return create_local_dataframe(
        spark,
        [(*baseline_fields, *blend_fields, *fit.blend.thresholds, fit.tuned_ba)],
        "n_rows bigint, single_best string, single_best_ba double, "
        "w_a double, w_b double, w_c double, blend_ba double, accepted boolean, "
        "t_fit double, t_at_risk double, t_unhealthy double, tuned_ba double",
    )


def blend_stored_submit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the blend on stored probabilities and write a submission without training any models."""
    oof_probs = OOF_PROBS.read(spark, data_dir)
    score_probs = SCORE_PROBS.read_if_present(spark, data_dir)
    train_df, score_df = read_record_tables(spark, data_dir).values()
    weight_draws = WEIGHT_DRAWS.read(spark, data_dir)
    output_dir = output_dir or new_work_folder(spark, "stored-blend")
    run = run_stored_blend(
        oof_probs,
        score_probs,
        _MODELS,
        train_df,
        score_df,
        RECORDS_SPEC,
        weight_draws,
        output_dir,
    )
    return run.predictions


def threshold_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the released blend's per-class recall for all 729 threshold combinations."""
    return ThresholdSearch(CLASSES).grid_scores(_load_released_blend(spark, data_dir))


def tune_thresholds_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune thresholds separately for each stored model and report its score before and after."""
    return ThresholdSearch(CLASSES).tune(
        read_stored_predictions(spark, data_dir), ["model"]
    )


def nested_threshold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the released blend's threshold tuning gain generalizes to held-out folds."""
    return ThresholdSearch(CLASSES).nested_check(_load_released_blend(spark, data_dir))


def _load_released_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_held_out_panel(spark, data_dir, _MODELS).blend(RELEASED_BLEND.weights)


def _weights() -> list[Column]:
    return [
        col("weights")[i].alias(name) for i, name in enumerate(("w_a", "w_b", "w_c"))
    ]
