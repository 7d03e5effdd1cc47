"""Single-learner pipelines: the cross-validated baseline and a quick holdout evaluation."""

from __future__ import annotations

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from counterweight.functions.randomness import DEFAULT_SEED
from counterweight.learning.cross_validation import FoldModels, report_fold_scores
from counterweight.learning.examples import prepare_training_set
from counterweight.learning.learners import BoostedTrees, Learner
from counterweight.learning.model import TrainedModel, predict
from counterweight.operators.cleaning import MISSING_CATEGORY
from counterweight.operators.metrics import ConfusionMatrix
from counterweight.operators.predictions import with_prediction
from counterweight.operators.roc import exact_auc
from counterweight.operators.sampling import is_held_out
from counterweight.plans.reporting import submit
from counterweight.runtime import checkpoint, run_concurrently
from counterweight.sources import files
from counterweight.spec import TableSpec

log = logging.getLogger(__name__)

BASELINE_LEARNER = BoostedTrees()
DEFAULT_MODEL_NAME = "model"


class Submission(NamedTuple):
    """The predictions (key, label and ``p_<class>``) and the contents of ``metrics.json``."""

    predictions: DataFrame
    metrics: dict[str, Any]


def train_model(
    train_df: DataFrame, spec: TableSpec, learner: Learner, seed: int = DEFAULT_SEED
) -> TrainedModel:
    """Fit the preprocessor and learner on all training records."""
    preprocessor, examples = prepare_training_set(train_df, spec, seed=seed)
    return TrainedModel(preprocessor, learner.fit(examples))


def run_baseline(
    train_df: DataFrame,
    score_df: DataFrame,
    spec: TableSpec,
    output_dir: str,
    learner: Learner = BASELINE_LEARNER,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> Submission:
    """Cross-validate the learner, submit the fold models' mean prediction and save a full refit.

    Missing-value indicators are excluded from the features.
    """
    spark, spec = train_df.sparkSession, spec.without_flags()
    preprocessor, examples = prepare_training_set(train_df, spec, n_folds, seed)
    model_dir = f"{output_dir}/{DEFAULT_MODEL_NAME}"
    models, _ = run_concurrently(
        spark,
        lambda: FoldModels.fit(examples, learner.fit),
        lambda: TrainedModel(preprocessor, learner.fit(examples)).save(
            spark, model_dir
        ),
    )
    oof, predictions = run_concurrently(
        spark,
        lambda: models.out_of_fold(examples),
        lambda: checkpoint(predict(score_df, preprocessor, models)),
    )

    confusion = ConfusionMatrix(spec.classes)
    counts_df = confusion.count(with_prediction(oof, spec.classes))
    confusion_metrics, scores, submission_metrics = run_concurrently(
        spark,
        counts_df.select(
            confusion.flattened().alias("confusion"), *confusion.recalls()
        ).first,
        lambda: report_fold_scores("baseline", oof, spec.classes),
        lambda: submit(predictions, spec, output_dir),
    )
    log.info("Out of fold: %s", confusion_metrics.asDict())
    metrics = {
        **scores.asDict(),
        **confusion_metrics.asDict(),
        **submission_metrics,
        "n_rows": examples.n_rows,
        "n_features": len(spec.matrix_columns),
        "model_path": model_dir,
    }
    files.write_json(spark, f"{output_dir}/metrics.json", metrics)
    return Submission(predictions, metrics)


def run_holdout(
    train_df: DataFrame,
    spec: TableSpec,
    output_dir: str,
    validation_fraction: float = 0.2,
    model_name: str = DEFAULT_MODEL_NAME,
    learner: Learner = BASELINE_LEARNER,
    seed: int = DEFAULT_SEED,
    latest_metrics_path: str | None = None,
) -> dict[str, Any]:
    """Train on the records with the smallest keys, validate on the rest and return the metrics.

    Saves the model, metrics and config. The latest-metrics file, which references the model's
    path, is overwritten last.
    """
    spark = train_df.sparkSession
    spec = spec.without_flags()
    split_df = train_df.withColumn(
        "fold", is_held_out(train_df, spec.key, validation_fraction).cast("int")
    )
    preprocessor, examples = prepare_training_set(
        split_df, spec, None, seed, MISSING_CATEGORY
    )
    train_set = examples.in_fold(0)
    validation_set = examples.in_fold(1)
    model = TrainedModel(preprocessor, learner.fit(train_set))

    proba_df = model.classifier.with_probabilities(validation_set.rows).drop("features")
    predictions = with_prediction(checkpoint(proba_df), spec.classes)
    confusion = ConfusionMatrix(spec.classes)
    confusion_metrics_df = confusion.count(predictions).select(
        confusion.flattened().alias("confusion"),
        confusion.accuracy().alias("accuracy"),
        confusion.macro_f1().alias("macro_f1"),
    )
    model_dir = f"{output_dir}/{model_name}"
    confusion_metrics, auc_metrics, _ = run_concurrently(
        spark,
        confusion_metrics_df.first,
        exact_auc(predictions, spec.classes).first,
        lambda: model.save(spark, model_dir),
    )
    metrics = {
        "n_train": train_set.n_rows,
        "n_val": validation_set.n_rows,
        "n_features": len(spec.matrix_columns),
        **confusion_metrics.asDict(),
        "auc": auc_metrics.macro_auc,
    }
    config = {
        "learner": repr(learner),
        "seed": seed,
        "validation_fraction": validation_fraction,
        "table": spec.to_dict(),
    }
    files.write_json(spark, f"{output_dir}/metrics.json", metrics)
    files.write_json(spark, f"{output_dir}/config.json", config)
    latest_path = latest_metrics_path or f"{output_dir}/latest_metrics.json"
    files.write_json(spark, latest_path, {**metrics, "model_path": model_dir})
    return metrics
