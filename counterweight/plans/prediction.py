"""Batch prediction with a model or stacked ensemble saved by an earlier run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from counterweight.learning.model import TrainedModel
from counterweight.learning.stack import Stack
from counterweight.plans.reporting import submit
from counterweight.plans.single_model import DEFAULT_MODEL_NAME
from counterweight.runtime import checkpoint
from counterweight.sources.tables import VersionedFolder

log = logging.getLogger(__name__)


def load_saved_model(
    spark: SparkSession, model_dir: str | None, run_dir: str | None = None
) -> TrainedModel | Stack:
    """Load the model or stack in ``model_dir``, falling back to the model in ``run_dir``."""
    fallback = run_dir and f"{run_dir}/{DEFAULT_MODEL_NAME}"
    folders = [folder for folder in (model_dir, fallback) if folder]
    for folder in folders:
        if VersionedFolder(spark, folder).versions():
            log.info("Using the model in %s", folder)
            return (Stack if Stack.is_saved_in(spark, folder) else TrainedModel).load(
                spark, folder
            )
    raise FileNotFoundError(f"No saved model found; looked in {folders}")


def run_batch_prediction(
    records: DataFrame,
    model_dir: str | None,
    output_dir: str,
    run_dir: str | None = None,
) -> DataFrame:
    """Score ``records`` with the saved model and overwrite the submission in ``output_dir``.

    The model is resolved by :func:`load_saved_model`.
    """
    model = load_saved_model(records.sparkSession, model_dir, run_dir)
    predictions = checkpoint(model.predict(records))
    submit(predictions, model.preprocessor.spec, output_dir)
    return predictions
