"""Experiment tracking jobs for run metrics, model artifacts and the release gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from counterweight.lifestyle import CLASSES, STACKED_MODELS, read_training_labels
from counterweight.operators import runs
from counterweight.plans.artifacts import import_models
from counterweight.plans.ingestion import RunMetricsTable, report_malformed_files
from counterweight.runtime import new_work_folder
from counterweight.sources.artifacts import ArtifactStore
from counterweight.sources.inputs import OOF_PROBS, RUN_FILES, SCORE_PROBS


def baseline_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each run's base model, blend and external baseline scores; report malformed files."""
    run_files_df = RUN_FILES.read(spark, data_dir)
    output_dir = output_dir or new_work_folder(spark, "malformed-files")
    report_malformed_files(run_files_df, output_dir)
    return runs.build_leaderboard(run_files_df)


def baseline_gate(
    spark: SparkSession, data_dir: str, soft_floor: float = runs.SOFT_FLOOR
) -> DataFrame:
    """Evaluate the release gate for each run."""
    return runs.evaluate_release_gate(RUN_FILES.read(spark, data_dir), soft_floor)


def malformed_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics files that have no score because their latest version cannot be parsed."""
    return runs.malformed_files(RUN_FILES.read(spark, data_dir))


def run_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert the latest parsed metrics for each run and path into a stored table, in batches."""
    table = RunMetricsTable(spark, output_dir or new_work_folder(spark, "run-metrics"))
    for batch_df in runs.split_by_time(RUN_FILES.read(spark, data_dir), n_batches):
        table.merge(batch_df)
    return table.read()


def artifact_store_roundtrip(
    spark: SparkSession,
    data_dir: str,
    resaved: str = STACKED_MODELS[1],
    output_dir: str | None = None,
) -> DataFrame:
    """Save all models' artifacts, overwrite one model's, then reload and summarize them."""
    output_dir = output_dir or new_work_folder(spark, "artifacts")
    store = ArtifactStore(spark, output_dir)
    oof_df = OOF_PROBS.read(spark, data_dir)
    scores_df = SCORE_PROBS.read_if_present(spark, data_dir)
    labels_df = read_training_labels(spark, data_dir)
    import_models(store, oof_df, scores_df, labels_df, CLASSES)
    is_resaved = col("model") == resaved
    import_models(
        store,
        oof_df.filter(is_resaved),
        scores_df and scores_df.filter(is_resaved),
        labels_df,
        CLASSES,
    )
    return (
        _summarize_vectors(store.oof(), "oof")
        .join(_summarize_vectors(store.score(), "score"), "model", "left")
        .join(store.metrics(), "model")
        .fillna({"n_score": 0})
        .select("model", "n_oof", "n_score", "oof_sums", "score_sums", "oof_ba")
    )


def _summarize_vectors(vectors_df: DataFrame, kind: str) -> DataFrame:
    class_sums = array(*[F.sum(col("proba")[code]) for code in CLASSES.codes])
    return vectors_df.groupBy("model").agg(
        count("*").alias(f"n_{kind}"), class_sums.alias(f"{kind}_sums")
    )
