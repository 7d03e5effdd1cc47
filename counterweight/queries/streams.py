"""Streaming jobs that backfill from a stored table and return their output once caught up.

Pass the ``output_dir`` of an earlier run to resume from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.learning.learners import RandomForest
from counterweight.learning.model import TrainedModel
from counterweight.lifestyle import (
    CLASSES,
    RECORDS_SPEC,
    RELEASED_BLEND,
    RULE_FEATURE_NAMES,
    SCORE_ROWS,
    TRAIN_ROWS,
    read_training_labels,
)
from counterweight.plans.single_model import train_model
from counterweight.runtime import new_work_folder
from counterweight.sources.inputs import (
    INTAKE_LINES,
    OOF_PROBS,
    SCORE_PROBS,
    InputTable,
)
from counterweight.sources.tables import VersionedFolder
from counterweight.streaming import deliveries, probabilities, scoring
from counterweight.streaming.control import StreamRun, create_backfill_stream


def stream_intake_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert intake lines, keeping each record's latest version despite late or duplicate data."""
    lines_stream, run_config = _prepare_backfill(
        spark, INTAKE_LINES, data_dir, output_dir
    )
    deliveries.start_upsert(lines_stream, RECORDS_SPEC, run_config).awaitTermination()
    records_df = deliveries.get_current_records_table(
        spark, RECORDS_SPEC, run_config.output_dir
    ).read()
    return records_df.select(
        *RECORDS_SPEC.labelled_schema.names, "exported_at", "file_name", "n_versions"
    )


def stream_daily_intake_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile daily data quality: rejected and late rows, class balance and missing values."""
    lines_stream, run_config = _prepare_backfill(
        spark, INTAKE_LINES, data_dir, output_dir
    )
    deliveries.start_daily_profile(
        lines_stream, RECORDS_SPEC, RULE_FEATURE_NAMES, run_config
    ).awaitTermination()
    return deliveries.get_daily_profile_table(spark, run_config.output_dir).read()


def stream_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for incoming records with preprocessing fitted once on the training table."""
    train_df = TRAIN_ROWS.read(spark, data_dir)
    records_stream, run_config = _prepare_backfill(
        spark, SCORE_ROWS, data_dir, output_dir
    )
    scoring.start_feature_matrix(
        records_stream, train_df, RECORDS_SPEC, run_config
    ).awaitTermination()
    return scoring.read_appended_rows(spark, run_config.output_dir)


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming records with a saved random forest, training it first if none exists."""
    records_stream, run_config = _prepare_backfill(
        spark, SCORE_ROWS, data_dir, output_dir
    )
    model_folder = VersionedFolder(spark, f"{run_config.output_dir}/trained")
    if not model_folder.versions():
        with model_folder.new_version() as path:
            train_model(
                TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC, RandomForest()
            ).save(spark, path)
    scoring.start_scoring(
        records_stream, TrainedModel.load(spark, model_folder.latest()), run_config
    ).awaitTermination()
    return scoring.read_appended_rows(spark, run_config.output_dir)


def stream_model_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's recall and balanced accuracy as its out-of-fold predictions arrive."""
    oof_stream, run_config = _prepare_backfill(spark, OOF_PROBS, data_dir, output_dir)
    labels_df = read_training_labels(spark, data_dir)
    probabilities.start_scoreboard(
        oof_stream, labels_df, CLASSES, run_config
    ).awaitTermination()
    return probabilities.get_scoreboard_table(spark, run_config.output_dir).read()


def stream_blend_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each record with the released blend as soon as all its probability vectors arrive."""
    score_probs_stream, run_config = _prepare_backfill(
        spark, SCORE_PROBS, data_dir, output_dir
    )
    probabilities.start_blending(
        score_probs_stream, RELEASED_BLEND, RECORDS_SPEC, run_config
    ).awaitTermination()
    return probabilities.get_blended_labels_table(spark, run_config.output_dir).read()


def _prepare_backfill(
    spark: SparkSession, table: InputTable, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, StreamRun]:
    return create_backfill_stream(
        spark, table, data_dir, output_dir or new_work_folder(spark, "stream")
    )
