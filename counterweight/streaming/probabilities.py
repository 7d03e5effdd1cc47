"""Streaming jobs over predicted probabilities. Duplicate rows may arrive at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count,
    current_timestamp,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from counterweight.functions.probabilities import total
from counterweight.operators.blending import Blend
from counterweight.operators.metrics import ConfusionMatrix
from counterweight.operators.panel import ProbabilityPanel, panel_column_name
from counterweight.operators.predictions import align_with_truth
from counterweight.runtime import checkpoint, session_settings, get_shuffle_partitions
from counterweight.sources.tables import StoredTable
from counterweight.spec import Classes, TableSpec
from counterweight.streaming.control import (
    StreamRun,
    for_each_batch,
    deduplicate_within_chunks,
)


def get_scoreboard_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of :func:`start_scoreboard`."""
    return StoredTable(spark, f"{output_dir}/scoreboard")


def start_scoreboard(
    oof_df: DataFrame, truth_df: DataFrame, classes: Classes, run_config: StreamRun
) -> StreamingQuery:
    """Update the scoreboard table with each model's recalls against the static ``truth_df``."""
    table = get_scoreboard_table(oof_df.sparkSession, run_config.output_dir)
    confusion = ConfusionMatrix(classes)
    aggregations = [count("*").cast("int").alias("n_folds"), *confusion.pooled()]
    columns = [
        "model",
        confusion.n_rows().alias("n_rows"),
        "n_folds",
        *confusion.recalls(),
        confusion.balanced_accuracy().alias("balanced_accuracy"),
    ]

    def write_batch(per_fold_df: DataFrame, _: int) -> None:
        table.replace(per_fold_df.groupBy("model").agg(*aggregations).select(columns))

    truth_df = _checkpoint_partitioned_by_id(
        truth_df,
        run_config.state_partitions or get_shuffle_partitions(oof_df.sparkSession),
    )
    aligned_df = align_with_truth(
        deduplicate_within_chunks(oof_df, ["model", "id"]), truth_df, classes
    )
    counts_df = confusion.count(aligned_df, ["model", "fold"])
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return run_config.start(oof_df.sparkSession, writer)


def get_blended_labels_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of :func:`start_blending`."""
    return StoredTable(spark, f"{output_dir}/labels")


def start_blending(
    scores_df: DataFrame,
    blend: Blend,
    spec: TableSpec,
    run_config: StreamRun,
    n_folds: int = 5,
) -> StreamingQuery:
    """Append a record to the blended labels table once every fold model in the blend has scored it.

    Each record has one state row, with a slot per model and fold holding the probability vector and
    the timestamp of the batch it first arrived in. Duplicates leave the slots unchanged and are
    removed by partial aggregation before the shuffle. A record is emitted only by the micro-batch
    that fills its last slot.
    """
    table = get_blended_labels_table(scores_df.sparkSession, run_config.output_dir)
    is_expected = col("fold").between(0, n_folds - 1) & col("model").isin(*blend.models)
    model_offset = (array_position(lit(list(blend.models)), col("model")) - 1) * n_folds
    vectors_df = scores_df.filter(is_expected).withColumns(
        {"slot": model_offset + col("fold"), "batch": current_timestamp()}
    )
    slots = range(n_folds * len(blend.models))
    codes = spec.classes.codes

    def min_for_slot(slot: int, value: Column) -> Column:
        return F.min(when(col("slot") == slot, value))

    def average_over_folds(model: int, code: int) -> Column:
        model_slots = slots[model * n_folds : (model + 1) * n_folds]
        proba_sum = total(
            min_for_slot(slot, col("proba")[code]).cast("double")
            for slot in model_slots
        )
        return (proba_sum / n_folds).alias(panel_column_name(model, code))

    aggregated_df = vectors_df.groupBy("id").agg(
        array(*[min_for_slot(slot, col("batch")) for slot in slots]).alias("arrivals"),
        *[
            average_over_folds(model, code)
            for model in range(len(blend.models))
            for code in codes
        ],
    )
    completed_df = aggregated_df.dropna().filter(
        array_contains("arrivals", current_timestamp())
    )
    predictions_df = blend.predict(
        ProbabilityPanel(completed_df, blend.models, spec.classes), spec.target
    )
    labels_df = predictions_df.select("id", *spec.classes.columns("p"), spec.target)
    return run_config.start(
        scores_df.sparkSession, for_each_batch(labels_df, "update", table.append)
    )


def _checkpoint_partitioned_by_id(truth_df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort the ground truth by id once, instead of in every micro-batch.

    A checkpoint preserves partitioning and ordering only if AQE is off and its plan renames no column.
    """
    checkpointed_df = checkpoint(truth_df)
    with session_settings(
        truth_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        return checkpoint(
            checkpointed_df.repartition(n_partitions, "id").sortWithinPartitions("id")
        )
