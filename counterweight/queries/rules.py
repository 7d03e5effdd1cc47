"""Jobs that evaluate the heuristic rule and the score bounds implied by its three features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.lifestyle import (
    BASELINE_SCORE,
    BEST_KNOWN_SCORE,
    CLASSES,
    HEURISTIC_RULE,
    RECORDS_SPEC,
    SCORE_ROWS,
    SOURCE_TABLE,
    TRAIN_ROWS,
    read_stored_predictions,
)
from counterweight.operators import ceiling
from counterweight.plans import exploration
from counterweight.runtime import new_work_folder


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rule to each unlabelled record and flag whether all three features are non-null."""
    return SCORE_ROWS.read(spark, data_dir).select(
        RECORDS_SPEC.key,
        HEURISTIC_RULE.band().alias("sleep_band"),
        HEURISTIC_RULE.complete().alias("complete"),
        HEURISTIC_RULE.label().alias("rule_label"),
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule's accuracy on the source table and on complete training records."""
    train_df = TRAIN_ROWS.read(spark, data_dir)
    source_df = SOURCE_TABLE.read(spark, data_dir)
    return exploration.evaluate_rule(train_df, source_df, RECORDS_SPEC, HEURISTIC_RULE)


def rule_cell_best_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class that maximizes balanced accuracy for each combination of rule features."""
    return ceiling.best_class_per_cell(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC, HEURISTIC_RULE
    )


def score_ceiling_report(
    spark: SparkSession,
    data_dir: str,
    best_known: float = BEST_KNOWN_SCORE,
    own_score: float = BASELINE_SCORE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the balanced accuracy ceiling and the losses from label noise and missing values."""
    train_df = TRAIN_ROWS.read(spark, data_dir)
    source_df = SOURCE_TABLE.read_if_present(spark, data_dir)
    output_dir = output_dir or new_work_folder(spark, "ceiling")
    return exploration.report_score_ceiling(
        train_df,
        source_df,
        RECORDS_SPEC,
        HEURISTIC_RULE,
        best_known,
        own_score,
        output_dir,
    )


def model_headroom(
    spark: SparkSession, data_dir: str, best_known: float = BEST_KNOWN_SCORE
) -> DataFrame:
    """Compare each stored model's score with the floor and ceiling for the records it predicted."""
    predictions_df = read_stored_predictions(spark, data_dir, HEURISTIC_RULE.features)
    return ceiling.model_headroom(predictions_df, CLASSES, HEURISTIC_RULE, best_known)
