"""Jobs that split, sample, weight and permute the labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.randomness import DEFAULT_SEED
from counterweight.lifestyle import RECORDS_SPEC, SOURCE_SPEC, SOURCE_TABLE, TRAIN_ROWS
from counterweight.operators import labels, sampling
from counterweight.plans.learner_panel import saved_folds
from counterweight.runtime import new_work_folder


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each record to a stratified fold, save the assignments by id and read them back."""
    train_df = TRAIN_ROWS.read(spark, data_dir)
    output_dir = output_dir or new_work_folder(spark, "folds")
    return saved_folds(train_df, RECORDS_SPEC, output_dir, n_folds, seed)


def stratified_sample(
    spark: SparkSession, data_dir: str, size: int = 4_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a random sample of exactly ``size`` records, stratified by class."""
    return sampling.stratified_sample(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC, size, seed
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "stress_level",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the source records 75/25, stratified by the ``stratum`` column."""
    source_df = SOURCE_TABLE.read(spark, data_dir).select(SOURCE_SPEC.key, stratum)
    return sampling.with_stratified_split(
        source_df, SOURCE_SPEC.key, stratum, 0.25, seed
    )


def ordered_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the records by id and hold out the last 20% for validation."""
    ids_df = TRAIN_ROWS.read(spark, data_dir).select(RECORDS_SPEC.key)
    return sampling.with_ordered_split(ids_df, RECORDS_SPEC.key)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-record sample weights that give every class the same total weight."""
    weighted_df = labels.with_balanced_weights(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )
    return weighted_df.select(RECORDS_SPEC.key, "label_code", "weight")


def column_shuffle(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Permute the sleep and stress columns separately to break their association with the label."""
    permuted_cols = ["sleep_duration", "stress_level"]
    train_df = TRAIN_ROWS.read(spark, data_dir).select(
        RECORDS_SPEC.key, *permuted_cols, RECORDS_SPEC.target
    )
    return sampling.shuffle_columns(train_df, RECORDS_SPEC.key, permuted_cols, seed)
