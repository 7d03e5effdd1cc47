"""Queries for data cleaning and feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from counterweight.lifestyle import (
    RECORDS_SPEC,
    SCORE_ROWS,
    SOURCE_SPEC,
    SOURCE_TABLE,
    STACKED_MODELS,
    TRAIN_ROWS,
    read_record_tables,
)
from counterweight.operators import cleaning, encoding, features
from counterweight.operators.features import Preprocessor
from counterweight.operators.labels import require_known_labels
from counterweight.runtime import (
    map_concurrently,
    new_work_folder,
    run_concurrently,
    union_all,
)
from counterweight.sources.inputs import OOF_PROBS


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in each numeric feature with the last non-null value in id order."""
    return cleaning.forward_fill(
        _read_numeric_features(spark, data_dir), RECORDS_SPEC.key, RECORDS_SPEC.numeric
    )


def median_fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each numeric feature with its exact median."""
    return cleaning.impute_with_medians(
        _read_numeric_features(spark, data_dir), RECORDS_SPEC.numeric
    )


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the numeric features to their exact 1st and 99th percentiles."""
    return cleaning.winsorize(
        _read_numeric_features(spark, data_dir), RECORDS_SPEC.numeric
    )


def approx_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the numeric features to their approximate 1st and 99th percentiles."""
    return cleaning.approximate_winsorize(
        _read_numeric_features(spark, data_dir), RECORDS_SPEC.numeric
    )


def impute_stats_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training median or mode used to impute each feature."""
    return cleaning.compute_imputation_stats(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def fold_safe_impute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold medians and modes using the first stored model's fold assignments."""
    first_model_oof = OOF_PROBS.read(spark, data_dir).filter(
        col("model") == STACKED_MODELS[0]
    )
    train_with_folds = TRAIN_ROWS.read(spark, data_dir).join(
        first_model_oof.groupBy("id").agg(F.min("fold").alias("fold")), "id"
    )
    return cleaning.compute_out_of_fold_imputation_stats(train_with_folds, RECORDS_SPEC)


def impute_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all nulls in the scoring records, adding indicators for informative missingness."""
    return _fit_preprocessor(spark, data_dir).impute(SCORE_ROWS.read(spark, data_dir))


def self_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the training and scoring tables, each with its own medians, and derive features."""
    tables = read_record_tables(spark, data_dir)

    def build_features(name: str) -> DataFrame:
        records = tables[name].select(
            lit(name).alias("dataset"), RECORDS_SPEC.key, *RECORDS_SPEC.features
        )
        return features.build_self_fitted_features(records, RECORDS_SPEC)

    return union_all(map_concurrently(spark, build_features, tables))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer code of every category seen in training."""
    return encoding.build_vocabulary_table(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC.categorical
    )


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring records with the training vocabulary and count unseen categories."""
    vocabulary = encoding.Vocabulary.fit(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC.categorical
    )
    categorical_df = SCORE_ROWS.read(spark, data_dir).select(
        RECORDS_SPEC.key, *RECORDS_SPEC.categorical
    )
    return vocabulary.encode(
        cleaning.fill_nulls(categorical_df, vocabulary.modes), RECORDS_SPEC.key
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interaction features (one product, two ratios) from raw, unimputed values."""
    interactions_df = features.with_interactions(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC.interactions
    )
    return interactions_df.select(RECORDS_SPEC.key, *RECORDS_SPEC.derived)


def train_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor, then return the training feature matrix with label codes."""
    train_df = TRAIN_ROWS.read(spark, data_dir)
    _, preprocessor = run_concurrently(
        spark,
        lambda: require_known_labels(train_df, RECORDS_SPEC),
        lambda: Preprocessor.fit(train_df, RECORDS_SPEC),
    )
    output_dir = output_dir or new_work_folder(spark, "preprocessor")
    preprocessor.save(output_dir)
    return preprocessor.labelled_matrix(train_df)


def score_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the scoring records to the feature matrix schema using only training statistics."""
    return _fit_preprocessor(spark, data_dir).matrix(SCORE_ROWS.read(spark, data_dir))


def foreign_schema_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the source table, whose schema differs from the records', to the feature matrix."""
    return _fit_preprocessor(spark, data_dir).matrix(
        SOURCE_TABLE.read(spark, data_dir), key=SOURCE_SPEC.key
    )


def _read_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return TRAIN_ROWS.read(spark, data_dir).select(
        RECORDS_SPEC.key, *RECORDS_SPEC.numeric
    )


def _fit_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    return Preprocessor.fit(TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC)
