"""Queries for profiling class balance, missing values, distributions and label associations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.lifestyle import (
    RECORDS_SPEC,
    SCATTER_PAIRS,
    SCORE_ROWS,
    TRAIN_ROWS,
    read_record_tables,
)
from counterweight.operators import (
    associations,
    distributions,
    labels,
    missingness,
    sketches,
)
from counterweight.plans import exploration
from counterweight.runtime import new_work_folder


def dataset_stats(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return size, null and label statistics per available record table, and write them as JSON."""
    tables = {
        "train": TRAIN_ROWS.read_if_present(spark, data_dir),
        "score": SCORE_ROWS.read_if_present(spark, data_dir),
    }
    output_path = output_path or f"{new_work_folder(spark, 'stats')}/stats.json"
    return exploration.write_table_statistics(tables, RECORDS_SPEC, output_path)


def feature_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full exploratory profile and return one summary row per feature."""
    train_df, score_df = read_record_tables(spark, data_dir).values()
    output_dir = output_dir or new_work_folder(spark, "profile")
    return exploration.write_profile(train_df, score_df, RECORDS_SPEC, output_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's count and share, showing the imbalance training must correct for."""
    return labels.class_distribution(TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the majority-class baseline, which any model should outperform."""
    return labels.majority_baseline(TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training and scoring columns that contain nulls, most missing values first."""
    return missingness.rank_missing_counts(
        missingness.count_missing_values(read_record_tables(spark, data_dir))
    )


def missing_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-occurrence of missing values for each pair of features."""
    return missingness.missing_cooccurrence(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC.features
    )


def class_median_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each class's median with the overall median for each numeric feature."""
    return distributions.compute_class_median_deltas(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def class_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation per numeric feature and class."""
    return distributions.compute_class_mean_std(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per numeric feature and class."""
    return distributions.compute_class_box_stats(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed 200-point density curve per numeric feature and class."""
    return distributions.compute_class_density_curves(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def feature_pair_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled scatter plot points for the three configured feature pairs."""
    train_df = TRAIN_ROWS.read(spark, data_dir)
    return distributions.build_scatter_points(train_df, RECORDS_SPEC, SCATTER_PAIRS)


def category_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical feature against the label."""
    return associations.category_class_crosstab(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chi-squared test and Cramér's V for each categorical feature against the label."""
    return associations.category_association(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label code."""
    return associations.correlation_matrix(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their correlation with the label code."""
    return associations.target_correlations(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles per numeric feature, overall and by class (rank error 0.001)."""
    return sketches.approximate_quantiles(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's distinct count to detect high cardinality before encoding."""
    return sketches.approximate_distinct(
        read_record_tables(spark, data_dir), RECORDS_SPEC.features
    )
