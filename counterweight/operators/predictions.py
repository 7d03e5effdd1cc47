"""Deduplication, ground truth joins and fold averaging for stored probabilities.

A probability table has ``id``, ``model``, ``fold`` and ``proba`` in class order. Duplicates are
removed by aggregation, so a heavily duplicated row is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, when

from counterweight.functions.probabilities import (
    predicted_code,
    probability_columns,
    total,
    unpack_probabilities,
)
from counterweight.functions.randomness import DEFAULT_SEED
from counterweight.operators.labels import count_by_class
from counterweight.runtime import fits_single_partition, num_partitions_for_rows
from counterweight.spec import Classes, TableSpec

SUM_TOLERANCE = 1e-5

# An id counts as skewed if its rows would fill a quarter of a partition.
_PROBES_PER_TASK, _PROBES_IF_FREQUENT = 200, 50


def select_ground_truth(
    records_df: DataFrame, spec: TableSpec, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Select ``id``, ``label_code`` and ``extra_cols`` from the labelled records."""
    return records_df.select(col(spec.key).alias("id"), spec.label_code(), *extra_cols)


def with_prediction(probabilities_df: DataFrame, classes: Classes) -> DataFrame:
    """Add ``proba`` as ``p_<class>`` columns, and the most probable class as ``predicted_code``."""
    unpacked_df = probabilities_df.select("*", *unpack_probabilities("proba", classes))
    return unpacked_df.withColumn("predicted_code", predicted_code(classes))


def align_with_truth(
    oof_df: DataFrame, truth_df: DataFrame, classes: Classes
) -> DataFrame:
    """Join out-of-fold predictions to the ground truth, returning one row per model and id.

    Each row has the fold, probabilities, prediction and true label. The prediction is computed
    before the shuffle, so callers that need only that column do not shuffle the probabilities.
    Batch input is repartitioned by id into bounded partitions, which both the deduplication and
    the join reuse.
    """
    predictions_df = with_prediction(oof_df, classes).drop("proba")
    dedup_keys = ["model", "id"]
    if not oof_df.isStreaming:
        predictions_df = repartition_by_id(predictions_df, oof_df.count(), dedup_keys)
        # Force a sort-merge join: labels compress so well that Spark would broadcast millions.
        truth_df = truth_df.hint("merge")
    return predictions_df.dropDuplicates(dedup_keys).join(truth_df, "id")


def repartition_by_id(
    df: DataFrame, n_rows: int, dedup_keys: list[str] | None = None
) -> DataFrame:
    """Repartition by id into partitions of bounded size, given the row count ``n_rows``.

    Rows with a skewed id are first deduplicated on ``dedup_keys``, or on all columns by default.
    """
    n_partitions = num_partitions_for_rows(df.sparkSession, n_rows)
    if skewed_ids := _find_skewed_ids(df, n_rows / n_partitions):
        is_skewed = col("id").isin(skewed_ids) | col("id").isNull()
        df = df.filter(~is_skewed).unionByName(
            df.filter(is_skewed).dropDuplicates(dedup_keys)
        )
    return df.repartition(n_partitions, "id")


def repartition_by_id_if_large(df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_by_id` unless the rows fit in a single partition."""
    n_rows = df.count()
    return df if fits_single_partition(n_rows) else repartition_by_id(df, n_rows)


def _find_skewed_ids(df: DataFrame, rows_per_partition: float) -> list:
    """Find skewed ids by sampling, returning at most a few per partition.

    Missing one affects only performance, not correctness.
    """
    sample_fraction = _PROBES_PER_TASK / max(rows_per_partition, _PROBES_PER_TASK)
    sample_df = (
        df.select("id").dropna().sample(fraction=sample_fraction, seed=DEFAULT_SEED)
    )
    skewed_df = (
        sample_df.groupBy("id").count().filter(col("count") >= _PROBES_IF_FREQUENT)
    )
    return [row.id for row in skewed_df.collect()]


def describe_predictions(aligned_df: DataFrame, classes: Classes) -> DataFrame:
    """Format :func:`align_with_truth` rows for error analysis.

    Each row has the actual and predicted labels, the confidence and a ``correct`` flag.
    """
    return aligned_df.select(
        "model",
        "id",
        "fold",
        classes.decode("label_code").alias("actual"),
        classes.decode("predicted_code").alias("predicted"),
        "predicted_code",
        greatest(*probability_columns(classes)).cast("float").alias("confidence"),
        (col("predicted_code") == col("label_code")).alias("correct"),
    )


def deduplicate_fold_vectors(scores_df: DataFrame, classes: Classes) -> DataFrame:
    """Unpack ``proba`` into ``p_<class>`` columns and deduplicate on id, model and fold."""
    dedup_keys = ["id", "model", "fold"]
    return scores_df.select(
        *dedup_keys, *unpack_probabilities("proba", classes)
    ).dropDuplicates(dedup_keys)


def fold_means(scores_df: DataFrame, classes: Classes) -> DataFrame:
    """Compute ``n_folds`` and the mean probabilities over the available folds per model and id."""
    means = [avg(name).alias(name) for name in classes.columns("p")]
    grouped = deduplicate_fold_vectors(scores_df, classes).groupBy("model", "id")
    return grouped.agg(count("*").cast("int").alias("n_folds"), *means)


def compute_predicted_distribution(
    scores_df: DataFrame, ids_df: DataFrame, classes: Classes
) -> DataFrame:
    """Count the ids in ``ids_df`` per model and predicted class, along with those not scored.

    Predictions use the probabilities averaged over folds.
    """
    requested_ids_df = ids_df.toDF("id").distinct().withColumn("wanted", lit(True))
    means_df = fold_means(scores_df, classes).join(requested_ids_df, "id", "left")
    predictions_df = means_df.withColumn(
        "label_code", when(col("wanted"), predicted_code(classes))
    )
    n_unscored = (requested_ids_df.count() - count("label_code")).alias("n_unscored")
    return predictions_df.groupBy("model").agg(*count_by_class(classes), n_unscored)


def audit_oof_coverage(
    oof_df: DataFrame, truth_df: DataFrame, classes: Classes
) -> DataFrame:
    """Count duplicates, orphaned and missing ids, folds and vectors not summing to 1 per model."""
    has_bad_sum = (
        F.abs(total(unpack_probabilities("proba", classes)) - 1) > SUM_TOLERANCE
    )
    per_id_df = oof_df.groupBy("model", "id").agg(
        count("*").alias("n_rows"),
        F.min("fold").alias("fold"),
        F.max(has_bad_sum).alias("bad_sum"),
    )
    per_fold_df = (
        per_id_df.join(truth_df.select("id", lit(True).alias("known")), "id", "left")
        .groupBy("model", "fold")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_ids"),
            count("known").alias("n_matched"),
            count_if("bad_sum").alias("n_bad_sum"),
        )
    )
    per_model_df = per_fold_df.groupBy("model").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_rows", "n_ids", "n_matched", "n_bad_sum")
        ],
        count("*").cast("int").alias("n_folds"),
    )
    n_missing = truth_df.count() - col("n_matched")
    return per_model_df.select(
        "model",
        "n_rows",
        (col("n_rows") - col("n_ids")).alias("n_repeats"),
        "n_matched",
        (col("n_ids") - col("n_matched")).alias("n_orphans"),
        n_missing.alias("n_missing"),
        "n_folds",
        "n_bad_sum",
        (n_missing == 0).alias("covers_all"),
        ((col("n_rows") == col("n_matched")) & (col("n_bad_sum") == 0)).alias("clean"),
    )
