"""Label validation, class distribution summaries and balanced class weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from counterweight.functions.probabilities import argmax, total
from counterweight.operators.metrics import ConfusionMatrix
from counterweight.runtime import new_work_folder
from counterweight.spec import Classes, TableSpec

NULL_LABEL = "nan"
_MAX_LABELS_IN_MESSAGE = 100


class UnknownLabelsError(ValueError):
    """Raised when a table contains labels outside its class set."""


def unknown_labels(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows whose label is not a known class, with null labels shown as ``nan``."""
    unknown_df = df.filter(spec.label_code().isNull())
    display_label = coalesce(col(spec.target).cast("string"), lit(NULL_LABEL))
    return unknown_df.withColumn(spec.target, display_label)


def require_known_labels(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`UnknownLabelsError` listing any labels that are not a known class.

    If there are too many to list, all are written to a Parquet table whose path is in the message.
    """
    distinct_df = unknown_labels(df, spec).select(spec.target).distinct()
    unknown_rows = (
        distinct_df.orderBy(spec.target).limit(_MAX_LABELS_IN_MESSAGE + 1).collect()
    )
    if not unknown_rows:
        return
    listed_labels = [row[0] for row in unknown_rows[:_MAX_LABELS_IN_MESSAGE]]
    message = f"Labels outside {list(spec.classes.names)}: {listed_labels}"
    if len(unknown_rows) > len(listed_labels):
        output_path = new_work_folder(df.sparkSession, "unknown-labels")
        distinct_df.write.parquet(output_path)
        message += f" and more; all are in the Parquet table {output_path}"
    raise UnknownLabelsError(message)


def count_by_class(classes: Classes, prefix: str = "n") -> list[Column]:
    """Build one ``<prefix>_<class>`` count aggregate per class, based on ``label_code``."""
    return [
        count_if(col("label_code") == code).alias(name)
        for code, name in enumerate(classes.columns(prefix))
    ]


def class_sizes(df: DataFrame, spec: TableSpec) -> list[int]:
    """Return the row count of each class, in class order."""
    return list(_compute_class_counts(df, spec).first())


def class_distribution(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the row count and share of each class present.

    ``is_majority`` flags the largest class, with ties going to the first in class order.
    """
    counts = [col(name) for name in spec.classes.columns("n")]
    per_class_df = _compute_class_counts(df, spec).select(
        posexplode(array(*counts)).alias("label_code", "n_rows"),
        total(counts).alias("n_all"),
        argmax(counts).alias("majority"),
    )
    return per_class_df.filter(col("n_rows") > 0).select(
        spec.classes.decode("label_code").alias(spec.target),
        "label_code",
        "n_rows",
        (col("n_rows") / col("n_all")).alias("share"),
        (col("label_code") == col("majority")).alias("is_majority"),
    )


def majority_baseline(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of metrics for a baseline that always predicts the majority class."""
    counts = [col(name) for name in spec.classes.columns("n")]
    confusion = ConfusionMatrix(spec.classes)
    cells = {
        confusion.name(actual, predicted): when(
            argmax(counts) == predicted, counts[actual]
        ).otherwise(0)
        for actual, predicted in confusion.pairs
    }
    return (
        _compute_class_counts(df, spec)
        .withColumns(cells)
        .select(
            spec.classes.decode(argmax(counts)).alias("majority_class"),
            total(counts).alias("n_rows"),
            total((count > 0).cast("int") for count in counts).alias("n_classes"),
            confusion.accuracy().alias("accuracy"),
            confusion.balanced_accuracy().alias("balanced_accuracy"),
            confusion.flattened().alias("confusion"),
        )
    )


def balanced_weight(class_counts: Sequence[int]) -> Column:
    """Return a weight by ``label_code`` that gives every class present the same total weight."""
    n_present = sum(count > 0 for count in class_counts)
    weights = [
        sum(class_counts) / (n_present * count) if count else 0.0
        for count in class_counts
    ]
    return get(lit(weights), "label_code")


def with_balanced_weights(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``label_code`` and ``weight``. Weights are inlined as literals to avoid a shuffle."""
    encoded_df = df.withColumn("label_code", spec.label_code())
    return encoded_df.withColumn("weight", balanced_weight(class_sizes(df, spec)))


def _compute_class_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(spec.label_code()).agg(*count_by_class(spec.classes))
