"""Classification metrics derived from confusion counts, which are aggregated map-side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from counterweight.functions.probabilities import mean_ignore_nulls, total
from counterweight.spec import Classes


@dataclass(frozen=True)
class ConfusionMatrix:
    """Column expressions for a confusion matrix and its metrics.

    Each matrix is one row with a column per cell. A ratio with a zero denominator is null.
    """

    classes: Classes

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return list(product(self.classes.codes, repeat=2))

    def name(self, actual: int, predicted: int) -> str:
        return f"_n_{actual}_as_{predicted}"

    def count(self, predictions_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Compute one matrix per group from ``label_code`` and ``predicted_code``."""
        cell_index = expr(f"label_code * {len(self.classes)} + predicted_code")
        counts = [
            expr(f"count_if(_cell = {index}) AS {self.name(*pair)}")
            for index, pair in enumerate(self.pairs)
        ]
        return (
            predictions_df.withColumn("_cell", cell_index).groupBy(*keys).agg(*counts)
        )

    def pooled(self) -> list[Column]:
        """Return aggregates that sum several matrices element-wise."""
        return [
            expr(f"sum({self.name(*pair)}) AS {self.name(*pair)}")
            for pair in self.pairs
        ]

    def cell(self, actual: int, predicted: int) -> Column:
        return self._sum([(actual, predicted)])

    def flattened(self) -> Column:
        """Return all counts as an array, ordered by true class and then by predicted class."""
        return array(*[self.name(*pair) for pair in self.pairs])

    def n_rows(self) -> Column:
        return self._sum(self.pairs)

    def support(self, code: int) -> Column:
        return self._sum((code, predicted) for predicted in self.classes.codes)

    def n_predicted(self, code: int) -> Column:
        return self._sum((actual, code) for actual in self.classes.codes)

    def recall(self, code: int) -> Column:
        return try_divide(self.cell(code, code), self.support(code))

    def recalls(self) -> list[Column]:
        """Return one ``recall_<class>`` column per class."""
        names = self.classes.columns("recall")
        return [self.recall(code).alias(name) for code, name in enumerate(names)]

    def precision(self, code: int) -> Column:
        return try_divide(self.cell(code, code), self.n_predicted(code))

    def specificity(self, code: int) -> Column:
        other_codes = [other for other in self.classes.codes if other != code]
        true_negatives = product(other_codes, other_codes)
        negatives = product(other_codes, self.classes.codes)
        return try_divide(self._sum(true_negatives), self._sum(negatives))

    def f1(self, code: int) -> Column:
        return try_divide(
            2 * self.cell(code, code), self.support(code) + self.n_predicted(code)
        )

    def accuracy(self) -> Column:
        n_correct = self._sum((code, code) for code in self.classes.codes)
        return try_divide(n_correct, self.n_rows())

    def balanced_accuracy(self) -> Column:
        """Return the mean recall over the classes present in the ground truth."""
        return mean_ignore_nulls([self.recall(code) for code in self.classes.codes])

    def macro_f1(self) -> Column:
        """Return the mean F1 over the classes present in the ground truth or the predictions."""
        return mean_ignore_nulls([self.f1(code) for code in self.classes.codes])

    def label_auc(self) -> Column:
        """Return the one-vs-rest ROC AUC of hard predictions, or null if a class has no support."""
        class_aucs = [
            (self.recall(code) + self.specificity(code)) / 2
            for code in self.classes.codes
        ]
        return total(class_aucs) / len(class_aucs)

    def _sum(self, pairs: Iterable[tuple[int, int]]) -> Column:
        return expr(" + ".join(self.name(*pair) for pair in pairs))


METRICS: dict[str, Callable[[ConfusionMatrix], Column]] = {
    "accuracy": ConfusionMatrix.accuracy,
    "balanced_accuracy": ConfusionMatrix.balanced_accuracy,
    "macro_f1": ConfusionMatrix.macro_f1,
    "label_auc": ConfusionMatrix.label_auc,
}


def evaluate(
    predictions_df: DataFrame,
    classes: Classes,
    keys: Sequence[str] = (),
    metrics: Sequence[str] = tuple(METRICS),
) -> DataFrame:
    """Compute ``n_rows`` and the requested :data:`METRICS` for each group."""
    unknown_metrics = [name for name in metrics if name not in METRICS]
    if unknown_metrics:
        raise ValueError(
            f"Unknown metrics {unknown_metrics}; choose from {list(METRICS)}"
        )
    confusion = ConfusionMatrix(classes)
    return confusion.count(predictions_df, keys).select(
        *keys,
        confusion.n_rows().alias("n_rows"),
        *[METRICS[name](confusion).alias(name) for name in metrics],
    )


def recall_by_class(
    predictions_df: DataFrame, classes: Classes, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, per-class recall (null if absent) and balanced accuracy per group."""
    confusion = ConfusionMatrix(classes)
    return confusion.count(predictions_df, keys).select(
        *keys,
        confusion.n_rows().alias("n_rows"),
        *confusion.recalls(),
        confusion.balanced_accuracy().alias("balanced_accuracy"),
    )


def compute_confusion_matrix(
    predictions_df: DataFrame, classes: Classes, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, ``actual`` and ``predicted`` class, including zero counts."""
    confusion = ConfusionMatrix(classes)
    cells = [
        struct(
            lit(classes.names[actual]).alias("actual"),
            lit(classes.names[predicted]).alias("predicted"),
            confusion.cell(actual, predicted).alias("n_rows"),
        )
        for actual, predicted in confusion.pairs
    ]
    return confusion.count(predictions_df, keys).select(*keys, inline(array(*cells)))


def build_classification_report(
    predictions_df: DataFrame, classes: Classes, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per group and class.

    Each group also gets macro and weighted averages. An undefined ratio is treated as 0,
    including in the averages.
    """
    confusion = ConfusionMatrix(classes)
    metric_fns = {
        "precision": confusion.precision,
        "recall": confusion.recall,
        "f1": confusion.f1,
    }
    class_structs = [
        struct(
            lit(label).alias("entry"),
            *[
                coalesce(fn(code), lit(0.0)).alias(name)
                for name, fn in metric_fns.items()
            ],
            confusion.support(code).alias("support"),
        ).alias(f"_class_{code}")
        for code, label in enumerate(classes.names)
    ]
    class_cols = [F.col(f"_class_{code}") for code in classes.codes]
    total_support = total(col["support"] for col in class_cols)

    def build_average(entry: str, weights: Sequence[Column]) -> Column:
        means = [
            (
                total(col[name] * w for col, w in zip(class_cols, weights))
                / total(weights)
            ).alias(name)
            for name in metric_fns
        ]
        return struct(lit(entry).alias("entry"), *means, total_support.alias("support"))

    macro_avg = build_average("macro avg", [lit(1)] * len(class_cols))
    weighted_avg = build_average("weighted avg", [col["support"] for col in class_cols])
    per_class_df = confusion.count(predictions_df, keys).select(*keys, *class_structs)
    return per_class_df.select(
        *keys, inline(array(*class_cols, macro_avg, weighted_avg))
    )


def summarize_fold_scores(
    predictions_df: DataFrame, classes: Classes, keys: Sequence[str] = ()
) -> DataFrame:
    """Summarise balanced accuracy across folds for each group.

    Returns the score of each ``fold``, their mean and population standard deviation, and the
    pooled out-of-fold score.
    """
    confusion = ConfusionMatrix(classes)
    per_fold_df = confusion.count(predictions_df, [*keys, "fold"])
    per_fold_df = per_fold_df.withColumn("ba", confusion.balanced_accuracy())
    summary_df = per_fold_df.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_folds"),
        sort_array(collect_list(struct("fold", "ba")))["ba"].alias("fold_scores"),
        avg("ba").alias("mean_ba"),
        when(F.min("ba") == F.max("ba"), 0.0)
        .otherwise(stddev_pop("ba"))
        .alias("std_ba"),
        *confusion.pooled(),
    )
    oof_score = confusion.balanced_accuracy().alias("oof_ba")
    return summary_df.select(
        *keys, "n_folds", "fold_scores", "mean_ba", "std_ba", oof_score
    )
