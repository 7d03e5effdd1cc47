"""Hand-written labelling rules and the best balanced accuracy achievable with their features.

A cell is a group of records that match on all of a rule's features, so those features cannot
distinguish them. The optimal classifier assigns each cell the class with the largest recall gain.
Its score on complete records measures the cost of label noise, and its score on all records
measures the additional cost of missing values.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from counterweight.functions.probabilities import argmax, mean_ignore_nulls, total
from counterweight.operators.labels import count_by_class
from counterweight.runtime import broadcast_if_small, checkpoint
from counterweight.spec import Classes, TableSpec

NOT_AVAILABLE = "NA"


@dataclass(frozen=True)
class Rule:
    """A labelling rule over one binned numeric feature and a set of categorical features.

    ``cases`` maps each label to the bin or category required for each of its features. The first
    matching case applies, with ``default`` as the fallback. A null category never matches.
    """

    banded: str
    cuts: tuple[float, ...]
    categorical: tuple[str, ...]
    cases: Mapping[str, Mapping[str, str]]
    default: str

    @property
    def features(self) -> list[str]:
        return [self.banded, *self.categorical]

    def band(self) -> Column:
        """Return the bin name, such as '<6', '6-7' or '>=7', or 'NA' for null."""
        value = col(self.banded)
        first_cut = self.cuts[0]
        bin_name = when(value.isNull(), NOT_AVAILABLE).when(
            value < first_cut, f"<{first_cut:g}"
        )
        for low, high in pairwise(self.cuts):
            bin_name = bin_name.when(value < high, f"{low:g}-{high:g}")
        return bin_name.otherwise(f">={self.cuts[-1]:g}")

    def label(self) -> Column:
        """Return the predicted label, or null if the binned feature is null."""
        values = {
            self.banded: self.band(),
            **{name: col(name) for name in self.categorical},
        }
        prediction = when(col(self.banded).isNull(), None)
        for label, conditions in self.cases.items():
            is_match = _all_of(
                values[name] == expected for name, expected in conditions.items()
            )
            prediction = prediction.when(is_match, label)
        return prediction.otherwise(self.default)

    def complete(self) -> Column:
        """Return whether all of the rule's features are non-null."""
        return _all_of(col(name).isNotNull() for name in self.features)

    def cell(self) -> list[Column]:
        """Return the grouping columns that identify a record's cell, plus a ``complete`` flag."""
        categories = [col(name) for name in self.categorical]
        return [
            self.band().alias("band"),
            *categories,
            self.complete().alias("complete"),
        ]

    def signature(self) -> Column:
        """Return the cell key as a readable string, such as '<6|high|NA'."""
        categories = [coalesce(name, lit(NOT_AVAILABLE)) for name in self.categorical]
        return concat_ws("|", self.band(), *categories)


def rule_accuracy(
    df: DataFrame, spec: TableSpec, rule: Rule, complete_only: bool
) -> DataFrame:
    """Return one row with the rule's coverage and accuracy. Null predictions count as incorrect."""
    is_checked = rule.complete() if complete_only else lit(True)
    n_checked = count_if(is_checked)
    n_correct = count_if(is_checked & (rule.label() == col(spec.target)))
    return df.agg(
        count("*").alias("n_rows"),
        n_checked.alias("n_checked"),
        try_divide(n_checked, count("*")).alias("checked_share"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_checked).alias("accuracy"),
    )


def best_class_per_cell(df: DataFrame, spec: TableSpec, rule: Rule) -> DataFrame:
    """Return class counts, the largest recall gain and its class for each ``signature``.

    Ties are broken in favour of the rule's default class, then by class order.
    """
    count_names = spec.classes.columns("n")
    encoded_df = df.select(rule.signature().alias("signature"), spec.label_code())
    cells_df = checkpoint(
        encoded_df.groupBy("signature").agg(*count_by_class(spec.classes))
    )
    class_totals = cells_df.agg(*[F.sum(name) for name in count_names]).first()
    gains = {
        label: try_divide(name, lit(class_total))
        for label, name, class_total in zip(
            spec.classes.names, count_names, class_totals
        )
    }
    tiebreak_order = Classes(
        tuple(sorted(gains, key=lambda label: label != rule.default))
    )
    best_class = tiebreak_order.decode(
        argmax([gains[label] for label in tiebreak_order.names])
    )
    return cells_df.withColumns(
        {"best_class": best_class, "recall_gain": greatest(*gains.values())}
    )


def score_ceiling(
    df: DataFrame,
    spec: TableSpec,
    rule: Rule,
    best_known_score: float,
    model_score: float,
) -> DataFrame:
    """Return one row attributing the gap to a perfect score to label noise and missing values.

    ``proxy_recovery`` is how much the best known score recovers by using other features.
    """
    records_df = df.select(*rule.cell(), spec.label_code())
    cells_df = records_df.groupBy(*records_df.drop("label_code").columns).agg(
        *count_by_class(spec.classes)
    )
    ceiling = col("noise_ceiling")
    floor = col("naive_floor")
    return _aggregate_optimal_scores(
        checkpoint(cells_df), spec.classes, []
    ).withColumns(
        {
            "label_noise": 1 - ceiling,
            "missing_cost": ceiling - floor,
            "proxy_recovery": best_known_score - floor,
            "gap_to_ceiling": lit(best_known_score - model_score),
        }
    )


def model_headroom(
    predictions_df: DataFrame, classes: Classes, rule: Rule, best_known_score: float
) -> DataFrame:
    """Compare each model's score with the floor and ceiling computed on the records it predicted.

    ``predictions_df`` must have ``model``, ``label_code``, ``predicted_code`` and the rule's
    features.
    """
    label = col("label_code")
    tp_names = classes.columns("hits")
    true_positives = [
        count_if((label == code) & (col("predicted_code") == code)).alias(name)
        for code, name in enumerate(tp_names)
    ]
    cells_df = checkpoint(
        predictions_df.groupBy("model", *rule.cell()).agg(
            *count_by_class(classes), *true_positives
        )
    )
    recalls = [
        try_divide(F.sum(tp), F.sum(n)) for tp, n in zip(tp_names, classes.columns("n"))
    ]
    scores_df = cells_df.groupBy("model").agg(
        mean_ignore_nulls(recalls).alias("oof_ba")
    )
    headroom = (best_known_score - col("oof_ba")).alias("headroom")
    joined_df = scores_df.join(
        _aggregate_optimal_scores(cells_df, classes, ["model"]), "model"
    )
    return joined_df.select("model", "oof_ba", "naive_floor", "noise_ceiling", headroom)


def _aggregate_optimal_scores(
    cells_df: DataFrame, classes: Classes, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's row count and optimal score, for all records and for complete ones."""
    counts = classes.columns("n")
    totals = classes.columns("total")
    scope_keys = [*keys, "complete_only"]
    scopes = when(col("complete"), lit([False, True])).otherwise(lit([False]))
    scoped_df = cells_df.withColumn("complete_only", explode(scopes))
    class_totals_df = scoped_df.groupBy(*scope_keys).agg(
        *[F.sum(n).alias(t) for n, t in zip(counts, totals)]
    )
    recall_gain = greatest(*[try_divide(n, t) for n, t in zip(counts, totals)])
    cell_score = recall_gain / total((col(t) > 0).cast("int") for t in totals)
    cell_size = total(map(col, counts))
    complete_only = col("complete_only")
    return (
        scoped_df.join(broadcast_if_small(class_totals_df), scope_keys)
        .groupBy(*keys)
        .agg(
            coalesce(F.sum(when(~complete_only, cell_size)), lit(0)).alias("n_rows"),
            coalesce(F.sum(when(complete_only, cell_size)), lit(0)).alias("n_complete"),
            F.sum(when(complete_only, cell_score)).alias("noise_ceiling"),
            F.sum(when(~complete_only, cell_score)).alias("naive_floor"),
        )
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
