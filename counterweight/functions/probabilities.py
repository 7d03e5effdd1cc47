"""Arithmetic on class probabilities stored as one column per class.

Scalar columns, unlike arrays, keep these expressions and the aggregates over them inside
whole-stage code generation.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

from counterweight.spec import Classes

MIN_THRESHOLD = 1e-6


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, added from left to right."""
    return reduce(operator.add, terms)


def mean_ignore_nulls(terms: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null terms, or null if all are null."""
    return try_divide(
        total(coalesce(term, lit(0.0)) for term in terms),
        total(term.isNotNull().cast("int") for term in terms),
    )


def probability_columns(classes: Classes) -> list[Column]:
    """Return the ``p_<class>`` columns."""
    return [col(name) for name in classes.columns("p")]


def unpack_probabilities(array_col: str, classes: Classes) -> list[Column]:
    """Unpack an array column into ``p_<class>`` columns of type double."""
    return [
        col(array_col)[code].cast("double").alias(name)
        for code, name in enumerate(classes.columns("p"))
    ]


def argmax(scores: Sequence[Column]) -> Column:
    """Return the index of the highest score, ignoring nulls. Ties resolve to the lowest index."""
    max_score = greatest(*scores)
    max_index = when(scores[0] == max_score, 0)
    for index, score in enumerate(scores[1:], start=1):
        max_index = max_index.when(score == max_score, index)
    return max_index


def predicted_code(
    classes: Classes, thresholds: Sequence[float] | None = None
) -> Column:
    """Return the class code with the highest ``p_<class>``, divided by its threshold if given."""
    scores = probability_columns(classes)
    if thresholds is not None:
        scores = [
            p / max(t, MIN_THRESHOLD) for p, t in zip(scores, thresholds, strict=True)
        ]
    return argmax(scores)


def predicted_label(
    classes: Classes, thresholds: Sequence[float] | None = None
) -> Column:
    """Return the class label corresponding to :func:`predicted_code`."""
    return classes.decode(predicted_code(classes, thresholds))


def one_hot(code: Column, classes: Classes) -> list[Column]:
    """One-hot encode a hard prediction as ``p_<class>`` columns."""
    return [
        (code == index).cast("double").alias(name)
        for index, name in enumerate(classes.columns("p"))
    ]


def normalize_weights(weights: Sequence[float]) -> list[float]:
    """Clip negative weights to 0 and normalize to sum to 1. Use uniform weights if all are 0."""
    clipped = [weight if weight > 0 else 0.0 for weight in weights]
    weight_sum = reduce(operator.add, clipped)
    return (
        [weight / weight_sum for weight in clipped]
        if weight_sum > 0
        else [1 / len(clipped)] * len(clipped)
    )
