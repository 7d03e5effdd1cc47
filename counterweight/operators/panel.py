"""Class probabilities of several models in wide format, the input to blends and meta-learners."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from counterweight.functions.probabilities import (
    normalize_weights,
    probability_columns,
    total,
    unpack_probabilities,
)
from counterweight.operators.predictions import (
    deduplicate_fold_vectors,
    repartition_by_id_if_large,
)
from counterweight.runtime import checkpoint
from counterweight.spec import Classes


def panel_column_name(model_index: int, class_code: int) -> str:
    return f"m{model_index}_c{class_code}"


@dataclass(frozen=True)
class ProbabilityPanel:
    """A wide table with one row per ``id`` scored by all models and a column per model and class."""

    rows: DataFrame
    models: tuple[str, ...]
    classes: Classes

    @classmethod
    def out_of_fold(
        cls,
        oof_df: DataFrame,
        truth_df: DataFrame,
        models: Sequence[str],
        classes: Classes,
    ) -> ProbabilityPanel:
        """Build the panel of labelled records, with ``label_code`` and the first model's ``fold``.

        The pivot, deduplication and join share a single shuffle by id.
        """
        probabilities_df = _filter_to_models(oof_df, models).select(
            "*", *unpack_probabilities("proba", classes)
        )
        fold = F.max(when(col("model") == models[0], col("fold"))).alias("fold")
        pivoted_df = _pivot_probabilities(
            probabilities_df, models, classes, F.max, fold
        )
        return cls(pivoted_df.join(truth_df, "id"), tuple(models), classes)

    @classmethod
    def scoring(
        cls,
        scores_df: DataFrame,
        models: Sequence[str],
        classes: Classes,
        ids_df: DataFrame | None = None,
    ) -> ProbabilityPanel:
        """Build the fold-averaged panel of scoring records, optionally filtered to ``ids_df``."""
        probabilities_df = deduplicate_fold_vectors(
            _filter_to_models(scores_df, models), classes
        )
        pivoted_df = _pivot_probabilities(probabilities_df, models, classes, avg)
        if ids_df is not None:
            pivoted_df = pivoted_df.join(ids_df.toDF("id"), "id", "left_semi")
        return cls(pivoted_df, tuple(models), classes)

    @property
    def columns(self) -> list[str]:
        """The probability column names, ordered by model and then by class."""
        return [
            panel_column_name(m, c)
            for m in range(len(self.models))
            for c in self.classes.codes
        ]

    def of_class(self, code: int) -> list[Column]:
        """Return every model's probability column for one class."""
        return [
            col(panel_column_name(index, code)) for index in range(len(self.models))
        ]

    def of_model(self, model: str) -> list[Column]:
        """Return one model's probability column for every class."""
        index = self.models.index(model)
        return [col(panel_column_name(index, code)) for code in self.classes.codes]

    def checkpointed(self) -> ProbabilityPanel:
        """Return a checkpointed copy, so that repeated reads do not recompute the panel."""
        return replace(self, rows=checkpoint(self.rows))

    def blend(self, weights: Sequence[float]) -> DataFrame:
        """Compute ``p_<class>`` as the weighted mean of the models, normalising ``weights``."""
        return self.combine(
            [[weight] * len(self.classes) for weight in normalize_weights(weights)]
        )

    def combine(self, weights: Sequence[Sequence[float]]) -> DataFrame:
        """Compute ``p_<class>`` as an unnormalised sum with one weight per model and class."""
        weighted_sums = {}
        for code, name in enumerate(self.classes.columns("p")):
            terms = zip(self.of_class(code), weights, strict=True)
            weighted_sums[name] = total(
                p * float(class_weights[code]) for p, class_weights in terms
            )
        return self.rows.withColumns(weighted_sums).drop(*self.columns)


def _filter_to_models(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Filter a probability table to ``models`` and repartition it by id if it is large."""
    filtered_df = df.filter(col("model").isin(*models))
    return repartition_by_id_if_large(
        filtered_df.select("id", "model", "fold", "proba")
    )


def _pivot_probabilities(
    probabilities_df: DataFrame,
    models: Sequence[str],
    classes: Classes,
    agg_fn: Callable[[Column], Column],
    *extra_aggs: Column,
) -> DataFrame:
    prob_cols = probability_columns(classes)
    model_filters = [col("model") == model for model in models]
    pivot_aggs = [
        agg_fn(when(is_model, p)).alias(panel_column_name(index, code))
        for index, is_model in enumerate(model_filters)
        for code, p in enumerate(prob_cols)
    ]
    pivoted_df = probabilities_df.groupBy("id").agg(*pivot_aggs, *extra_aggs)
    return pivoted_df.dropna(
        subset=[panel_column_name(index, 0) for index in range(len(models))]
    )
