"""Learner configurations that train Spark ML classifiers on a training set."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import accumulate, pairwise
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from counterweight.config import from_settings
from counterweight.learning.classifiers import (
    ChainedClassifier,
    Classifier,
    LinearClassifier,
    MulticlassClassifier,
    encode_linear_features,
)
from counterweight.learning.examples import TrainingSet, FeatureLayout
from counterweight.operators.labels import balanced_weight
from counterweight.runtime import map_concurrently

_CHECKPOINT_INTERVAL = 20
_INITIAL_BOOSTING_ROUNDS = 20
_CLIP_QUANTILES = [0.01, 0.99]


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Base class for learners. With ``balanced``, every class gets the same total sample weight."""

    balanced: bool = True

    @abstractmethod
    def fit(self, examples: TrainingSet) -> Classifier:
        """Train a classifier on the examples."""

    def with_trees(self, n_trees: int | None) -> Learner:
        """Return a copy with ``n_trees`` trees, or self if it is None or this is no ensemble."""
        return (
            replace(self, trees=n_trees)
            if n_trees is not None and hasattr(self, "trees")
            else self
        )

    def _weight(self, examples: TrainingSet) -> Column:
        return balanced_weight(examples.class_sizes) if self.balanced else lit(1.0)

    def _fit_multiclass(
        self, estimator: Estimator, examples: TrainingSet
    ) -> Classifier:
        model = examples.fit(estimator, self._weight(examples))
        return MulticlassClassifier(len(examples.classes), (model,))


@dataclass(frozen=True, kw_only=True)
class TreeLearner(Learner):
    """Base class for tree learners. ``bins`` is the number of candidate splits per feature.

    Category codes are treated as ordinal by default, which works at any cardinality. With
    ``unordered_codes`` they can be split into any two subsets, which requires one bin per code.
    """

    depth: int = 8
    bins: int = 100
    min_leaf_rows: int = 20
    unordered_codes: bool = False

    def _fit_trees(
        self,
        estimator_cls: type[Estimator],
        examples: TrainingSet,
        weight: Column,
        positive_class: int | None,
        **params,
    ) -> Transformer:
        layout = replace(examples.layout, unordered=self.unordered_codes)
        max_bins = (
            max([self.bins, *layout.n_codes.values()])
            if layout.unordered
            else self.bins
        )
        estimator = estimator_cls(
            maxDepth=self.depth,
            maxBins=max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            **params,
        )
        return replace(examples, layout=layout).fit(estimator, weight, positive_class)


@dataclass(frozen=True, kw_only=True)
class DecisionTree(TreeLearner):
    """A single decision tree."""

    def fit(self, examples: TrainingSet) -> Classifier:
        tree = self._fit_trees(
            DecisionTreeClassifier, examples, self._weight(examples), None
        )
        return MulticlassClassifier(len(examples.classes), (tree,))


@dataclass(frozen=True, kw_only=True)
class RandomForest(TreeLearner):
    """Bagged trees. All train in the same passes, so more trees add compute but no Spark jobs."""

    trees: int = 30
    row_share: float = 1.0
    feature_share: float = 0.7
    impurity: str = "gini"

    def fit(self, examples: TrainingSet) -> Classifier:
        forest = self._fit_trees(
            RandomForestClassifier,
            examples,
            self._weight(examples),
            None,
            numTrees=self.trees,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            impurity=self.impurity,
        )
        return MulticlassClassifier(len(examples.classes), (forest,))


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(TreeLearner):
    """Multiclass gradient-boosted trees.

    Spark ML's GBTClassifier is binary only, so a chain of models separates one class at a time,
    largest first. This needs one model fewer than one-vs-rest, and on imbalanced data only the
    first model trains on many rows. Each tree samples ``row_share`` of the rows, and each split
    ``feature_share`` of the features.

    With ``early_stop``, ``trees`` is an upper limit. Boosting continues until the validation log
    loss has not improved for ``patience`` consecutive rounds, and the model is truncated at the
    round with the lowest loss. Improvements of ``min_improvement`` or less are ignored, because the
    loss of perfectly separated classes keeps decreasing towards zero indefinitely.
    """

    trees: int = 20
    depth: int = 5
    learning_rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 1.0
    early_stop: bool = False
    patience: int = 3
    min_improvement: float = 0.001

    def fit(self, examples: TrainingSet) -> ChainedClassifier:
        class_sizes = examples.class_sizes
        weight = self._weight(examples)
        class_order = sorted(
            (code for code, size in enumerate(class_sizes) if size),
            key=lambda c: -class_sizes[c],
        )

        def fit_stage(stage_idx: int) -> tuple[Transformer, list[float]]:
            remaining = examples.of_classes(class_order[stage_idx:])
            if self.early_stop and remaining.can_validate:
                return self._boost_while_it_pays(
                    remaining, weight, class_order[stage_idx]
                )
            n_rounds = (
                min(self.trees, _INITIAL_BOOSTING_ROUNDS)
                if self.early_stop
                else self.trees
            )
            return self._boost(remaining, weight, class_order[stage_idx], n_rounds), []

        results = map_concurrently(
            examples.spark, fit_stage, range(len(class_order) - 1)
        )
        stages, losses = zip(*results) if results else ((), ())
        return ChainedClassifier(len(class_sizes), stages, class_order, losses)

    def _boost(
        self, examples: TrainingSet, weight: Column, positive_class: int, n_rounds: int
    ) -> Transformer:
        return self._fit_trees(
            GBTClassifier,
            examples,
            weight,
            positive_class,
            maxIter=n_rounds,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            checkpointInterval=_CHECKPOINT_INTERVAL,
        )

    def _boost_while_it_pays(
        self, examples: TrainingSet, weight: Column, positive_class: int
    ) -> tuple[Transformer, list[float]]:
        """Fit a booster with early stopping and return it with its per-round validation losses.

        Spark ML cannot resume training, so a booster that is still improving is refitted with
        twice as many rounds.
        """
        validation_df = examples.where_set_aside(True).labelled(weight, positive_class)
        n_rounds = min(max(_INITIAL_BOOSTING_ROUNDS, 2 * self.patience), self.trees)
        while True:
            booster = self._boost(
                examples.where_set_aside(False), weight, positive_class, n_rounds
            )
            # Spark ML reports twice the log loss.
            losses = [loss / 2 for loss in booster.evaluateEachIteration(validation_df)]
            improvements = [
                before - after for before, after in pairwise(accumulate(losses, min))
            ]
            if (
                n_rounds == self.trees
                or max(improvements[-self.patience :]) <= self.min_improvement
            ):
                return (
                    _truncate_booster(
                        booster, losses.index(min(losses)) + 1, examples.spark
                    ),
                    losses,
                )
            n_rounds = min(2 * n_rounds, self.trees)


def _truncate_booster(
    booster: Transformer, n_trees: int, spark: SparkSession
) -> Transformer:
    """Return a copy of the booster with only its first ``n_trees`` trees."""
    java_model = booster._java_obj
    gateway = spark.sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, n_trees)
    weights = gateway.new_array(gateway.jvm.double, n_trees)
    for i, weight in enumerate(booster.treeWeights[:n_trees]):
        trees[i], weights[i] = java_model.trees()[i], weight
    truncated = ml.classification.GBTClassificationModel(
        booster.uid, trees, weights, booster.numFeatures, booster.numClasses
    )
    return booster._copyValues(GBTClassificationModel(truncated))


@dataclass(frozen=True, kw_only=True)
class Logistic(Learner):
    """Multinomial logistic regression on unscaled features.

    Minimises the summed log loss plus ``penalty`` times half the squared L2 norm of the
    coefficients.
    """

    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-6

    def fit(self, examples: TrainingSet) -> Classifier:
        estimator = LogisticRegression(
            family="multinomial",
            regParam=self.penalty / examples.n_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        return self._fit_multiclass(estimator, examples)


@dataclass(frozen=True, kw_only=True)
class OneHotLogistic(Logistic):
    """Logistic regression that one-hot encodes categoricals and clips and scales numerics."""

    tolerance: float = 1e-4

    def fit(self, examples: TrainingSet) -> LinearClassifier:
        names = examples.layout.names
        n_codes = examples.layout.n_codes
        categorical_sizes = [
            (i, max(n_codes[name], 2))
            for i, name in enumerate(names)
            if name in n_codes
        ]
        numeric_indices = [i for i, name in enumerate(names) if name not in n_codes]
        values_df = examples.rows.select(vector_to_array("features").alias("values"))
        numeric_df = values_df.selectExpr(
            *[f"values[{i}] AS _{i}" for i in numeric_indices]
        )
        quantiles = numeric_df.approxQuantile(
            numeric_df.columns, _CLIP_QUANTILES, 0.005
        )
        clip_ranges = [
            (i, low, high) for i, (low, high) in zip(numeric_indices, quantiles)
        ]

        n_features = len(clip_ranges) + sum(size for _, size in categorical_sizes)
        encoded_df = encode_linear_features(
            examples.rows, clip_ranges, categorical_sizes
        )
        encoded_examples = replace(
            examples,
            rows=encoded_df,
            layout=FeatureLayout(tuple(map(str, range(n_features)))),
        )
        return LinearClassifier(
            len(examples.classes),
            super().fit(encoded_examples).stages,
            clip_ranges,
            categorical_sizes,
        )


@dataclass(frozen=True)
class SparkEstimator(Learner):
    """Wraps any multiclass Spark ML classifier that supports sample weights and probabilities."""

    estimator: type[Estimator]
    params: Mapping[str, Any] = field(default_factory=dict)

    def fit(self, examples: TrainingSet) -> Classifier:
        return self._fit_multiclass(self.estimator(**self.params), examples)


LEARNER_KINDS: dict[str, type[Learner]] = {
    "boosted_trees": BoostedTrees,
    "random_forest": RandomForest,
    "decision_tree": DecisionTree,
    "one_hot_logistic": OneHotLogistic,
    "logistic": Logistic,
}


def build_learner(kind: str, **settings: Any) -> Learner:
    """Build a learner from its ``kind`` and settings, as given in a config file."""
    if kind not in LEARNER_KINDS:
        raise ValueError(
            f"Unknown learner kind {kind!r}; choose from {list(LEARNER_KINDS)}"
        )
    return from_settings(LEARNER_KINDS[kind], settings)
