"""Fitted classifiers that add a class probability array to a DataFrame with ``features``."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, fields

import numpy as np
from pyspark.ml import Transformer, classification
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, greatest, least, lit

from counterweight.runtime import map_concurrently
from counterweight.sources import files

# The only output column of the Spark ML models wrapped by a classifier.
PROBABILITY_COL = "_probability"

# (vector index, low, high) for numeric features; (vector index, cardinality) for categorical ones.
NumericRange = tuple[int, float, float]
CategoricalFeature = tuple[int, int]


class Scorer(ABC):
    n_classes: int

    @abstractmethod
    def with_probabilities(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        """Add the probabilities in class order. Never shuffles; supports streaming DataFrames."""


@dataclass(frozen=True)
class Classifier(Scorer):
    """A scorer backed by Spark ML models that can be saved and loaded."""

    n_classes: int
    stages: tuple[Transformer, ...]

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of a tree's split gain, averaged over a forest's trees."""
        return self.stages[0].featureImportances.toArray()

    def save(self, spark: SparkSession, path: str) -> None:
        stage_indices = range(len(self.stages))
        map_concurrently(
            spark, lambda i: self.stages[i].save(f"{path}/stage_{i}"), stage_indices
        )
        state = {field.name: getattr(self, field.name) for field in fields(self)}
        state["stages"] = [type(stage).__name__ for stage in self.stages]
        files.write_json(
            spark, f"{path}/classifier.json", {"kind": type(self).__name__, **state}
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> Classifier:
        state = files.read_json(spark, f"{path}/classifier.json")
        subclasses = {
            subclass.__name__: subclass for subclass in Classifier.__subclasses__()
        }
        classifier_cls = subclasses[state.pop("kind")]
        stage_names = state.pop("stages")

        def load_stage(index: int) -> Transformer:
            return getattr(classification, stage_names[index]).load(
                f"{path}/stage_{index}"
            )

        stages = map_concurrently(spark, load_stage, range(len(stage_names)))
        return classifier_cls(stages=tuple(stages), **state)


@dataclass(frozen=True)
class MulticlassClassifier(Classifier):
    """A single model that predicts all class probabilities directly."""

    def with_probabilities(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        return _apply_stage(self.stages[0], df, output_col)


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """A single multiclass model applied to the output of :func:`encode_linear_features`."""

    ranges: Sequence[NumericRange]
    coded: Sequence[CategoricalFeature]

    def with_probabilities(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        input_df = df.withColumn("_original", col("features"))
        scored_df = _apply_stage(
            self.stages[0],
            encode_linear_features(input_df, self.ranges, self.coded),
            output_col,
        )
        return scored_df.withColumn("features", col("_original")).drop("_original")


@dataclass(frozen=True)
class ChainedClassifier(Classifier):
    """A chain of binary models, where stage i separates class ``order[i]`` from later classes.

    The probabilities sum to 1 by construction. Classes not in ``order`` get probability 0. For
    stages that used early stopping, ``losses`` holds the validation loss after each round tried.
    """

    order: Sequence[int]
    losses: Sequence[Sequence[float]] = ()

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain across all stages."""
        gains = sum(map(_split_gains, self.stages))
        return gains / (np.sum(gains) or 1.0)

    @property
    def n_trees(self) -> int:
        """The maximum number of trees in any stage."""
        return max((stage.getNumTrees for stage in self.stages), default=1)

    def with_probabilities(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        stage_cols = [f"_link_{index}" for index in range(len(self.stages))]
        class_probs = [lit(0.0)] * self.n_classes
        remaining = lit(1.0)
        for stage, stage_col, code in zip(self.stages, stage_cols, self.order):
            df = _apply_stage(stage, df, stage_col)
            class_probs[code], remaining = (
                remaining * col(stage_col)[1],
                remaining * col(stage_col)[0],
            )
        class_probs[self.order[-1]] = remaining
        return df.withColumn(output_col, array(*class_probs)).drop(*stage_cols)


@dataclass(frozen=True)
class Committee(Scorer):
    """A scorer that returns the weighted sum of its members' probabilities."""

    members: tuple[Scorer, ...]
    weights: tuple[float, ...]

    @property
    def n_classes(self) -> int:
        return self.members[0].n_classes

    def with_probabilities(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        # Accumulate one member at a time to keep rows narrow and their generated code separate.
        member_col = f"{output_col}_vote"
        df = df.withColumn(output_col, lit([0.0] * self.n_classes))
        for member, weight in zip(self.members, self.weights, strict=True):
            weighted_sum = expr(
                f"zip_with({output_col}, {member_col}, (so_far, p) -> so_far + p * {weight!r}D)"
            )
            df = (
                member.with_probabilities(df, member_col)
                .withColumn(output_col, weighted_sum)
                .drop(member_col)
            )
        return df


def encode_linear_features(
    df: DataFrame,
    numeric_ranges: Sequence[NumericRange],
    categorical_features: Sequence[CategoricalFeature],
) -> DataFrame:
    """Replace ``features`` with a sparse vector suitable for a linear model.

    Numeric features are clipped and min-max scaled to [0, 1]. Categorical ones are one-hot encoded.
    """
    values = col("_values")
    numeric_cols = {}
    categorical_cols = {}
    for index, low, high in numeric_ranges:
        scaled = (values[index] - low) / (high - low or 1.0)
        numeric_cols[f"_number_{index}"] = least(greatest(scaled, lit(0.0)), lit(1.0))
    for index, cardinality in categorical_features:
        name, metadata = f"_code_{index}", {
            "ml_attr": {"type": "nominal", "num_vals": cardinality}
        }
        categorical_cols[name] = values[index].alias(name, metadata=metadata)
    unpacked_df = df.withColumn("_values", vector_to_array("features")).drop("features")
    encoded_df = unpacked_df.withColumns(numeric_cols).select(
        "*", *categorical_cols.values()
    )
    one_hot_cols = [f"{name}_one_hot" for name in categorical_cols]
    if categorical_cols:
        # The cardinalities are in the column metadata, so fitting the encoder does not scan data.
        encoder = OneHotEncoder(
            inputCols=list(categorical_cols), outputCols=one_hot_cols, dropLast=False
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    )
    return assembler.transform(encoded_df).select(df.columns)


def _split_gains(booster: Transformer) -> np.ndarray:
    """Sum the impurity decrease of each feature's splits, weighted by each node's sample weight."""
    gains = np.zeros(booster.numFeatures)
    nodes = [tree.rootNode() for tree in booster._java_obj.trees()]
    for node in nodes:
        if node.numDescendants():
            gains[node.split().featureIndex()] += (
                node.gain() * node.impurityStats().count()
            )
            nodes += [node.leftChild(), node.rightChild()]
    return gains


def _apply_stage(stage: Transformer, df: DataFrame, output_col: str) -> DataFrame:
    probability = vector_to_array(PROBABILITY_COL).alias(output_col)
    return stage.transform(df).select(*df.columns, probability)
