"""Assess whether a categorical feature can be imputed by training a model to predict it."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_position, col, count, count_if, expr, lit

from counterweight.functions.randomness import DEFAULT_SEED
from counterweight.learning.diagnostics import ranked_importances
from counterweight.learning.examples import build_feature_vectors
from counterweight.learning.learners import Learner, RandomForest
from counterweight.learning.model import TrainedModel
from counterweight.operators.predictions import with_prediction
from counterweight.operators.sampling import with_stratified_split
from counterweight.plans.single_model import train_model
from counterweight.runtime import (
    checkpoint,
    collect_bounded,
    create_local_dataframe,
    map_concurrently,
)
from counterweight.sources import files
from counterweight.spec import MAX_CLASSES, Classes, TableSpec

log = logging.getLogger(__name__)

# Entropy favours balanced splits, which lets depth-limited trees separate many classes.
UNWEIGHTED_FOREST = RandomForest(balanced=False, impurity="entropy")


def run_predictability(
    df: DataFrame,
    spec: TableSpec,
    target: str,
    feature_sets: Mapping[str, Collection[str]],
    output_dir: str,
    learner: Learner = UNWEIGHTED_FOREST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure how well a tree learner predicts the feature ``target`` from each feature set.

    Scores are computed on a stratified 25% validation split and reported with majority-class and
    chance baselines. Each model's sorted feature importances are written to
    ``<output_dir>/<set name>/importances.json``. Each distinct target value is a class; a target
    with more than ``MAX_CLASSES`` values raises an error.
    """
    spark = df.sparkSession
    split_df = checkpoint(with_stratified_split(df, spec.key, target, 0.25, seed))
    is_training = col("side") == "train"
    value_counts = split_df.groupBy(target).agg(
        count("*").alias("n"), count_if(is_training).alias("used")
    )
    baseline = value_counts.selectExpr(
        "nvl(sum(used), 0) AS n_train",
        "nvl(sum(n - used), 0) AS n_val",
        "max(n) / sum(n) AS majority_share",
        "try_divide(1, count(*)) AS chance_ba",
    ).first()
    labelled_df, classes = _with_target_classes(split_df, value_counts, target)

    def evaluate_feature_set(name: str) -> tuple:
        if baseline.n_train == 0:
            return (target, name, *baseline, None, None)
        predictors = set(feature_sets[name]) - {target}
        numeric = tuple(feature for feature in spec.numeric if feature in predictors)
        categorical = tuple(
            feature for feature in spec.categorical if feature in predictors
        )
        model_spec = TableSpec(spec.key, "_class", classes, numeric, categorical)
        model = train_model(labelled_df.filter(is_training), model_spec, learner, seed)

        importances = ranked_importances(model.classifier, model_spec.features)
        log.info(
            "Importances for %s among the %s features: %s", target, name, importances
        )
        files.write_json(spark, f"{output_dir}/{name}/importances.json", importances)
        return (
            target,
            name,
            *baseline,
            *_scores(model, labelled_df.filter(~is_training)),
        )

    return create_local_dataframe(
        spark,
        map_concurrently(spark, evaluate_feature_set, feature_sets),
        "target string, feature_set string, n_train bigint, n_val bigint, "
        "majority_share double, chance_ba double, accuracy double, balanced_accuracy double",
    )


def _with_target_classes(
    df: DataFrame, value_counts: DataFrame, target: str
) -> tuple[DataFrame, Classes]:
    """Add ``_class``, the target value's index in sorted order, and also return the classes."""
    values = sorted(
        row[0]
        for row in collect_bounded(value_counts, MAX_CLASSES, f"values of {target}")
    )
    class_index = array_position(lit(values or [""]), col(target)) - 1
    classes = Classes(tuple(map(str, range(max(len(values), 2)))))
    return df.withColumn("_class", class_index.cast("string")), classes


def _scores(model: TrainedModel, validation_df: DataFrame) -> Row:
    """Return accuracy and balanced accuracy (mean recall over the target's values)."""
    spec = model.preprocessor.spec
    encoded_df = validation_df.withColumn("label_code", spec.label_code())
    vectors = build_feature_vectors(encoded_df, model.preprocessor, ["label_code"])
    predictions = with_prediction(
        model.classifier.with_probabilities(vectors), spec.classes
    )
    class_counts = predictions.groupBy("label_code").agg(
        count("*").alias("n"),
        expr("count_if(predicted_code = label_code)").alias("hits"),
    )
    return class_counts.selectExpr("sum(hits) / sum(n)", "avg(hits / n)").first()
