"""Schemas, tables, heuristic rule and models of the lifestyle dataset used by the built-in jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from counterweight.operators.blending import Blend
from counterweight.operators.ceiling import Rule
from counterweight.operators.panel import ProbabilityPanel
from counterweight.operators.predictions import align_with_truth, select_ground_truth
from counterweight.sources.inputs import (
    OOF_PROBS,
    SCORE_PROBS,
    InputTable,
    get_record_tables,
)
from counterweight.spec import Classes, Interaction, TableSpec

CLASSES = Classes(("fit", "at-risk", "unhealthy"))

# The columns of the labelled and unlabelled records, and the features derived from them.
RECORDS_SPEC = TableSpec(
    key="id",
    target="health_condition",
    classes=CLASSES,
    numeric=(
        "sleep_duration",
        "heart_rate",
        "bmi",
        "calorie_expenditure",
        "step_count",
        "exercise_duration",
        "water_intake",
    ),
    categorical=(
        "diet_type",
        "stress_level",
        "sleep_quality",
        "physical_activity_level",
        "smoking_alcohol",
        "gender",
    ),
    flagged=(
        "stress_level",
        "sleep_duration",
        "physical_activity_level",
        "sleep_quality",
    ),
    interactions=(
        Interaction("bmi_exercise_interaction", "bmi", "exercise_duration"),
        Interaction(
            "efficiency_ratio", "calorie_expenditure", "step_count", offset=1.0
        ),
        Interaction("heart_bmi_ratio", "heart_rate", "bmi", offset=1e-8),
    ),
)

# The source survey that the records were modelled on. It has extra columns but no smoking_alcohol.
SOURCE_SPEC = TableSpec(
    key="source_id",
    target=RECORDS_SPEC.target,
    classes=CLASSES,
    numeric=(*RECORDS_SPEC.numeric, "screen_time", "sitting_time"),
    categorical=(
        *(name for name in RECORDS_SPEC.categorical if name != "smoking_alcohol"),
        "academic_pressure",
        "alcohol_intake",
        "mental_health_status",
        "smoking_status",
        "social_relationships",
    ),
)

TRAIN_ROWS, SCORE_ROWS = get_record_tables(RECORDS_SPEC).values()
SOURCE_TABLE = InputTable("source_rows", SOURCE_SPEC.labelled_schema)

# Matches about 99% of the labels in rows where all three of its features are non-null.
HEURISTIC_RULE = Rule(
    banded="sleep_duration",
    cuts=(6, 7),
    categorical=("stress_level", "physical_activity_level"),
    cases={
        "unhealthy": {"sleep_duration": "<6", "stress_level": "high"},
        "fit": {
            "sleep_duration": ">=7",
            "stress_level": "low",
            "physical_activity_level": "active",
        },
    },
    default="at-risk",
)

# Short aliases for the rule's features, used in reports.
RULE_FEATURE_NAMES = {
    "sleep": "sleep_duration",
    "stress": "stress_level",
    "activity": "physical_activity_level",
}

SCATTER_PAIRS = (
    ("bmi", "exercise_duration"),
    ("sleep_duration", "heart_rate"),
    ("step_count", "calorie_expenditure"),
)

# The stored base models used for stacking, and the released blend of the first three.
STACKED_MODELS = ("boost_a", "boost_b", "boost_c", "boost_d")
RELEASED_BLEND = Blend(
    models=STACKED_MODELS[:3], weights=(0.011, 0.617, 0.372), thresholds=(0.7, 1.0, 0.7)
)

# Balanced accuracy benchmarks: the best known score on this problem and the initial baseline.
BEST_KNOWN_SCORE = 0.951
BASELINE_SCORE = 0.907


def read_record_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the labelled records as 'train' and the unlabelled records as 'score'."""
    return {
        "train": TRAIN_ROWS.read(spark, data_dir),
        "score": SCORE_ROWS.read(spark, data_dir),
    }


def read_training_labels(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Read ``id``, ``label_code`` and any ``extra_cols`` from the labelled records."""
    return select_ground_truth(
        TRAIN_ROWS.read(spark, data_dir), RECORDS_SPEC, extra_cols
    )


def read_stored_predictions(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Read all stored out-of-fold predictions, joined with :func:`read_training_labels`."""
    labels_df = read_training_labels(spark, data_dir, extra_cols)
    return align_with_truth(OOF_PROBS.read(spark, data_dir), labels_df, CLASSES)


def read_held_out_panel(
    spark: SparkSession, data_dir: str, models: Sequence[str] = STACKED_MODELS
) -> ProbabilityPanel:
    """Read the stored models' out-of-fold probabilities for the labelled records as a panel."""
    labels_df = read_training_labels(spark, data_dir)
    return ProbabilityPanel.out_of_fold(
        OOF_PROBS.read(spark, data_dir), labels_df, models, CLASSES
    )


def read_scoring_panel(
    spark: SparkSession, data_dir: str, models: Sequence[str] = STACKED_MODELS
) -> ProbabilityPanel:
    """Read the stored models' probabilities for the unlabelled records as a panel."""
    ids_df = SCORE_ROWS.read(spark, data_dir).select(RECORDS_SPEC.key)
    return ProbabilityPanel.scoring(
        SCORE_PROBS.read(spark, data_dir), models, CLASSES, ids_df
    )
