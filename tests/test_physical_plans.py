"""Tests for the physical plan properties that determine job cost on large tables."""

from __future__ import annotations

import re

import pytest

from counterweight.lifestyle import RECORDS_SPEC, TRAIN_ROWS
from counterweight.operators.sampling import with_stratified_folds
from counterweight.queries import (
    blends,
    deliveries,
    evaluation,
    preparation,
    rules,
    splits,
    stacks,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning keys of each shuffle in plan order (last executed first)."""
    return [
        re.findall(r"(\w+)#", keys) for keys in re.findall(r"- Exchange (.*)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        preparation.winsorize_features,
        preparation.impute_with_flags,
        preparation.interaction_features,
        rules.rule_labels,
        splits.balanced_class_weights,
    ],
)
def test_applying_fitted_values_does_not_shuffle(
    spark, small_data, as_if_large, plan_of, job
):
    assert "Exchange" not in plan_of(job(spark, small_data))


def test_model_metrics_prunes_unused_columns(spark, small_data, as_if_large, plan_of):
    plan = plan_of(evaluation.model_metrics(spark, small_data))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<id:bigint,model:string,proba:array<float>>",
        "struct<id:bigint,health_condition:string>",
    ]
    assert re.findall(r"partial_first\((\w+)", plan) == ["predicted_code"]


def test_panel_pivots_and_joins_with_one_shuffle_per_side(
    spark, small_data, as_if_large, plan_of
):
    plan = plan_of(stacks.stack_fold_scores(spark, small_data))
    assert extract_shuffle_keys(plan) == [["fold"], ["id"], ["id"]]
    assert "In(model, [boost_a,boost_b,boost_c,boost_d])" in plan


def test_threshold_tuning_aggregates_breakpoints_before_python_udf(
    spark, small_data, as_if_large, plan_of
):
    plan = plan_of(blends.tune_thresholds_per_model(spark, small_data))
    model_keys, breakpoint_keys = extract_shuffle_keys(plan)[:2]
    assert model_keys == ["model"] and breakpoint_keys[:3] == [
        "model",
        "label_code",
        "level",
    ]


def test_windows_are_partitioned_by_bucket_or_range(
    spark, small_data, as_if_large, plan_of
):
    folds_df = with_stratified_folds(TRAIN_ROWS.read(spark, small_data), RECORDS_SPEC)
    for df in (
        folds_df,
        preparation.forward_fill(spark, small_data),
        splits.ordered_holdout_split(spark, small_data),
        splits.stratified_sample(spark, small_data),
    ):
        assert all(
            {"_bucket", "_range"} & set(keys)
            for keys in extract_shuffle_keys(plan_of(df))
        )


def test_raw_line_is_split_once_and_is_not_a_shuffle_key(spark, small_data, plan_of):
    plan = plan_of(deliveries.unknown_label_audit(spark, small_data))
    assert plan.count("split(raw_line") == 1
    assert not any("raw_line" in keys for keys in extract_shuffle_keys(plan))
