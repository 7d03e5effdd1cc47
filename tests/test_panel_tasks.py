"""Tests that task size stays bounded as input grows when pivoting probabilities by model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, pmod, spark_partition_id

from counterweight import runtime
from counterweight.lifestyle import CLASSES
from counterweight.operators.panel import ProbabilityPanel
from tests.helpers import assert_same_rows

MODELS = ["a", "b"]


def make_probability_vectors(ids, folds):
    df = ids.withColumn("model", explode(lit(MODELS)))
    df = df.withColumn("fold", explode(lit(folds)))
    probability = pmod(F.hash("id", "model", "fold"), lit(64)) / 128
    return df.withColumn("proba", array(probability, 0.5 - probability, lit(0.5)))


def held_out(ids):
    labels_df = ids.sparkSession.range(10_000).withColumn("label_code", lit(1))
    return ProbabilityPanel.out_of_fold(
        make_probability_vectors(ids, [0, 1]), labels_df, MODELS, CLASSES
    ).rows


def to_label(ids):
    return ProbabilityPanel.scoring(
        make_probability_vectors(ids, [0, 1]), MODELS, CLASSES
    ).rows


@pytest.mark.parametrize("panel", [held_out, to_label])
@pytest.mark.parametrize("n_ids", [5_000, 10_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, panel, n_ids):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2_000)
    panel_df = runtime.checkpoint(panel(spark.range(n_ids)))
    partition_sizes = [
        size for _, size in panel_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_ids and max(partition_sizes) < 600


@pytest.mark.parametrize(("panel", "n_rows"), [(held_out, 1_000), (to_label, 1_001)])
def test_panel_with_duplicate_and_null_ids_is_independent_of_task_count(
    spark, monkeypatch, capsys, panel, n_rows
):
    ids = spark.range(3_000).selectExpr(
        "if(id < 1000, id, if(id < 2900, 7, NULL)) AS id"
    )
    expected = panel(ids).toArrow()
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1_000)
    panel_df = panel(ids)
    panel_df.explain()
    assert "Union" in capsys.readouterr().out
    assert len(expected) == n_rows
    assert_same_rows(panel_df, expected)
