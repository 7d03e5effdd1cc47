"""Tests that task size stays bounded as input grows when evaluating stored probabilities."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from counterweight import runtime
from counterweight.lifestyle import CLASSES
from counterweight.operators.predictions import align_with_truth
from counterweight.queries import evaluation
from tests.helpers import assert_same_rows, read_table

# Pairs of (job, number of stages that process roughly one row or score per input row).
EVALUATION_JOBS = [
    (evaluation.roc_auc_one_vs_rest, 3),
    (evaluation.class_report, 1),
    (evaluation.confusion_matrices, 1),
    (evaluation.model_metrics, 1),
    (evaluation.fold_class_balance, 1),
    (evaluation.approx_roc_auc, 2),
    (evaluation.fold_score_summary, 1),
]


def make_aligned_predictions(spark, ids_df):
    oof_df = ids_df.selectExpr(
        "id", "string(id % 2) AS model", "array(.2F, .5F, .3F) AS proba"
    )
    return align_with_truth(
        oof_df, spark.range(20_000).withColumn("label_code", lit(1)), CLASSES
    )


def test_aligned_predictions_have_bounded_partition_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1_000)
    aligned_df = make_aligned_predictions(spark, spark.range(20_000))
    partition_sizes = [
        size for _, size in aligned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1_200
    aligned_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_skewed_keys_are_deduplicated_before_repartitioning(spark, capsys):
    ids_df = spark.range(30_000).selectExpr(
        "if(id < 10000, id, if(id < 20000, 7, NULL)) AS id"
    )
    aligned_df = make_aligned_predictions(spark, ids_df).select("id")
    aligned_df.explain()
    assert "Exchange hashpartitioning(model" in capsys.readouterr().out
    assert sorted(row.id for row in aligned_df.collect()) == list(range(10_000))


@pytest.mark.parametrize(("job", "n_large_stages"), EVALUATION_JOBS)
def test_job_scales_task_count_without_changing_results(
    spark, awkward_data, as_if_large, monkeypatch, job, n_large_stages
):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    expected = job(spark, awkward_data).toArrow()
    n_tasks = 2 * runtime.get_shuffle_partitions(spark)
    n_rows = len(read_table(awkward_data, "oof_probs"))
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", n_rows / n_tasks)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_same_rows(job(spark, awkward_data), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo,
        {stage_id for info in job_infos for stage_id in info.stageIds},
    )
    assert (
        sum(stage.numCompletedTasks >= n_tasks for stage in stages if stage)
        >= n_large_stages
    )
