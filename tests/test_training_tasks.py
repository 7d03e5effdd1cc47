"""The input size of each training task must stay bounded as the table grows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from counterweight.learning.examples import (
    FIT_TASK_BYTES_KEY,
    TrainingSet,
    FeatureLayout,
)
from counterweight.lifestyle import CLASSES


def get_partition_sizes(training_set):
    return [
        size
        for _, size in training_set.rows.groupBy(spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("rows_per_core", [500, 2_000])
def test_partition_size_stays_bounded_as_training_set_grows(
    spark, configure, rows_per_core
):
    n_rows = rows_per_core * spark.sparkContext.defaultParallelism
    layout = FeatureLayout(("x",))
    configure(FIT_TASK_BYTES_KEY, str(500 * layout.row_bytes))
    features_df = spark.range(n_rows).selectExpr(
        "id", "id / 7 AS x", "int(id % 3) AS label_code"
    )
    training_set = TrainingSet.build(features_df, "id", layout, CLASSES, seed=1)

    for subset, expected_rows in (
        (training_set, n_rows),
        (training_set.at_most(n_rows // 2), n_rows // 2),
    ):
        sizes = get_partition_sizes(subset)
        assert sum(sizes) == expected_rows and max(sizes) < 600
