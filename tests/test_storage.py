from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from counterweight.lifestyle import RECORDS_SPEC, TRAIN_ROWS
from counterweight.sources.inputs import InputTable
from counterweight.sources.tables import StoredTable, UpsertTable
from tests.helpers import assert_same_rows, read_table


def collect_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("extension", ["csv", "xls"])
def test_csv_input_matches_parquet_input(spark, small_data, tmp_path, extension):
    pdf = read_table(small_data, "train_rows")
    reordered = pdf[pdf.columns[::-1]].assign(extra=1)
    reordered.to_csv(tmp_path / f"train_rows.{extension}", index=False, na_rep="N/A")
    assert_same_rows(
        TRAIN_ROWS.read(spark, str(tmp_path)), TRAIN_ROWS.read(spark, small_data)
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    assert TRAIN_ROWS.read_if_present(spark, str(tmp_path)) is None
    with pytest.raises(FileNotFoundError, match="train_rows"):
        TRAIN_ROWS.read(spark, str(tmp_path))


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where(assert_true(col("id") < 99).isNull()))
    assert collect_ids(table.read()) == [0, 1, 2]

    table.replace(spark.range(1))
    assert collect_ids(StoredTable(spark, str(tmp_path)).read()) == [0]


def test_upserts_survive_compaction_and_ignore_replayed_batches(spark, tmp_path):
    backing_table = StoredTable(spark, str(tmp_path))
    table = UpsertTable(
        backing_table,
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        max_parts=2,
    )

    for batch_id in (0, 1, 1, 2, 2, 0, 3):
        table.upsert(spark.range(batch_id + 1).withColumn("n", lit(1)), batch_id)

    assert sorted(table.read().collect()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert len(backing_table.live_paths()) == 2


def test_read_path_detects_format_from_content(spark, small_data, tmp_path):
    df = TRAIN_ROWS.read(spark, small_data).select("id", "bmi")
    df.toPandas().to_csv(tmp_path / "new records.csv.gz", index=False)
    df.write.csv(f"{tmp_path}/parts", header=True)
    df.write.parquet(f"{tmp_path}/export")
    for name in ("new records.csv.gz", "parts", "export"):
        actual_df = InputTable("any", df.schema).read_path(spark, f"{tmp_path}/{name}")
        assert_same_rows(actual_df, df)
