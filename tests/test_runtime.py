from __future__ import annotations

import ast
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, repeat

import counterweight
from counterweight import runtime


def make_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_shared_folder_uses_configured_path():
    spark = make_session_without_checkpoint_dir("yarn")
    spark.conf.get.return_value = "hdfs:///shared/"
    assert runtime.get_shared_folder(spark) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_session_without_checkpoint_dir(master))


def test_shared_folder_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_session_without_checkpoint_dir("local[2]")
    folder = runtime.get_shared_folder(spark)
    assert Path(folder).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)


@pytest.mark.parametrize(("text_bytes", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_threshold_uses_bytes_not_row_count(
    spark, as_if_large, monkeypatch, capsys, text_bytes, is_broadcast
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 5_000)
    lookup_df = spark.range(3).withColumn("text", repeat(lit("x"), text_bytes))
    spark.range(10).join(runtime.broadcast_if_small(lookup_df), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 folds"):
        runtime.collect_bounded(spark.range(4), 3, "folds")


def test_library_avoids_cluster_unsafe_calls():
    unsafe = {
        "localCheckpoint",
        "crossJoin",
        "toPandas",
        "rand",
        "monotonically_increasing_id",
    }
    for path in Path(counterweight.__file__).parent.rglob("*.py"):
        nodes = ast.walk(ast.parse(path.read_text(encoding="utf-8")))
        assert not unsafe & {
            node.attr for node in nodes if isinstance(node, ast.Attribute)
        }, path
