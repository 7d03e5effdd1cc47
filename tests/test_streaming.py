"""Streams restarted after a mid-batch failure must produce the same output as uninterrupted runs."""

from __future__ import annotations

import os
import re
import time
from contextlib import contextmanager
from functools import partialmethod
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from counterweight.learning.learners import BoostedTrees
from counterweight.lifestyle import (
    CLASSES,
    RECORDS_SPEC,
    RELEASED_BLEND,
    RULE_FEATURE_NAMES,
    SCORE_ROWS,
    TRAIN_ROWS,
    read_training_labels,
)
from counterweight.operators import encoding
from counterweight.plans.single_model import train_model
from counterweight.queries import deliveries_sql, streams, streams_sql
from counterweight.sources import files
from counterweight.sources.inputs import INTAKE_LINES, OOF_PROBS, SCORE_PROBS
from counterweight.sources.tables import StoredTable
from counterweight.streaming import deliveries, probabilities, scoring
from counterweight.streaming.control import (
    StreamRun,
    create_backfill_stream,
    deduplicate_within_chunks,
    read_parquet_stream,
)
from tests.helpers import Stopped, assert_same_rows, run_sql, stop_before_finishing


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "output"), state_partitions=2)


@pytest.fixture
def deliver(spark, awkward_data, tmp_path):
    """Write the first or second half of a table to a landing directory and return a stream on it.

    The second half's modification time is backdated by 20 days to simulate a late-arriving file
    that was moved into the directory.
    """

    def deliver_half(table, half):
        rows = pq.read_table(f"{awkward_data}/{table.name}.parquet")
        (tmp_path / "landing").mkdir(exist_ok=True)
        part = rows[len(rows) // 2 :] if half else rows[: len(rows) // 2]
        pq.write_table(part, tmp_path / "landing" / f"{half}.parquet")
        os.utime(
            tmp_path / "landing" / f"{half}.parquet",
            (0, time.time() - half * 20 * 86_400),
        )
        return read_parquet_stream(spark, str(tmp_path / "landing"), table.schema)

    return deliver_half


@contextmanager
def stop_after_finishing():
    """Inject a failure after the output is committed but before the batch is checkpointed."""
    write_text = files.write_text

    def write_and_stop(*args):
        write_text(*args)
        raise Stopped

    with patch.object(files, "write_text", write_and_stop):
        yield


def run_with_restarts(deliver, table, start_query):
    start_query(deliver(table, 0)).awaitTermination()
    stream = deliver(table, 1)
    for injected_failure in (stop_before_finishing(), stop_after_finishing()):
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(stream).awaitTermination()
    start_query(stream).awaitTermination()


def test_upsert_recovers_after_restarts(spark, awkward_data, deliver, run):
    run_with_restarts(
        deliver, INTAKE_LINES, lambda s: deliveries.start_upsert(s, RECORDS_SPEC, run)
    )

    expected = run_sql(streams_sql.STREAM_INTAKE_UPSERT, awkward_data)
    records_df = deliveries.get_current_records_table(
        spark, RECORDS_SPEC, run.output_dir
    ).read()
    quarantine_df = StoredTable(spark, f"{run.output_dir}/quarantine").read()
    assert_same_rows(records_df.select(expected.column_names), expected)
    assert_same_rows(
        quarantine_df, run_sql(deliveries_sql.QUARANTINED_LINES, awkward_data)
    )


def test_daily_profile_recovers_after_restarts(spark, awkward_data, deliver, run):
    def start_query(stream):
        return deliveries.start_daily_profile(
            stream, RECORDS_SPEC, RULE_FEATURE_NAMES, run
        )

    run_with_restarts(deliver, INTAKE_LINES, start_query)
    profile_df = deliveries.get_daily_profile_table(spark, run.output_dir).read()
    assert_same_rows(
        profile_df, run_sql(streams_sql.STREAM_DAILY_INTAKE_PROFILE, awkward_data)
    )


def test_scoreboard_recovers_after_restarts(spark, awkward_data, deliver, run):
    def start_query(stream):
        labels_df = read_training_labels(spark, awkward_data)
        return probabilities.start_scoreboard(stream, labels_df, CLASSES, run)

    run_with_restarts(deliver, OOF_PROBS, start_query)
    scoreboard_df = probabilities.get_scoreboard_table(spark, run.output_dir).read()
    assert_same_rows(
        scoreboard_df, run_sql(streams_sql.STREAM_MODEL_RECALL, awkward_data)
    )


def test_blending_recovers_after_restarts(spark, awkward_data, deliver, run):
    def start_query(stream):
        return probabilities.start_blending(stream, RELEASED_BLEND, RECORDS_SPEC, run)

    run_with_restarts(deliver, SCORE_PROBS, start_query)
    labels_df = probabilities.get_blended_labels_table(spark, run.output_dir).read()
    assert not labels_df.isEmpty()
    assert_same_rows(labels_df, run_sql(streams_sql.STREAM_BLEND_PREDICT, awkward_data))


def test_blending_keeps_one_state_row_per_record(
    spark, small_data, tmp_path, run, configure
):
    configure("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
    scores_df = SCORE_PROBS.read(spark, small_data)
    for _ in range(2):
        scores_df.write.mode("append").parquet(f"{tmp_path}/landing")
        stream = read_parquet_stream(spark, f"{tmp_path}/landing", scores_df.schema)
        query = probabilities.start_blending(stream, RELEASED_BLEND, RECORDS_SPEC, run)
        query.awaitTermination()

    [state] = query.lastProgress.stateOperators
    assert 0 < state.numRowsTotal <= scores_df.select("id").distinct().count()
    labels_df = probabilities.get_blended_labels_table(spark, run.output_dir).read()
    assert_same_rows(labels_df, run_sql(streams_sql.STREAM_BLEND_PREDICT, small_data))


def test_micro_batches_do_not_shuffle_labels(
    spark, awkward_data, deliver, run, as_if_large, capsys
):
    labels_df = read_training_labels(spark, awkward_data)
    query = probabilities.start_scoreboard(
        deliver(OOF_PROBS, 0), labels_df, CLASSES, run
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and len(re.findall(r"hashpartitioning\(id#\w+, \d", plan)) == 1
    )


def test_feature_matrix_reuses_preprocessing_after_restarts(
    spark, awkward_data, deliver, run
):
    train_df = TRAIN_ROWS.read(spark, awkward_data)
    train_versions = iter([train_df])

    def start_query(stream):
        return scoring.start_feature_matrix(
            stream, next(train_versions, train_df.limit(3)), RECORDS_SPEC, run
        )

    run_with_restarts(deliver, SCORE_ROWS, start_query)
    features_df = scoring.read_appended_rows(spark, run.output_dir)
    assert_same_rows(
        features_df, run_sql(streams_sql.STREAM_FEATURE_MATRIX, awkward_data)
    )


def test_stream_salts_vocabulary_too_large_to_broadcast(
    spark, awkward_data, deliver, run
):
    train_df = TRAIN_ROWS.read(spark, awkward_data)
    encode_without_broadcast = partialmethod(
        encoding.Vocabulary.encode, broadcast_bytes=0
    )
    deliver(SCORE_ROWS, 0)
    with (
        patch.object(encoding.Vocabulary, "encode", encode_without_broadcast),
        patch.object(
            encoding, "_salted_lookup", wraps=encoding._salted_lookup
        ) as salted_lookup_spy,
    ):
        scoring.start_feature_matrix(
            deliver(SCORE_ROWS, 1), train_df, RECORDS_SPEC, run
        ).awaitTermination()

    assert salted_lookup_spy.called
    features_df = scoring.read_appended_rows(spark, run.output_dir)
    assert_same_rows(
        features_df, run_sql(streams_sql.STREAM_FEATURE_MATRIX, awkward_data)
    )


def test_stream_scoring_matches_batch_scoring(
    spark, small_data, awkward_data, deliver, run
):
    model = train_model(
        TRAIN_ROWS.read(spark, small_data), RECORDS_SPEC, BoostedTrees(trees=2)
    )
    run_with_restarts(
        deliver, SCORE_ROWS, lambda stream: scoring.start_scoring(stream, model, run)
    )

    batch_predictions_df = model.predict(SCORE_ROWS.read(spark, awkward_data))
    assert_same_rows(
        scoring.read_appended_rows(spark, run.output_dir), batch_predictions_df
    )


def test_backfill_resumes_from_output_dir(spark, awkward_data, tmp_path):
    with (
        stop_before_finishing("rows"),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        streams.stream_feature_matrix(spark, awkward_data, str(tmp_path))
    features_df = streams.stream_feature_matrix(spark, awkward_data, str(tmp_path))
    assert_same_rows(
        features_df, run_sql(streams_sql.STREAM_FEATURE_MATRIX, awkward_data)
    )


def test_micro_batches_respect_byte_limit(spark, tmp_path, run):
    df = spark.range(0, 6000, 1, 6).selectExpr("xxhash64(id) AS id")
    df.write.parquet(f"{tmp_path}/landing")
    max_file_bytes = max(
        path.stat().st_size for path in tmp_path.glob("landing/*.parquet")
    )
    stream = read_parquet_stream(
        spark, f"{tmp_path}/landing", df.schema, batch_bytes=2 * max_file_bytes
    )
    query = run.start(spark, stream.writeStream.format("noop"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2000] * 3


def test_deduplicates_within_chunks_before_shuffle(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "if(id % 3 = 0, -1, id) AS id", "'x' AS text"
    )
    deduplicated_df = deduplicate_within_chunks(df, ["id"])
    assert deduplicated_df.filter("id = -1").count() == 2
    assert_same_rows(deduplicated_df.distinct(), df.distinct())


@pytest.mark.parametrize(("n_files", "is_copied"), [(1, True), (6, False)])
def test_backfill_runs_in_multiple_micro_batches(
    spark, small_data, tmp_path, n_files, is_copied
):
    df = SCORE_ROWS.read(spark, small_data)
    df.repartition(n_files).write.parquet(f"{tmp_path}/score_rows.parquet")
    original_conf = spark.conf.getAll

    stream, run_config = create_backfill_stream(
        spark, SCORE_ROWS, str(tmp_path), f"{tmp_path}/output"
    )
    query = run_config.start(spark, stream.writeStream.format("noop"))
    query.awaitTermination()

    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == df.count()
    assert Path(run_config.output_dir, "landing").exists() == is_copied
    assert spark.conf.getAll == original_conf
