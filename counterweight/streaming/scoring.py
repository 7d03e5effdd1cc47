"""Streaming jobs over unlabelled records. Fitted state is frozen, so batching cannot affect results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from counterweight.learning.model import TrainedModel
from counterweight.learning.stack import Stack
from counterweight.operators.features import Preprocessor
from counterweight.sources.tables import StoredTable, VersionedFolder
from counterweight.spec import TableSpec
from counterweight.streaming.control import StreamRun


def start_feature_matrix(
    records_df: DataFrame, train_df: DataFrame, spec: TableSpec, run_config: StreamRun
) -> StreamingQuery:
    """Append each record's feature matrix row to the table read by :func:`read_appended_rows`.

    The preprocessor is fitted on ``train_df`` and saved before the first start. A restart reloads
    it, so category encodings stay stable even if ``train_df`` has changed since.
    """
    preprocessor_dir = VersionedFolder(
        records_df.sparkSession, f"{run_config.output_dir}/preprocessor"
    )
    if not preprocessor_dir.versions():
        with preprocessor_dir.new_version() as path:
            Preprocessor.fit(train_df, spec).save(path)
    return _start_append_stream(
        records_df,
        Preprocessor.load(records_df.sparkSession, preprocessor_dir.latest()).matrix,
        run_config,
    )


def start_scoring(
    records_df: DataFrame, model: TrainedModel | Stack, run_config: StreamRun
) -> StreamingQuery:
    """Append each record's label and probabilities to the table read by :func:`read_appended_rows`."""
    return _start_append_stream(records_df, model.predict, run_config)


def read_appended_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows of all committed micro-batches."""
    return StoredTable(spark, f"{output_dir}/rows").read()


def _start_append_stream(
    records_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    run_config: StreamRun,
) -> StreamingQuery:
    """Transform each micro-batch as a static DataFrame, so large vocabularies use the salted join."""
    table = StoredTable(records_df.sparkSession, f"{run_config.output_dir}/rows")
    writer = records_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.append(transform(batch_df), batch_id)
    )
    return run_config.start(records_df.sparkSession, writer)
