"""Utilities for reading directories as streams and starting checkpointed streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from counterweight.runtime import session_settings, get_shuffle_partitions
from counterweight.sources.inputs import InputTable
from counterweight.sources.tables import VersionedFolder

# Duplicates can arrive arbitrarily late, so state is never evicted and must be on disk, not on heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ROWS_PER_STATE_PARTITION = 100_000
_BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
# By default Spark ignores files over a week older than the newest, and moved files keep their mtime.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamRun:
    """Output and checkpoint location, trigger and state partitioning for a streaming job.

    ``every`` is a trigger interval, such as '1 minute'. Without it, the query stops once it has
    processed all available data. ``state_partitions`` is fixed on the first start and defaults to
    the session's number of shuffle partitions.
    """

    output_dir: str
    every: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        # A query copies the session config when it starts, so the settings can be restored right after.
        with session_settings(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output_dir}/progress"
            )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, regardless of modification time.

    A micro-batch is one file, or as many as fit in ``batch_bytes`` (64 MB per core by default).
    """
    max_bytes = batch_bytes or _default_batch_bytes(spark)
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(folder)


def create_backfill_stream(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    output_dir: str,
    min_batches: int = 3,
) -> tuple[DataFrame, StreamRun]:
    """Return a stream that replays a table in bounded micro-batches, and a run config sized for it.

    Even a small table is split into about ``min_batches``. A directory of Parquet files is streamed
    in place. Micro-batches consist of whole files, so any other table is first staged unchanged as
    several files in ``<output_dir>/landing``, which are reused on restart.
    """
    df = table.read(spark, data_dir)
    folder = table.locate(spark, data_dir)
    n_rows = df.count()
    if not folder.endswith(".parquet") or len(df.inputFiles()) < min_batches:
        landing = VersionedFolder(spark, f"{output_dir}/landing")
        if not landing.versions():
            with landing.new_version() as path:
                df.write.option("maxRecordsPerFile", -(-n_rows // min_batches)).parquet(
                    path
                )
        folder = landing.latest()
        df = spark.read.schema(table.schema).parquet(folder)

    sizes_df = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    # Split the total size evenly, plus half an average file to allow for uneven file sizes.
    [target_bytes] = sizes_df.agg(
        ceil(F.sum("file_size") / min_batches + avg("file_size") / 2)
    ).first()
    stream = read_parquet_stream(
        spark, folder, table.schema, min(target_bytes or 1, _default_batch_bytes(spark))
    )
    n_partitions = min(
        1 + math.ceil(n_rows / _ROWS_PER_STATE_PARTITION), get_shuffle_partitions(spark)
    )
    return stream, StreamRun(output_dir, state_partitions=n_partitions)


def deduplicate_within_chunks(stream: DataFrame, key: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow record batch.

    Streaming ``dropDuplicates``, unlike the batch version, shuffles every copy of a row to one
    task. Deduplicating locally first acts as a map-side combine, which streaming has no operator for.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def for_each_batch(
    stream: DataFrame, output_mode: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that materializes each micro-batch once and passes it to ``write_batch``.

    State is committed only as a batch is computed, so the batch must be fully computed even if
    ``write_batch`` skips it as a replay, and must not be recomputed if it is read twice.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().count()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.outputMode(output_mode).foreachBatch(
        materialize_and_write
    )


def _default_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
