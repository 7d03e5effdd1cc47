"""Load delivered data and run files into stored tables. Every load is idempotent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from counterweight.operators import intake, runs
from counterweight.runtime import checkpoint, run_concurrently
from counterweight.sources.tables import StoredTable, UpsertTable, overwrite_table
from counterweight.spec import TableSpec

log = logging.getLogger(__name__)


def ingest_lines(lines: DataFrame, spec: TableSpec, output_dir: str) -> DataFrame:
    """Append new valid lines to the ``records`` table and new invalid ones to ``quarantine``.

    Lines are deduplicated by file name and line number. Returns all records loaded so far.
    """
    parsed_df = checkpoint(intake.parse_lines(lines, spec))
    valid_df = intake.filter_valid_lines(parsed_df).select(
        *intake.LINE_KEY, *spec.labelled_schema.names
    )
    records_table = StoredTable(
        lines.sparkSession, f"{output_dir}/records", valid_df.schema
    )
    run_concurrently(
        lines.sparkSession,
        lambda: records_table.append_new(valid_df.distinct(), intake.LINE_KEY),
        lambda: _quarantine_rejected_lines(parsed_df, output_dir),
    )
    return records_table.read()


def merge_deliveries(
    base_df: DataFrame, lines: DataFrame, spec: TableSpec, output_dir: str
) -> DataFrame:
    """Upsert delivered lines into the ``records`` table, initializing it from ``base_df`` if new.

    Each record stores the version ordering columns of its source line, so a duplicate delivery,
    or one older than the stored version, has no effect. Returns the merged records with
    ``merge_action``: 'kept', 'updated' or 'inserted', relative to ``base_df``.
    """
    parsed_df = checkpoint(intake.parse_lines(lines, spec))
    columns = spec.labelled_schema.names
    updates_df = intake.filter_valid_lines(parsed_df).select(
        *columns, *intake.VERSION_ORDER, lit(False).alias("in_base")
    )
    backing_table = StoredTable(
        lines.sparkSession, f"{output_dir}/records", updates_df.schema
    )
    in_base = F.max("in_base").alias("in_base")
    table = UpsertTable(
        backing_table,
        [spec.key],
        lambda versions: intake.get_latest_versions(versions, spec, [in_base]),
    )

    def merge() -> None:
        if not backing_table.versions():
            backing_table.replace(base_df.select(*columns, lit(True).alias("in_base")))
        table.upsert(updates_df)

    run_concurrently(
        lines.sparkSession,
        merge,
        lambda: _quarantine_rejected_lines(parsed_df, output_dir),
    )
    action = when(col("file_name").isNull(), "kept").when(col("in_base"), "updated")
    return table.read().select(
        *columns, action.otherwise("inserted").alias("merge_action")
    )


def _quarantine_rejected_lines(parsed_df: DataFrame, output_dir: str) -> None:
    rejected_df = intake.filter_rejected_lines(parsed_df).distinct()
    table = StoredTable(
        parsed_df.sparkSession, f"{output_dir}/quarantine", rejected_df.schema
    )
    table.append_new(rejected_df, intake.LINE_KEY)


class RunMetricsTable:
    """The latest typed metrics for each run and path, independent of how writes are batched.

    A ledger table records every write seen. Each batch first appends its new writes to the ledger,
    then upserts its latest writes with the ledger's write counts. Both steps are idempotent, so
    a batch can safely be retried after a failure between them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ledger = StoredTable(spark, f"{folder}/writes")
        backing_table = StoredTable(spark, f"{folder}/latest")
        self._latest = UpsertTable(backing_table, runs.FILE_KEY, _get_latest_writes)

    def merge(self, run_files: DataFrame) -> None:
        """Merge a batch of writes, which may include late-arriving or duplicate ones."""
        writes = runs.filter_metrics_files(run_files)
        self._ledger.append_new(
            writes.select(*runs.WRITE_KEY).distinct(), runs.WRITE_KEY
        )
        write_counts = (
            self._ledger.read()
            .groupBy(*runs.FILE_KEY)
            .agg(count("*").alias("n_writes"))
        )
        latest_df = _get_latest_writes(
            runs.parse_metrics(writes).withColumn("n_writes", lit(0))
        )
        self._latest.upsert(
            latest_df.drop("n_writes").join(write_counts, runs.FILE_KEY)
        )

    def read(self) -> DataFrame:
        return self._latest.read()


def _get_latest_writes(writes: DataFrame) -> DataFrame:
    metrics = struct(*writes.drop(*runs.WRITE_KEY, "n_writes").columns)
    latest_df = writes.groupBy(*runs.FILE_KEY).agg(
        F.max("written_at").alias("written_at"),
        F.max("n_writes").alias("n_writes"),
        max_by(metrics, "written_at").alias("metrics"),
    )
    return latest_df.select(*runs.WRITE_KEY, "n_writes", "metrics.*")


def report_malformed_files(run_files: DataFrame, folder: str) -> DataFrame:
    """List the malformed metrics files in a table at ``folder``, and warn if there are any."""
    malformed_df = overwrite_table(runs.malformed_files(run_files), folder)
    if not malformed_df.isEmpty():
        log.warning(
            "Some metrics files are malformed and give no score; see %s", folder
        )
    return malformed_df
