"""Streaming ingestion of raw CSV lines. No watermark is set, as late data must not be dropped."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from counterweight.operators import intake
from counterweight.runtime import run_concurrently
from counterweight.sources.tables import StoredTable, UpsertTable
from counterweight.spec import TableSpec
from counterweight.streaming.control import (
    StreamRun,
    for_each_batch,
    deduplicate_within_chunks,
)

LATENESS_THRESHOLD = timedelta(hours=24)
_SECONDS_PER_DAY = 86_400


def get_current_records_table(
    spark: SparkSession, spec: TableSpec, output_dir: str
) -> UpsertTable:
    """Return the :func:`start_upsert` output: each record's latest version and ``n_versions``."""
    n_versions = F.sum("n_versions").alias("n_versions")
    return UpsertTable(
        StoredTable(spark, f"{output_dir}/records"),
        [spec.key],
        lambda versions_df: intake.get_latest_versions(versions_df, spec, [n_versions]),
    )


def start_upsert(
    lines_df: DataFrame, spec: TableSpec, run_config: StreamRun
) -> StreamingQuery:
    """Upsert valid lines into the current records table and append invalid ones to ``quarantine``."""
    spark = lines_df.sparkSession
    records_table = get_current_records_table(spark, spec, run_config.output_dir)
    quarantine_table = StoredTable(spark, f"{run_config.output_dir}/quarantine")

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        versions_df = intake.filter_valid_lines(parsed_df).withColumn(
            "n_versions", lit(1)
        )
        run_concurrently(
            spark,
            lambda: records_table.upsert(versions_df, batch_id),
            lambda: quarantine_table.append(
                intake.filter_rejected_lines(parsed_df), batch_id
            ),
        )

    return run_config.start(
        spark, for_each_batch(_parse_new_lines(lines_df, spec), "append", write_batch)
    )


def daily_profile(
    parsed_df: DataFrame, spec: TableSpec, monitored_features: Mapping[str, str]
) -> DataFrame:
    """Count valid, rejected and late lines, class labels and feature nulls per UTC export date.

    ``monitored_features`` maps a short name to a feature, whose null count is ``n_<name>_missing``.
    """
    is_valid = col("status") == "valid"
    delay_micros = unix_micros("received_at") - unix_micros("exported_at")
    labels = zip(spec.classes.columns("n"), spec.classes.names)
    count_conditions = {
        "n_late": delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1),
        **{name: col(spec.target) == label for name, label in labels},
        **{
            f"n_{name}_missing": col(feature).isNull()
            for name, feature in monitored_features.items()
        },
    }
    utc_day = floor(unix_seconds("exported_at") / _SECONDS_PER_DAY).cast("int")
    return (
        parsed_df.filter(~col("status").isin("header", "blank"))
        .groupBy(date_from_unix_date(utc_day).alias("export_date"))
        .agg(
            count_if(is_valid).alias("n_valid"),
            count_if(~is_valid).alias("n_rejected"),
            *[
                count_if(is_valid & condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )


def get_daily_profile_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of :func:`start_daily_profile`."""
    return StoredTable(spark, f"{output_dir}/daily")


def start_daily_profile(
    lines_df: DataFrame,
    spec: TableSpec,
    monitored_features: Mapping[str, str],
    run_config: StreamRun,
) -> StreamingQuery:
    """Overwrite the daily profile table with the running :func:`daily_profile` after each batch."""
    table = get_daily_profile_table(lines_df.sparkSession, run_config.output_dir)
    profile_df = daily_profile(
        _parse_new_lines(lines_df, spec), spec, monitored_features
    )
    writer = profile_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: table.replace(batch_df))
    return run_config.start(lines_df.sparkSession, writer)


def _parse_new_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    deduplicated_df = deduplicate_within_chunks(
        lines_df, intake.LINE_KEY
    ).dropDuplicates(intake.LINE_KEY)
    return intake.parse_lines(deduplicated_df, spec)
