"""Queries for validating and ingesting delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.lifestyle import RECORDS_SPEC, TRAIN_ROWS
from counterweight.operators import intake
from counterweight.plans import ingestion
from counterweight.runtime import new_work_folder
from counterweight.sources.inputs import INTAKE_LINES


def csv_ingest_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines into a typed table and quarantine invalid lines with a rejection reason."""
    output_dir = output_dir or new_work_folder(spark, "ingest")
    return ingestion.ingest_lines(
        INTAKE_LINES.read(spark, data_dir), RECORDS_SPEC, output_dir
    )


def csv_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivered file by validation status."""
    return intake.audit_line_statuses(_read_parsed_lines(spark, data_dir))


def unknown_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and files containing each unknown label that training would reject."""
    return intake.audit_unknown_labels(
        _read_parsed_lines(spark, data_dir), RECORDS_SPEC
    )


def intake_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered version of each record into the training data."""
    train_df = TRAIN_ROWS.read(spark, data_dir)
    lines_df = INTAKE_LINES.read(spark, data_dir)
    output_dir = output_dir or new_work_folder(spark, "merge")
    return ingestion.merge_deliveries(train_df, lines_df, RECORDS_SPEC, output_dir)


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.parse_lines(INTAKE_LINES.read(spark, data_dir), RECORDS_SPEC)
