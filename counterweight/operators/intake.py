"""Validation, auditing and deduplication of raw CSV lines.

Input rows have ``file_name``, ``line_no``, ``exported_at``, ``received_at`` and ``raw_line``.
All processing is line-based, so one very large file parallelises as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    size,
    struct,
    transform,
    when,
)

from counterweight.functions.parsing import (
    all_finite_decimals,
    parse_csv_line,
    evaluate_once,
    null_if_marked,
    parse_key,
    parse_numbers,
)
from counterweight.operators.labels import unknown_labels
from counterweight.spec import TableSpec

LINE_KEY = ["file_name", "line_no"]
VERSION_ORDER = ["exported_at", "file_name", "line_no"]

# The reasons to reject a data line, in the order in which they are checked.
REJECT_REASONS = ("bad_width", "bad_id", "bad_number", "bad_label")


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the typed columns of the spec's labelled schema and the line's ``status``.

    The status is 'header', 'blank', one of :data:`REJECT_REASONS` or 'valid'. Nothing is trimmed
    or case-folded. Duplicate lines are kept so that each caller can deduplicate on only the
    columns it needs, which shuffles less data.
    """
    column_names = spec.labelled_schema.names
    n_numeric = len(spec.numeric)
    line = col("raw_line")
    fields = transform(parse_csv_line(line), null_if_marked)
    numeric_fields = F.slice("_texts", 2, n_numeric)
    converted_df = evaluate_once(
        evaluate_once(lines_df, _texts=fields),
        _key=parse_key(get("_texts", 0)),
        _numbers=parse_numbers(numeric_fields),
    )
    values = [
        col("_key"),
        *[get("_numbers", index) for index in range(n_numeric)],
        *[get("_texts", index) for index in range(1 + n_numeric, len(column_names))],
    ]
    status = (
        when(col("line_no") <= 1, "header")
        .when(line.isNull() | (line == ""), "blank")
        .when(size("_texts") != len(column_names), "bad_width")
        .when(isnull("_key"), "bad_id")
        .when(~all_finite_decimals(numeric_fields, col("_numbers")), "bad_number")
        .when(spec.label_code().isNull(), "bad_label")
        .otherwise("valid")
    )
    typed_df = converted_df.withColumns(dict(zip(column_names, values, strict=True)))
    return typed_df.select(*lines_df.columns, *column_names, status.alias("status"))


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("status") == "valid").drop("status", "raw_line")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid data lines with their file, line number, raw text and ``reason``."""
    rejected_df = parsed_df.filter(col("status").isin(*REJECT_REASONS))
    return rejected_df.select(*LINE_KEY, "raw_line", col("status").alias("reason"))


def audit_line_statuses(parsed_df: DataFrame) -> DataFrame:
    """Count each file's distinct lines by status, excluding the header."""
    statuses = ("blank", *REJECT_REASONS, "valid")
    distinct_df = parsed_df.select(*LINE_KEY, "status").distinct()
    return distinct_df.groupBy("file_name").agg(
        count_if(col("status") != "header").alias("n_lines"),
        *[
            count_if(col("status") == status).alias(f"n_{status}")
            for status in statuses
        ],
    )


def audit_unknown_labels(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the lines and files per unknown label, ignoring lines with the wrong field count."""
    well_formed_df = parsed_df.filter(
        (col("line_no") > 1) & ~col("status").isin("blank", "bad_width")
    )
    distinct_df = (
        unknown_labels(well_formed_df, spec).select(spec.target, *LINE_KEY).distinct()
    )
    per_file_df = distinct_df.groupBy(spec.target, "file_name").count()
    return per_file_df.groupBy(col(spec.target).alias("label")).agg(
        F.sum("count").alias("n_lines"), count("*").alias("n_files")
    )


def get_latest_versions(
    versions_df: DataFrame, spec: TableSpec, extra_aggs: Sequence[Column]
) -> DataFrame:
    """Return the latest row per key by :data:`VERSION_ORDER`, along with ``extra_aggs``.

    Nulls sort first. Rows are partially aggregated before the shuffle, so a record with many
    versions does not cause skew.
    """
    latest = F.max(struct(*VERSION_ORDER, *spec.features, spec.target)).alias("_latest")
    aggregated_df = versions_df.groupBy(spec.key).agg(latest, *extra_aggs)
    return aggregated_df.select("*", "_latest.*").drop("_latest")
