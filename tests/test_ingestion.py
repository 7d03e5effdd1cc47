"""Tests that split, repeated, out-of-order and interrupted loads produce the same table."""

from __future__ import annotations

import csv
import io
import math
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from counterweight.functions.parsing import (
    all_finite_decimals,
    parse_csv_line,
    parse_numbers,
)
from counterweight.lifestyle import RECORDS_SPEC, TRAIN_ROWS
from counterweight.plans.ingestion import (
    RunMetricsTable,
    ingest_lines,
    merge_deliveries,
)
from counterweight.queries import deliveries_sql, tracking_sql
from counterweight.runtime import create_local_dataframe
from counterweight.sources.inputs import INTAKE_LINES, RUN_FILES
from counterweight.sources.tables import StoredTable
from tests.awkward_tables import START_TIME
from tests.helpers import Stopped, assert_same_rows, run_sql, stop_before_finishing


def test_parse_csv_line_round_trips_arbitrary_text(spark):
    # Generate random fields from characters that commonly break CSV parsers.
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices("a ,\"'\\#\t\r\n\0é🌱\uffff", k=rng.randrange(4)))
            for _ in range(3)
        ]
        for _ in range(2000)
    ] + [['"' * 20_000, "," * 20_000, ""]]

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = create_local_dataframe(spark, zip(map(to_csv_line, rows)), "line string")
    parsed_df = lines_df.select(parse_csv_line(col("line")))
    assert [row[0] for row in parsed_df.collect()] == rows


def test_numeric_validation_accepts_only_finite_decimals(spark):
    texts = [
        "".join(chars) for n in range(1, 6) for chars in product("1eE.+-", repeat=n)
    ]
    texts += [
        "1e999",
        "-1e999",
        "1e-999",
        "inf",
        "NAN",
        "1d",
        "0x1p3",
        " 1",
        "1\n",
        "1_0",
        "٣",
    ]
    df = create_local_dataframe(
        spark, [([None, text, "2"],) for text in texts], "texts array<string>"
    )

    actual = df.select(all_finite_decimals(df.texts, parse_numbers(df.texts))).collect()

    decimal_pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    expected = [
        bool(decimal_pattern.fullmatch(text)) and math.isfinite(float(text))
        for text in texts
    ]
    assert [row[0] for row in actual] == expected


def test_ingest_is_idempotent(spark, awkward_data, tmp_path):
    lines_df = INTAKE_LINES.read(spark, awkward_data)
    for batch_df in (lines_df.filter("line_no < 30"), lines_df, lines_df):
        records_df = ingest_lines(batch_df, RECORDS_SPEC, str(tmp_path))

    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(
        records_df, run_sql(deliveries_sql.CSV_INGEST_VALIDATED, awkward_data)
    )
    assert_same_rows(
        quarantine_df, run_sql(deliveries_sql.QUARANTINED_LINES, awkward_data)
    )


def test_merge_handles_interruptions_replays_and_late_data(
    spark, awkward_data, tmp_path
):
    train_df = TRAIN_ROWS.read(spark, awkward_data)
    lines_df = INTAKE_LINES.read(spark, awkward_data)
    is_newer = col("exported_at") > START_TIME
    table = StoredTable(spark, f"{tmp_path}/records")
    merge_deliveries(train_df, lines_df.filter(is_newer), RECORDS_SPEC, str(tmp_path))
    snapshot = table.read().toArrow()

    with stop_before_finishing("records"), pytest.raises(Stopped):
        merge_deliveries(train_df, lines_df, RECORDS_SPEC, str(tmp_path))
    assert_same_rows(table.read(), snapshot)

    for batch_df in (lines_df.filter(~is_newer), lines_df):
        merged_df = merge_deliveries(train_df, batch_df, RECORDS_SPEC, str(tmp_path))
        assert_same_rows(merged_df, run_sql(deliveries_sql.INTAKE_UPSERT, awkward_data))


def test_run_metrics_upsert_is_independent_of_arrival_order(
    spark, awkward_data, tmp_path
):
    run_files_df = RUN_FILES.read(spark, awkward_data)
    is_newer = col("written_at") > START_TIME
    RunMetricsTable(spark, str(tmp_path)).merge(run_files_df.filter(is_newer))
    with stop_before_finishing("latest"), pytest.raises(Stopped):
        RunMetricsTable(spark, str(tmp_path)).merge(run_files_df.filter(~is_newer))

    table = RunMetricsTable(spark, str(tmp_path))
    for batch_df in (run_files_df.filter(~is_newer), run_files_df):
        table.merge(batch_df)
        assert_same_rows(
            table.read(), run_sql(tracking_sql.RUN_METRICS_UPSERT, awkward_data)
        )
