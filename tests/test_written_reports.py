"""Tests for the files that reporting jobs write to their output directory."""

from __future__ import annotations

import json
from pathlib import Path

from counterweight.queries import (
    profiling,
    profiling_sql,
    rules,
    rules_sql,
    tracking,
    tracking_sql,
)
from counterweight.sources.tables import StoredTable
from tests.helpers import assert_same_rows, run_sql

PROFILE_TABLES = {
    "class_distribution": profiling_sql.CLASS_DISTRIBUTION,
    "majority_baseline": profiling_sql.MAJORITY_BASELINE,
    "missing_rates": profiling_sql.MISSING_RATES,
    "missing_cooccurrence": profiling_sql.MISSING_COOCCURRENCE,
    "class_medians": profiling_sql.CLASS_MEDIAN_DELTAS,
    "class_moments": profiling_sql.CLASS_MEAN_STD,
    "class_boxes": profiling_sql.CLASS_BOX_STATS,
    "category_classes": profiling_sql.CATEGORY_CLASS_CROSSTAB,
    "category_association": profiling_sql.CATEGORY_ASSOCIATION,
    "correlations": profiling_sql.CORRELATION_MATRIX,
    "label_correlations": profiling_sql.LABEL_CORRELATIONS,
}


def test_profile_report_writes_all_tables(spark, small_data, tmp_path):
    profiling.feature_profile_report(spark, small_data, str(tmp_path))
    for name, sql in PROFILE_TABLES.items():
        assert_same_rows(
            StoredTable(spark, f"{tmp_path}/{name}").read(), run_sql(sql, small_data)
        )


def test_score_ceiling_report_writes_rule_check_for_existing_tables(
    spark, small_data, tmp_path
):
    def run_rule_check(data_dir):
        rules.score_ceiling_report(spark, data_dir, output_dir=str(tmp_path))
        return json.loads((tmp_path / "rule_check.json").read_text())

    checks = run_sql(rules_sql.RULE_ACCURACY, small_data).to_pylist()
    expected = {check["dataset"]: check for check in checks}
    assert run_rule_check(small_data) == expected
    (tmp_path / "train_rows.parquet").symlink_to(Path(small_data, "train_rows.parquet"))
    assert run_rule_check(str(tmp_path)) == {"train": expected["train"]}


def test_leaderboard_reports_malformed_files(spark, awkward_data, tmp_path):
    tracking.baseline_leaderboard(spark, awkward_data, str(tmp_path))
    malformed_files_df = StoredTable(spark, str(tmp_path)).read()
    assert not malformed_files_df.isEmpty()
    assert_same_rows(
        malformed_files_df, run_sql(tracking_sql.MALFORMED_RUN_FILES, awkward_data)
    )
