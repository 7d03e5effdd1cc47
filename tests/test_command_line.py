"""Tests for the CLI commands and the artifacts they write."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from counterweight.cli import main
from counterweight.lifestyle import RECORDS_SPEC
from counterweight.sources.tables import StoredTable
from tests.helpers import read_table

CONFIG_PATH = Path(__file__).parent.parent / "config" / "ensemble.toml"

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args, **options):
    flags = [
        part
        for name, v in options.items()
        for part in (f"--{name.replace('_', '-')}", v)
    ]
    return main([str(arg) for arg in (*args, *flags)])


def read_json(path):
    return json.loads(Path(path).read_text())


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_yaml_config_reports_unknown_settings(tmp_path, caplog):
    pytest.importorskip("yaml")
    config_path = tmp_path / "run.yaml"
    for text in ("run: {n_fold: 3}", "learners: {a: {kind: decision_tree, n_fold: 3}}"):
        write_file(config_path, text)
        caplog.clear()
        assert (
            run_cli(
                "train-ensemble",
                config=config_path,
                data_dir=tmp_path,
                output_dir=tmp_path,
            )
            == 2
        )
        assert "Unknown settings ['n_fold']" in caplog.text


def test_profile_and_train_support_custom_csv_table(tmp_path):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"ticket": range(400), "size": rng.random(400), "id": rng.random(400)}
    )
    pdf["outcome"] = np.where(pdf["size"] > 0.8, "escalated", "closed")
    pdf.to_csv(tmp_path / "train.csv", index=False)
    pdf.drop(columns="outcome").to_csv(tmp_path / "test.csv", index=False)
    table_spec = {
        "key": "ticket",
        "target": "outcome",
        "classes": ["closed", "escalated"],
    }
    write_file(
        tmp_path / "table.json", json.dumps({**table_spec, "numeric": ["size", "id"]})
    )

    options = {
        "table": tmp_path / "table.json",
        "data_dir": tmp_path,
        "output_dir": tmp_path,
    }
    assert run_cli("profile", **options) == 0
    assert run_cli("train-ensemble", n_folds=2, trees=2, **options) == 0

    summary = read_json(tmp_path / "metrics.json")
    part_file = next(Path(summary["submission"]).glob("*.csv"))
    assert summary["oof_ba"] > 0.95
    assert part_file.read_text().startswith("ticket,outcome\n")


def test_predict_falls_back_to_model_in_run_dir(small_data, tmp_path, caplog):
    options = {"input": f"{small_data}/score_rows.parquet", "output_dir": tmp_path}
    assert (
        run_cli("predict", model=tmp_path / "nowhere", run_dir=tmp_path, **options) == 2
    )
    assert "No saved model" in caplog.text

    run_cli(
        "train-holdout",
        data_dir=small_data,
        output_dir=tmp_path,
        trees=2,
        validation_fraction=0.5,
    )
    metrics = read_json(tmp_path / "latest_metrics.json")
    assert (
        metrics["model_path"] == f"{tmp_path}/model"
        and metrics["n_train"] == metrics["n_val"]
    )
    assert read_json(tmp_path / "config.json")["validation_fraction"] == 0.5
    assert (
        run_cli("predict", model=tmp_path / "nowhere", run_dir=tmp_path, **options) == 0
    )


@pytest.mark.parametrize(
    "command",
    ["train-ensemble", "train-stack", "train-baseline", "train-holdout", "sample-bar"],
)
def test_training_fails_on_unknown_labels(small_data, tmp_path, caplog, command):
    train_pdf = read_table(small_data, "train_rows")
    train_pdf.loc[:1, "health_condition"] = ["Fit", "sick"]
    train_pdf.to_parquet(tmp_path / "train_rows.parquet")
    shutil.copy(f"{small_data}/score_rows.parquet", tmp_path)

    assert run_cli(command, data_dir=tmp_path, output_dir=tmp_path) == 2
    assert "['Fit', 'sick']" in caplog.text


def test_gate_compares_ensemble_to_baseline_metrics(small_data, tmp_path):
    options = {"data_dir": small_data, "n_folds": 2, "sample_size": 400}
    assert (
        run_cli("search-bar", output_dir=tmp_path / "automl", preset="quick", **options)
        == 0
    )
    assert run_cli("sample-bar", output_dir=tmp_path / "foundation", **options) == 0
    assert read_json(tmp_path / "foundation" / "metrics.json")["sample_size"] == 400

    baseline_ba = read_json(tmp_path / "automl" / "metrics.json")["oof_ba"]
    for blend_ba, exit_code in ((baseline_ba, 0), (baseline_ba - 1e-6, 1)):
        write_file(
            tmp_path / "ensemble" / "metrics.json", json.dumps({"oof_ba": blend_ba})
        )
        assert run_cli("gate", run_dir=tmp_path) == exit_code


def test_gate_returns_exit_code_for_selected_run(tmp_path, caplog):
    runs_dir = tmp_path / "all runs"
    write_file(
        runs_dir / "1/ensemble/blend/metrics.json", '{\n  "oof_ba_tuned": 0.9\n}'
    )
    # Intentionally truncated JSON.
    write_file(runs_dir / "run_2/ensemble/metrics.json", '{"oof_ba": 0.9')

    assert run_cli("gate", runs_dir=runs_dir, run_id=1) == 0
    assert run_cli("gate", "--require-automl", runs_dir=runs_dir, run_id=1) == 2
    assert run_cli("gate", runs_dir=runs_dir, run_id=2) == 2
    assert "ensemble/metrics.json is malformed" in caplog.text
    assert run_cli("gate", runs_dir=runs_dir, run_id=3) == 2
    assert run_cli("gate", run_dir=runs_dir / "never started") == 2


def test_stats_skips_missing_table(small_data, tmp_path):
    shutil.copy(f"{small_data}/score_rows.parquet", tmp_path)
    assert run_cli("stats", data_dir=tmp_path, output=tmp_path / "stats.json") == 0
    assert list(read_json(tmp_path / "stats.json")) == ["score"]


@pytest.mark.parametrize(
    ("job", "table", "output"),
    [
        ("upsert", "intake_lines", "records"),
        ("daily-profile", "intake_lines", "daily"),
        ("features", "score_rows", "rows"),
        ("scoreboard", "oof_probs", "scoreboard"),
        ("blend", "score_probs", "labels"),
    ],
)
def test_stream_processes_available_input_and_exits(
    small_data, tmp_path, configure, job, table, output
):
    configure("spark.sql.shuffle.partitions", "2")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{small_data}/{table}.parquet", landing_dir)

    assert (
        run_cli(
            "stream", job, input=landing_dir, output_dir=tmp_path, data_dir=small_data
        )
        == 0
    )
    assert any(
        len(pd.read_parquet(part_file))
        for part_file in (tmp_path / output).rglob("*.parquet")
    )


@pytest.mark.parametrize("command", ["ingest", "merge"])
def test_ingestion_writes_records_and_quarantine_tables(
    spark, small_data, tmp_path, command
):
    assert run_cli(command, data_dir=small_data, output_dir=tmp_path) == 0
    for table in ("records", "quarantine"):
        assert not StoredTable(spark, f"{tmp_path}/{table}").read().isEmpty()


def test_train_subsample_reports_class_distribution(small_data, tmp_path):
    assert (
        run_cli(
            "train-subsample", data_dir=small_data, output_dir=tmp_path, sample_size=200
        )
        == 0
    )
    assert sum(read_json(tmp_path / "metrics.json")["sample_dist"].values()) == 200


def test_query_lists_and_runs_builtin_jobs_by_name(spark, small_data, tmp_path, capsys):
    assert run_cli("query") == 0
    assert "class_distribution: " in capsys.readouterr().out
    assert (
        run_cli("query", "class_distribution", data_dir=small_data, output_dir=tmp_path)
        == 0
    )
    assert StoredTable(spark, str(tmp_path)).read().count() == 3
    assert run_cli("query", "no_such_job", data_dir=small_data) == 2
