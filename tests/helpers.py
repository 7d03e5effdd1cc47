"""Assertion helpers and NumPy reference implementations for the tests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from counterweight import Classes
from counterweight.lifestyle import CLASSES
from counterweight.operators.panel import ProbabilityPanel, panel_column_name
from counterweight.queries.rules_sql import RULE_LABELS
from counterweight.sources import files

LABELS = ["fit", "at-risk", "unhealthy"]
PROBABILITY_COLUMNS = ["p_fit", "p_at_risk", "p_unhealthy"]


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_before_finishing(table: str = "") -> Iterator[None]:
    """Simulate a crash after a table's data is written but before its commit marker is."""
    write_text = files.write_text

    def fail_on_commit(spark, path, text):
        if f"{table}/_finished/" in path:
            raise Stopped
        write_text(spark, path, text)

    with patch.object(files, "write_text", fail_on_commit):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point rounding."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list | None)
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return type(a) is type(b) and a == b


def balanced_accuracy(y_true, y_pred) -> float:
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    return float(
        np.mean([(y_pred[y_true == c] == c).mean() for c in np.unique(y_true)])
    )


def predict_labels(pdf: pd.DataFrame, thresholds=(1, 1, 1)) -> np.ndarray:
    return np.array(LABELS)[
        (pdf[PROBABILITY_COLUMNS].to_numpy() / thresholds).argmax(axis=1)
    ]


def assert_valid_probabilities(pdf: pd.DataFrame) -> None:
    values = pdf[PROBABILITY_COLUMNS].to_numpy()
    assert (values >= 0).all()
    np.testing.assert_allclose(values.sum(axis=1), 1, atol=1e-5)


def make_noisy_predictions(
    n_rows: int, strengths: list[float], n_classes: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Generate imbalanced label codes and correlated probabilities (rows x models x classes)."""
    rng = np.random.default_rng(5)
    labels = np.where(rng.random(n_rows) < 0.6, 1, rng.integers(0, n_classes, n_rows))
    signal = np.eye(n_classes)[labels][:, None, :] * np.array(strengths)[:, None]
    exp_logits = np.exp(signal + rng.normal(size=signal.shape))
    return labels, exp_logits / exp_logits.sum(axis=2, keepdims=True)


def make_panel(
    spark: SparkSession, labels, probs: np.ndarray, classes: Classes = CLASSES
) -> ProbabilityPanel:
    n_rows, n_models, _ = probs.shape
    prob_columns = {
        panel_column_name(m, c): probs[:, m, c]
        for m in range(n_models)
        for c in classes.codes
    }
    table = pa.table(
        {"id": np.arange(n_rows), "label_code": np.int32(labels), **prob_columns}
    )
    models = tuple(f"model {index}" for index in range(n_models))
    return ProbabilityPanel(spark.createDataFrame(table), models, classes)


def score_against_rule(predictions: pd.DataFrame, data_dir: str) -> float:
    """Compute balanced accuracy on the unlabelled records that the hand-written rule can label."""
    labelled_pdf = (
        run_sql(RULE_LABELS, data_dir)
        .to_pandas()
        .query("complete")
        .merge(predictions, on="id")
    )
    return balanced_accuracy(labelled_pdf.rule_label, labelled_pdf.health_condition)
