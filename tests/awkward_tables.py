"""Small synthetic input tables in which nearly every row is an edge case."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from counterweight.lifestyle import SCORE_ROWS, SOURCE_TABLE, STACKED_MODELS, TRAIN_ROWS
from counterweight.sources.inputs import (
    INTAKE_LINES,
    OOF_PROBS,
    RUN_FILES,
    SCORE_PROBS,
    WEIGHT_DRAWS,
)

START_TIME = datetime(2026, 3, 1, 23, 30, tzinfo=UTC)

# Columns not listed here default to null in every row.
_FEATURE_VALUES = {
    "sleep_duration": [None, 4.5, 5.999, 6.0, 6.5, 7.0, 9.0, 24.0],
    "heart_rate": [0.1, None],
    "bmi": [None, 0.0, -0.0, -1e-8, 21.5, 22.5, 1e12],
    "calorie_expenditure": [1800.0, 2000.0, 2200.0],
    "step_count": [None, -1.0, 0.0, 5000.0, 5000.0, 5000.0],
    "exercise_duration": [None] * 12 + [30.0],
    "diet_type": [None, "veg", "Veg", " veg", "", "é", "é", "～", "🌱", "x" * 3000],
    "stress_level": [None, "low", "low", "high", "high", "HIGH", "NA", "a|b"],
    "sleep_quality": [None, "good"],
    "physical_activity_level": [None, "active", "active", "sedentary", "missing"],
    "smoking_alcohol": ["none", "regular"],
}
_PROBABILITY_VECTORS = [
    [0.0, 0.0, 0.0],
    [0.5, 0.5, 0.0],
    [0.0, 0.5, 0.5],
    [0.25, 0.5, 0.25],
    [1.0, 0.0, 0.0],
    [0.0, 0.0, 1.0],
    [0.35, 0.5, 0.15],
    [0.1, 0.2, 0.7],
    [1e-30, 1.0, 1e-40],
]
_WEIGHTS = [
    [0, 0, 0],
    [-1, -2, -3],
    [50, 30, 20],
    [-0.5, 1, 1],
    [1, 1],
    [],
    [0] * 4,
    [3, 1, -1, 4],
]
_IDS = [
    "1",
    "007",
    "7",
    "3",
    "9223372036854775807",
    "9223372036854775808",
    "-1",
    "+1",
    "1.0",
    "٣",
]
_NUMBERS = [
    "1",
    "-.5",
    "+5.",
    "1e3",
    '"2.5"',
    "NA",
    '""',
    "1e999",
    "inf",
    " 1",
    "1d",
    "0x1",
    ".",
]
_TEXTS = [
    "veg",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "none",
    '"None"',
    " NA",
    "a\\",
    "#x",
    '"a\nb"',
]
_LABELS = [
    "fit",
    "at-risk",
    '"unhealthy"',
    "fit",
    "at-risk",
    "Fit",
    "fit ",
    "",
    "nan",
    "fit\r",
]
_METRICS_FILE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"oof_ba": 0.95',
    '{"oof_ba": 0.95} trailing',
    '{"oof_ba": 0.95}, {"oof_ba": 0.5}',
    '[{"oof_ba": 0.95}]',
    "{'oof_ba': 0.95}",
    '{"fold_scores": [0.1 0.2], "oof_ba": 0.95}',
    '{"oof_ba": 1, "fold_scores": [], "n_rows": 5000000000, "n_folds": 5}',
    '{"oof_ba": null, "oof_ba_tuned": 0.93, "n_rows": null, "sample_size": 40}',
    '{"oof_ba": 0.94, "oof_ba_tuned": 0.99, "thresholds": [0.7, 1, 0.7], "per_model": {}}',
    '\n {"oof_ba": 0.94, "per_model": {"b": 0.1, "🌱": 0.2, "～": 0.3, "B": 1, "blend": 0}}\n',
    '{"note": "see \\"oof_ba\\": 0.5", "nested": {"oof_ba": 0.2}, "OOF_BA": 0.3}',
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write one Parquet file per input table into ``folder``."""
    rng = random.Random(seed)
    train_ids = [-(2**63), -5, *range(0, 90, 3), 2**62, 2**62 + 1, 2**63 - 1]
    score_ids = list(range(2**33, 2**33 + 20))
    labels = ["fit"] * 2 + ["unhealthy"] * 6 + ["at-risk"] * (len(train_ids) - 8)
    rng.shuffle(labels)

    def make_record(**overrides):
        return {
            **{name: rng.choice(values) for name, values in _FEATURE_VALUES.items()},
            **overrides,
        }

    tables = {
        TRAIN_ROWS: [
            make_record(id=i, health_condition=y) for i, y in zip(train_ids, labels)
        ],
        SCORE_ROWS: [
            {"id": score_ids[0]},
            make_record(id=score_ids[1], gender="missing", stress_level="unheard of"),
            *[
                make_record(id=i, water_intake=2.0, gender="other")
                for i in score_ids[2:]
            ],
        ],
        SOURCE_TABLE: [
            make_record(source_id=i, health_condition=y) for i, y in enumerate(labels)
        ],
        OOF_PROBS: _with_skewed_duplicates(_make_oof_rows(rng, train_ids), rng),
        SCORE_PROBS: _with_skewed_duplicates(_make_score_rows(rng, score_ids), rng),
        WEIGHT_DRAWS: [
            {"draw_id": -index, "weights": [float(weight) for weight in weights]}
            for index, weights in enumerate(
                _WEIGHTS * 2
                + [[rng.random() for _ in range(3 + i % 2)] for i in range(30)]
            )
        ],
        INTAKE_LINES: _with_skewed_duplicates(_make_intake_lines(rng), rng),
        RUN_FILES: _with_skewed_duplicates(_make_run_files(rng), rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")


def _with_skewed_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Duplicate some rows once, and repeat one hot row until it is a third of the table."""
    return (
        rows
        + rng.sample(rows, len(rows) // 5)
        + [rng.choice(rows)] * (len(rows) * 3 // 5)
    )


def _make_oof_rows(rng: random.Random, ids: list[int]) -> list[dict]:
    rows = [
        {
            "id": i,
            "model": model,
            "fold": (index + offset) % 4 * 2,
            "proba": rng.choice(_PROBABILITY_VECTORS),
        }
        for offset, model in enumerate(STACKED_MODELS)
        for index, i in enumerate([*ids, 1000])
        if rng.random() < 0.95
    ]
    rows += [
        {"id": i, "model": "constant", "fold": 0, "proba": [0.2, 0.6, 0.2]} for i in ids
    ]
    edge_case_names = ["", "Boost_a", "a/b=c %", "x" * 400]
    rows += [
        {"id": ids[3], "model": m, "fold": 1, "proba": _PROBABILITY_VECTORS[0]}
        for m in edge_case_names
    ]
    return rows + [
        {
            "id": 1001,
            "model": "only orphans",
            "fold": 0,
            "proba": _PROBABILITY_VECTORS[1],
        }
    ]


def _make_score_rows(rng: random.Random, ids: list[int]) -> list[dict]:
    rows = [
        {
            "id": i,
            "model": model,
            "fold": fold,
            "proba": rng.choice(_PROBABILITY_VECTORS[:-1]),
        }
        for model in (*STACKED_MODELS, "never held out")
        for i in [*ids[1:], 5]
        for fold in range(5)
        if rng.random() < 0.97 and (model, i) != ("boost_c", ids[2])
    ]
    return rows + [
        {"id": i, "model": "boost_a", "fold": 5, "proba": _PROBABILITY_VECTORS[4]}
        for i in ids[3:9]
    ]


def _make_intake_lines(rng: random.Random) -> list[dict]:
    def make_line():
        numbers = [
            rng.choice(_NUMBERS if rng.random() < 0.1 else _NUMBERS[:7])
            for _ in range(7)
        ]
        fields = [
            rng.choice(_IDS),
            *numbers,
            *rng.choices(_TEXTS, k=6),
            rng.choice(_LABELS),
        ]
        malformed_lines = [
            None,
            "",
            " ",
            "," * 14,
            ",".join(fields[:-1]),
            ",".join(fields) + ",",
            header,
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.15 else ",".join(fields)

    header = ",".join(TRAIN_ROWS.schema.names)
    export_offsets = {
        "a.csv": 0,
        "B.xls": 0,
        "🌱.csv": 1,
        "～.csv": 1,
        "late.csv": -30,
        "empty.csv": 99,
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "exported_at": START_TIME + timedelta(hours=hours),
            "received_at": START_TIME
            + timedelta(hours=hours + 24, microseconds=name == "late.csv"),
            "raw_line": header if line_no == 1 else make_line(),
        }
        for name, hours in export_offsets.items()
        for line_no in range(1, 2 if name == "empty.csv" else 70)
    ]


def _make_run_files(rng: random.Random) -> list[dict]:
    folders = [
        f"{f}{sub}"
        for f in ("ensemble", "automl", "foundation")
        for sub in ("", "/blend")
    ]
    paths = [f"{folder}/metrics.json" for folder in (*folders, "Ensemble")]
    rows = [
        {
            "run_id": run_id,
            "file_path": path,
            "written_at": START_TIME + timedelta(microseconds=version),
            "body": rng.choice(_METRICS_FILE_BODIES + _METRICS_FILE_BODIES[-5:] * 2),
        }
        for run_id in range(40)
        for path in (*paths, "metrics.json", "holdout/config.json")
        for version in range(rng.choice([0, 1, 1, 3]))
    ]
    return rows + [
        {
            "run_id": 99,
            "file_path": "notes.json",
            "written_at": START_TIME,
            "body": "{}",
        }
    ]
