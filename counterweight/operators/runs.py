"""Parse experiment runs' JSON metrics files, build leaderboards and evaluate the release gate.

Input rows have ``run_id``, ``file_path``, ``written_at`` and ``body``. A path may be written many
times; the latest write takes precedence even if it is malformed and an earlier one was valid.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    map_entries,
    max_by,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from counterweight.functions.kernels import SCORE_TOLERANCE
from counterweight.functions.parsing import evaluate_once, parse_json_object

SOFT_FLOOR = 0.94
PASSED, BELOW_BAR, SCORE_MISSING = 0, 1, 2

FILE_KEY = ["run_id", "file_path"]
WRITE_KEY = [*FILE_KEY, "written_at"]

# Maps the entries listed last on a leaderboard to the run folders that hold their scores.
CONTENDER_FOLDERS = {
    "blend": "ensemble",
    "automl": "automl",
    "foundation": "foundation",
}

_METRICS_SCHEMA = StructType(
    [
        StructField("oof_ba", DoubleType()),
        StructField("oof_ba_tuned", DoubleType()),
        StructField("fold_scores", ArrayType(DoubleType())),
        StructField("thresholds", ArrayType(DoubleType())),
        StructField("per_model", MapType(StringType(), DoubleType())),
        StructField("n_folds", IntegerType()),
        StructField("n_features", IntegerType()),
        StructField("n_rows", LongType()),
        StructField("sample_size", LongType()),
    ]
)


def filter_metrics_files(run_files: DataFrame) -> DataFrame:
    """The writes of any folder's ``metrics.json``."""
    return run_files.filter(col("file_path").endswith("/metrics.json"))


def split_by_time(run_files: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the writes into ``n_batches`` batches that cover equal time intervals."""
    micros = unix_micros("written_at")
    min_ts, max_ts = (
        value or 0 for value in run_files.agg(F.min(micros), F.max(micros)).first()
    )
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // n_batches for i in range(n_batches + 1)
    ]
    written_at = col("written_at")
    return [
        run_files.filter((written_at >= start) & (written_at < end))
        for start, end in pairwise(timestamp_micros(lit(bound)) for bound in bounds)
    ]


def parse_metrics(writes: DataFrame) -> DataFrame:
    """Parse each write's body into typed columns, which are null when ``readable`` is false."""
    return evaluate_once(
        writes, doc=parse_json_object(col("body"), _METRICS_SCHEMA)
    ).select(
        *WRITE_KEY,
        col("doc").isNotNull().alias("readable"),
        coalesce("doc.oof_ba", "doc.oof_ba_tuned").alias("oof_ba"),
        "doc.n_folds",
        "doc.n_features",
        coalesce("doc.n_rows", "doc.sample_size").alias("n_rows"),
        "doc.fold_scores",
        "doc.thresholds",
    )


def malformed_files(run_files: DataFrame) -> DataFrame:
    """Return the metrics files whose latest write is not a well-formed JSON object."""
    latest = F.max(struct("written_at", "readable")).alias("latest")
    per_file = (
        parse_metrics(filter_metrics_files(run_files)).groupBy(*FILE_KEY).agg(latest)
    )
    return per_file.filter(~col("latest.readable")).select(
        *FILE_KEY, "latest.written_at"
    )


def build_leaderboard(run_files: DataFrame) -> DataFrame:
    """List each run's base models by name, then its blend and the two external benchmarks.

    ``place`` is the 1-based position in that order.
    """
    base_models = coalesce(array_sort(map_entries("per_model")), array())
    contenders = [
        struct(lit(name).alias("key"), col(f"{name}_ba").alias("value"))
        for name in CONTENDER_FOLDERS
    ]
    entries = posexplode(concat(base_models, array(*contenders))).alias(
        "position", "entry"
    )
    exploded_df = _compute_run_scores(run_files).select("run_id", entries)
    return exploded_df.select(
        "run_id",
        (col("position") + 1).alias("place"),
        col("entry.key").alias("model"),
        col("entry.value").alias("oof_ba"),
    )


def evaluate_release_gate(
    run_files: DataFrame, soft_floor: float = SOFT_FLOOR
) -> DataFrame:
    """Check each run's blend against the AutoML benchmark, giving a process exit code per run.

    ``strict_exit_code`` also fails a run with no AutoML score. The soft floor and the foundation
    benchmark only set flags and do not affect the exit codes.
    """
    blend_score = col("blend_ba")
    automl_score = col("automl_ba")
    exit_code = (
        when(blend_score.isNull(), SCORE_MISSING)
        .when(blend_score + SCORE_TOLERANCE < automl_score, BELOW_BAR)
        .otherwise(PASSED)
    )
    gate_columns = {
        "exit_code": exit_code,
        "strict_exit_code": when(automl_score.isNull(), SCORE_MISSING).otherwise(
            exit_code
        ),
        "below_floor": blend_score < soft_floor,
        "meets_foundation": blend_score + SCORE_TOLERANCE >= col("foundation_ba"),
    }
    return _compute_run_scores(run_files).drop("per_model").withColumns(gate_columns)


def _compute_run_scores(run_files: DataFrame) -> DataFrame:
    """Compute ``<contender>_ba`` and the ensemble's ``per_model`` per run, in a single shuffle.

    A folder's score is read from its ``metrics.json``, falling back to ``blend/metrics.json``
    only if the former was never written.
    """
    paths = {
        name: (f"{folder}/metrics.json", f"{folder}/blend/metrics.json")
        for name, folder in CONTENDER_FOLDERS.items()
    }
    is_score_file = col("file_path").isin(
        [path for pair in paths.values() for path in pair]
    )
    document = when(is_score_file, parse_json_object(col("body"), _METRICS_SCHEMA))
    writes = evaluate_once(run_files, doc=document)

    def get_latest(path: str, value: Column) -> Column:
        """Return the latest value in a struct that is null only if the path was never written."""
        written_at = when(col("file_path") == path, col("written_at"))
        return max_by(struct(value.alias("value")), written_at)

    score = coalesce("doc.oof_ba", "doc.oof_ba_tuned")
    scores = [
        coalesce(get_latest(primary, score), get_latest(fallback, score))[
            "value"
        ].alias(f"{name}_ba")
        for name, (primary, fallback) in paths.items()
    ]
    per_model = get_latest(paths["blend"][0], col("doc.per_model"))["value"].alias(
        "per_model"
    )
    return writes.groupBy("run_id").agg(*scores, per_model)
