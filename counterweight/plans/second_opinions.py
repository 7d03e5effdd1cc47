"""Independent benchmark runs on raw features, whose scores the release gate compares against."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from counterweight.functions.randomness import DEFAULT_SEED
from counterweight.learning.cross_validation import FoldModels, report_fold_scores
from counterweight.learning.examples import (
    TrainingSet,
    build_feature_vectors,
    prepare_training_set,
)
from counterweight.learning.learners import Learner, RandomForest
from counterweight.learning.model import predict
from counterweight.learning.search import PRESETS, search_models
from counterweight.operators.features import NullCategoryStrategy, Preprocessor
from counterweight.operators.labels import require_known_labels
from counterweight.operators.sampling import stratified_sample
from counterweight.plans.artifacts import save_model_output
from counterweight.plans.reporting import report_class_counts, submit
from counterweight.plans.single_model import Submission
from counterweight.runtime import checkpoint, run_concurrently
from counterweight.sources import files
from counterweight.sources.artifacts import ArtifactStore
from counterweight.spec import TableSpec

SAMPLE_LEARNER = RandomForest(min_leaf_rows=5, balanced=False)
MAX_SEARCH_ROWS = 1_000_000


class BenchmarkResult(NamedTuple):
    """Out-of-fold rows (``id``, ``fold``, ``label_code``, ``proba``) and the published metrics."""

    out_of_fold: DataFrame
    metrics: dict[str, Any]


def run_subsample(
    train_df: DataFrame,
    score_df: DataFrame,
    spec: TableSpec,
    output_dir: str,
    sample_size: int = 15_000,
    learner: Learner = SAMPLE_LEARNER,
    seed: int = DEFAULT_SEED,
) -> Submission:
    """Fit the preprocessor and learner on a stratified sample, then score all of ``score_df``."""
    sample_df = _draw_validated_sample(train_df, spec, sample_size, seed)
    preprocessor, examples = _prepare_raw_examples(sample_df, spec, None, seed)
    predictions = checkpoint(predict(score_df, preprocessor, learner.fit(examples)))
    metrics = {
        "sample_size": examples.n_rows,
        "sample_dist": report_class_counts("the sample", sample_df, spec),
        **submit(predictions, spec, output_dir),
    }
    files.write_json(train_df.sparkSession, f"{output_dir}/metrics.json", metrics)
    return Submission(predictions, metrics)


def run_subsample_benchmark(
    train_df: DataFrame,
    spec: TableSpec,
    output_dir: str,
    sample_size: int = 8_000,
    n_folds: int = 3,
    learner: Learner = SAMPLE_LEARNER,
    seed: int = DEFAULT_SEED,
) -> BenchmarkResult:
    """Cross-validate the learner on a stratified sample and publish its score."""
    sample_df = _draw_validated_sample(train_df, spec, sample_size, seed)
    _, examples = _prepare_raw_examples(sample_df, spec, n_folds, seed)
    models = FoldModels.fit(examples, learner.fit)
    extra_metrics = {"sample_size": examples.n_rows}
    return _publish_benchmark(
        "subsample", models, examples, None, output_dir, extra_metrics
    )


def run_search_benchmark(
    train_df: DataFrame,
    score_df: DataFrame,
    spec: TableSpec,
    output_dir: str,
    n_folds: int = 5,
    time_limit: float = 600,
    preset: str = "medium",
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
    max_train_rows: int | None = MAX_SEARCH_ROWS,
) -> BenchmarkResult:
    """Run a separate model search per fold, ``time_limit`` seconds each, and publish the score.

    The held-out fold is excluded from its own search, so selection bias does not inflate the
    benchmark. Capping the search at ``max_train_rows`` rows lets the same candidates finish within
    the time limit on a table of any size; the score is still computed on every row.
    """
    if preset not in PRESETS:
        raise ValueError(f"Unknown preset {preset!r}; choose from {list(PRESETS)}")
    if sample_size is not None:
        train_df = _draw_validated_sample(train_df, spec, sample_size, seed)
    preprocessor, examples = _prepare_raw_examples(train_df, spec, n_folds, seed)
    search = partial(search_models, candidates=PRESETS[preset], time_limit=time_limit)
    models = FoldModels.fit(examples, search, examples.at_most(max_train_rows))
    extra_metrics = {
        "n_rows": examples.n_rows,
        "preset": preset,
        "time_limit": time_limit,
        "fold_weights": [result.tried for result in models.by_fold.values()],
        "fold_skipped": [result.skipped for result in models.by_fold.values()],
    }
    proba_df = models.with_probabilities(build_feature_vectors(score_df, preprocessor))
    return _publish_benchmark(
        "search", models, examples, proba_df, output_dir, extra_metrics
    )


def _draw_validated_sample(
    train_df: DataFrame, spec: TableSpec, size: int, seed: int
) -> DataFrame:
    _, sample_df = run_concurrently(
        train_df.sparkSession,
        lambda: require_known_labels(train_df, spec),
        lambda: checkpoint(stratified_sample(train_df, spec, size, seed)),
    )
    return sample_df


def _prepare_raw_examples(
    train_df: DataFrame, spec: TableSpec, n_folds: int | None, seed: int
) -> tuple[Preprocessor, TrainingSet]:
    return prepare_training_set(
        train_df, spec.raw_features_only(), n_folds, seed, NullCategoryStrategy.OWN_CODE
    )


def _publish_benchmark(
    name: str,
    models: FoldModels,
    examples: TrainingSet,
    proba_df: DataFrame | None,
    output_dir: str,
    extra_metrics: Mapping[str, Any],
) -> BenchmarkResult:
    oof = models.out_of_fold(examples)
    scores = report_fold_scores(name, oof, examples.classes)
    store = ArtifactStore(examples.spark, f"{output_dir}/artifacts")
    save_model_output(store, name, oof, proba_df, scores.oof_ba, scores.fold_scores)
    metrics = {**scores.asDict(), **extra_metrics}
    files.write_json(examples.spark, f"{output_dir}/metrics.json", metrics)
    return BenchmarkResult(oof, metrics)
