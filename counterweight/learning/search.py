"""Automatic model search: fit learners within a time limit and build a weighted ensemble."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, replace
from threading import Semaphore

from pyspark import inheritable_thread_target

from counterweight.learning.classifiers import Classifier, Committee
from counterweight.learning.cross_validation import score_side_by_side
from counterweight.learning.examples import TrainingSet
from counterweight.learning.learners import (
    BoostedTrees,
    DecisionTree,
    Learner,
    OneHotLogistic,
    RandomForest,
)
from counterweight.operators.weight_search import best_blend, random_draws, score_blends

_QUICK_PRESET = {
    "shallow_tree": DecisionTree(depth=5),
    "deep_tree": DecisionTree(depth=9),
}
_MEDIUM_PRESET = {**_QUICK_PRESET, "forest": RandomForest(), "boosted": BoostedTrees()}
_THOROUGH_PRESET = {
    **_MEDIUM_PRESET,
    "logistic": OneHotLogistic(),
    "large_forest": RandomForest(trees=100, depth=10, bins=255),
    "long_boosted": BoostedTrees(
        trees=800, learning_rate=0.1, bins=255, early_stop=True
    ),
}

# Candidate learners by effort level. Each preset starts with its cheapest learner.
PRESETS: dict[str, dict[str, Learner]] = {
    "quick": _QUICK_PRESET,
    "medium": _MEDIUM_PRESET,
    "thorough": _THOROUGH_PRESET,
}

_NUM_WEIGHT_SAMPLES = 200
# The rest of the time limit is reserved for the ensemble weight search.
_FIT_BUDGET_FRACTION = 0.85
_CANCEL_INTERVAL_SECONDS = 0.01


@dataclass(frozen=True)
class SearchResult(Committee):
    """The selected ensemble, with every fitted candidate's weight and the skipped candidates."""

    tried: dict[str, float]
    skipped: list[str]


def search_models(
    examples: TrainingSet, candidates: Mapping[str, Learner], time_limit: float
) -> SearchResult:
    """Fit candidates sequentially and weight them to maximise validation balanced accuracy.

    The ``time_limit``, in seconds, starts once the search acquires a fit slot. The first candidate
    is always fitted; the others are cancelled or skipped when time runs out.
    """
    with examples.fit_slots:
        deadline = time.monotonic() + _FIT_BUDGET_FRACTION * time_limit
        training = validation = replace(
            examples, fit_slots=Semaphore(len(examples.classes))
        )
        if examples.can_validate:
            training, validation = training.where_set_aside(
                False
            ), training.where_set_aside(True)
        first_name, *other_names = candidates
        fitted = {first_name: candidates[first_name].fit(training)}
        for name in other_names:
            if classifier := _fit_with_deadline(deadline, candidates[name], training):
                fitted[name] = classifier

    panel = score_side_by_side(validation.rows, fitted, examples.classes)
    weight_samples = random_draws(
        examples.spark, len(fitted), _NUM_WEIGHT_SAMPLES, examples.seed
    )
    weights = dict(
        zip(fitted, best_blend(score_blends(panel, weight_samples)).first().weights)
    )
    selected = [name for name, weight in weights.items() if weight > 0]
    skipped = [name for name in candidates if name not in fitted]
    return SearchResult(
        tuple(map(fitted.get, selected)),
        tuple(map(weights.get, selected)),
        weights,
        skipped,
    )


def _fit_with_deadline(
    deadline: float, learner: Learner, examples: TrainingSet
) -> Classifier | None:
    """Fit the learner, or cancel its Spark jobs and return None if the deadline passes."""
    if time.monotonic() >= deadline:
        return None
    sc = examples.spark.sparkContext
    job_tag = f"candidate-{uuid.uuid4().hex}"

    def fit() -> Classifier:
        sc.addJobTag(job_tag)
        return learner.fit(examples)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(examples.spark)(fit))
        if wait([future], deadline - time.monotonic()).done:
            return future.result()
        # Retry: a fit runs a series of jobs, and cancelling between two of them has no effect.
        while not wait([future], _CANCEL_INTERVAL_SECONDS).done:
            sc.cancelJobsWithTag(job_tag)
    return None
