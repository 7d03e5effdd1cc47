"""Training examples: feature vectors prepared once and shared by every learner and fold."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from threading import Semaphore
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from counterweight.functions.randomness import DEFAULT_SEED, random_fraction
from counterweight.learning.classifiers import PROBABILITY_COL
from counterweight.operators.cleaning import present
from counterweight.operators.features import NullCategoryStrategy, Preprocessor
from counterweight.operators.labels import require_known_labels
from counterweight.operators.sampling import stratified_sample, with_stratified_folds
from counterweight.runtime import checkpoint, run_concurrently
from counterweight.spec import Classes, TableSpec

VALIDATION_FRACTION = 0.1

# Spark config key for the number of tasks per fit. Defaults to a quarter of the cores, because
# folds and learners train concurrently, or more if the data size requires it.
FIT_TASKS_KEY = "spark.counterweight.fit.tasks"

# Spark config key for the maximum bytes of training data that each fit task should read and cache.
FIT_TASK_BYTES_KEY = "spark.counterweight.fit.taskBytes"

_DEFAULT_TASK_BYTES = 128 << 20
_CACHED_BYTES_PER_CORE = 1 << 30
_BYTES_PER_ROW, _BYTES_PER_FEATURE = 256, 8
_FLOAT32_MAX = 3.4e38


@dataclass(frozen=True)
class FeatureLayout:
    """The columns of a feature vector and the cardinality of each categorical column.

    Category codes are treated as numeric, regardless of cardinality, unless ``unordered`` is set.
    """

    names: tuple[str, ...]
    n_codes: dict[str, int] = field(default_factory=dict)
    unordered: bool = False

    @classmethod
    def of(cls, preprocessor: Preprocessor) -> FeatureLayout:
        cardinalities = {
            feature: summary.n_entries + (preprocessor.fills[feature] is None)
            for feature, summary in preprocessor.vocabulary.summaries.items()
        }
        return cls(tuple(preprocessor.spec.matrix_columns), cardinalities)

    @property
    def row_bytes(self) -> int:
        """A conservative estimate of the memory used per row during Spark ML training."""
        return _BYTES_PER_ROW + _BYTES_PER_FEATURE * len(self.names)

    def vector(self) -> Column:
        """Build the ``features`` vector. Spark ML requires finite values, so nulls become 0.

        A single ``transform`` handles all features. Per-feature expressions would be generated into
        the same method as the surrounding operators, making it too large for the JVM to compile.
        """
        values_sql = ", ".join(f"double(`{name}`)" for name in self.names)
        clip_sql = f"greatest(least(nvl(x, 0), {_FLOAT32_MAX}), -{_FLOAT32_MAX})"
        cleaned = expr(f"transform(array({values_sql}), x -> {clip_sql})")
        return array_to_vector(cleaned).alias("features")

    def metadata(self) -> dict[str, Any]:
        """Return the Spark ML attribute metadata for the feature vector."""
        attributes: dict[str, list[dict[str, Any]]] = {}
        for index, name in enumerate(self.names):
            cardinality = self.n_codes.get(name, 0)
            if self.unordered and cardinality > 1:
                attributes.setdefault("nominal", []).append(
                    {"idx": index, "num_vals": cardinality}
                )
            else:
                attributes.setdefault("numeric", []).append({"idx": index})
        return {"ml_attr": {"num_attrs": len(self.names), "attrs": attributes}}


class StratumCount(NamedTuple):
    fold: int
    label_code: int
    set_aside: bool
    n_rows: int


@dataclass(frozen=True)
class TrainingSet:
    """Training data with columns ``id``, ``fold``, ``label_code``, ``set_aside`` and ``features``.

    ``tallies`` holds precomputed row counts per stratum, so the class sizes of any subset are
    available without a Spark job. ``set_aside`` flags a random validation split for learners that
    validate during training.
    """

    rows: DataFrame
    layout: FeatureLayout
    classes: Classes
    seed: int
    tallies: tuple[StratumCount, ...]
    fit_slots: Semaphore

    @classmethod
    def build(
        cls,
        matrix_df: DataFrame,
        key_col: str,
        layout: FeatureLayout,
        classes: Classes,
        seed: int,
    ) -> TrainingSet:
        """Vectorize and checkpoint a feature matrix with ``label_code`` and optionally ``fold``.

        Spark ML samples rows by position. Checkpointing them in a fixed order makes retried tasks
        sample the same rows, and truncates the lineage for the many training jobs that follow.
        """
        fold = col("fold") if "fold" in matrix_df.columns else lit(0)
        is_validation = (
            random_fraction("set aside", seed, key_col) < VALIDATION_FRACTION
        )
        spark = matrix_df.sparkSession
        n_bytes = matrix_df.count() * layout.row_bytes
        sorted_df = matrix_df.repartition(
            _tasks_per_fit(spark, n_bytes), key_col
        ).sortWithinPartitions(key_col)
        examples_df = checkpoint(
            sorted_df.select(
                col(key_col).alias("id"),
                fold.alias("fold"),
                "label_code",
                is_validation.alias("set_aside"),
                layout.vector(),
            )
        )
        fit_semaphore = Semaphore(_max_concurrent_fits(spark, n_bytes))
        return cls(
            examples_df,
            layout,
            classes,
            seed,
            _count_strata(examples_df),
            fit_semaphore,
        )

    @classmethod
    def of(
        cls, records_df: DataFrame, preprocessor: Preprocessor, seed: int
    ) -> TrainingSet:
        """Build a training set from raw labelled records, preserving ``fold`` if present."""
        spec = preprocessor.spec
        matrix_df = preprocessor.labelled_matrix(
            records_df, keep=present(records_df, ["fold"])
        )
        return cls.build(
            matrix_df, spec.key, FeatureLayout.of(preprocessor), spec.classes, seed
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def folds(self) -> list[int]:
        return sorted({stratum.fold for stratum in self.tallies})

    @property
    def class_sizes(self) -> list[int]:
        return [
            sum(
                stratum.n_rows for stratum in self.tallies if stratum.label_code == code
            )
            for code in self.classes.codes
        ]

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes)

    @property
    def can_validate(self) -> bool:
        """Whether both the training and validation splits are non-empty."""
        return {stratum.set_aside for stratum in self.tallies} == {True, False}

    def at_most(self, max_rows: int | None) -> TrainingSet:
        """Take a stratified sample of ``max_rows`` rows if that limit is set and exceeded."""
        if max_rows is None or self.n_rows <= max_rows:
            return self
        sampling_spec = TableSpec(
            "id", "label_code", Classes(tuple(map(str, self.classes.codes)))
        )
        sample_df = stratified_sample(self.rows, sampling_spec, max_rows, self.seed)
        n_tasks = _tasks_per_fit(self.spark, max_rows * self.layout.row_bytes)
        examples_df = checkpoint(
            sample_df.repartition(n_tasks, "id").sortWithinPartitions("id")
        )
        return replace(self, rows=examples_df, tallies=_count_strata(examples_df))

    def in_fold(self, fold: int) -> TrainingSet:
        return self._subset("fold", [fold])

    def outside_fold(self, fold: int) -> TrainingSet:
        return self._subset("fold", [other for other in self.folds if other != fold])

    def of_classes(self, codes: Collection[int]) -> TrainingSet:
        return self._subset("label_code", codes)

    def where_set_aside(self, is_validation: bool) -> TrainingSet:
        return self._subset("set_aside", [is_validation])

    def labelled(self, weight: Column, code: int | None = None) -> DataFrame:
        """Select the Spark ML input columns. Given ``code``, label that class 1 and the rest 0."""
        label = col("label_code") if code is None else col("label_code") == code
        n_labels = len(self.classes) if code is None else 2
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_labels}}
        return self.rows.select(
            col("features").alias("features", metadata=self.layout.metadata()),
            label.cast("double").alias("label", metadata=label_metadata),
            weight.alias("weight"),
        )

    def fit(
        self, estimator: Estimator, weight: Column, code: int | None = None
    ) -> Transformer:
        """Fit a Spark ML classifier on the :meth:`labelled` rows. It outputs only probabilities."""
        estimator.setWeightCol("weight")
        if estimator.hasParam("seed"):
            estimator.setSeed(self.seed)
        with self.fit_slots:
            model = estimator.fit(self.labelled(weight, code))
        # Spark ML skips outputs whose column name is empty.
        return (
            model.setProbabilityCol(PROBABILITY_COL)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )

    def _subset(self, column: str, values: Collection[Any]) -> TrainingSet:
        strata = tuple(
            stratum for stratum in self.tallies if getattr(stratum, column) in values
        )
        return replace(
            self, rows=self.rows.filter(col(column).isin(*values)), tallies=strata
        )


def _tasks_per_fit(spark: SparkSession, n_bytes: int) -> int:
    if configured_tasks := spark.conf.get(FIT_TASKS_KEY, None):
        return int(configured_tasks)
    n_cores = spark.sparkContext.defaultParallelism
    required_tasks = math.ceil(
        n_bytes / int(spark.conf.get(FIT_TASK_BYTES_KEY, None) or _DEFAULT_TASK_BYTES)
    )
    if required_tasks > n_cores:
        # Round up to a multiple of the core count so no core is idle in the last wave of tasks.
        required_tasks += -required_tasks % n_cores
    return max(n_cores // 4, 2, required_tasks)


def _max_concurrent_fits(spark: SparkSession, n_bytes: int) -> int:
    """Allow enough fits to saturate the cores, but fewer on large data, as each caches a copy."""
    n_cores = spark.sparkContext.defaultParallelism
    fits_to_saturate_cores = 3 * n_cores // _tasks_per_fit(spark, n_bytes=0)
    return max(
        2,
        min(
            fits_to_saturate_cores, n_cores * _CACHED_BYTES_PER_CORE // max(n_bytes, 1)
        ),
    )


def _count_strata(df: DataFrame) -> tuple[StratumCount, ...]:
    counts = df.groupBy("fold", "label_code", "set_aside").count().collect()
    if not counts:
        raise ValueError("There are no rows to train on")
    return tuple(StratumCount(*row) for row in counts)


def prepare_training_set(
    train_df: DataFrame,
    spec: TableSpec,
    n_folds: int | None = None,
    seed: int = DEFAULT_SEED,
    null_category: str | NullCategoryStrategy = NullCategoryStrategy.MODE,
) -> tuple[Preprocessor, TrainingSet]:
    """Validate the labels, fit the preprocessor and, given ``n_folds``, assign stratified folds."""
    _, preprocessor, records_df = run_concurrently(
        train_df.sparkSession,
        lambda: require_known_labels(train_df, spec),
        lambda: Preprocessor.fit(train_df, spec, null_category),
        lambda: (
            train_df
            if n_folds is None
            else with_stratified_folds(train_df, spec, n_folds, seed)
        ),
    )
    return preprocessor, TrainingSet.of(records_df, preprocessor, seed)


def build_feature_vectors(
    records_df: DataFrame,
    preprocessor: Preprocessor,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Transform raw records into ``id``, ``features`` and ``passthrough_cols`` for scoring."""
    matrix_df = preprocessor.matrix(records_df, passthrough_cols)
    id_col = col(preprocessor.spec.key).alias("id")
    return matrix_df.select(
        id_col, FeatureLayout.of(preprocessor).vector(), *passthrough_cols
    )
