"""Null imputation and outlier clipping. Features absent from the DataFrame are skipped."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    last,
    lit,
    max_by,
    when,
)

from counterweight.functions.statistics import clip
from counterweight.operators.ordering import with_key_ranges
from counterweight.operators.quantiles import (
    exact_quantiles,
    mode_of_counts,
    value_counts,
)
from counterweight.operators.sketches import QUANTILE_ACCURACY, coalesce_for_sketching
from counterweight.runtime import (
    checkpoint,
    collect_bounded,
    create_local_dataframe,
    union_all,
)
from counterweight.spec import TableSpec

MISSING_CATEGORY = "missing"
MAX_FOLDS = 10_000


def present(df: DataFrame, features: Iterable[str]) -> list[str]:
    """Return the ``features`` that exist as columns in ``df``."""
    columns = set(df.columns)
    return [feature for feature in features if feature in columns]


def with_missing_flags(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``<feature>_missing`` indicator per feature: 1 if the value is null, otherwise 0."""
    return df.withColumns(
        {
            f"{name}_missing": isnull(name).cast("tinyint")
            for name in present(df, features)
        }
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace each feature's nulls with its entry in ``fill_values``; None leaves them null."""
    return df.withColumns(
        {
            name: coalesce(name, lit(fill_values[name]))
            for name in present(df, fill_values)
        }
    )


def compute_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each numeric feature, or None if it has no non-null values."""
    medians_df = exact_quantiles(
        value_counts(df, present(df, features)), {"median": 0.5}
    )
    return {row.feature: row.median for row in medians_df.collect()}


def impute_with_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill nulls in numeric features with medians computed from ``df``."""
    return fill_nulls(df, compute_medians(df, features))


def compute_imputation_stats(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``n_values`` and the median (``fill_number``) or mode (``fill_text``) per feature."""
    return _compute_fill_values(
        value_counts(df, spec.numeric), value_counts(df, spec.categorical), []
    )


def compute_out_of_fold_imputation_stats(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return :func:`compute_imputation_stats` for each ``fold``, using only the other folds' rows.

    Records are counted once; only the aggregated value counts are replicated across folds.
    """
    df = checkpoint(df.select("fold", *spec.features))
    fold_rows = collect_bounded(df.select("fold").distinct(), MAX_FOLDS, "folds")
    folds = lit([row.fold for row in fold_rows]).cast("array<int>")

    def count_out_of_fold(features: Sequence[str]) -> DataFrame:
        counts_df = value_counts(df, features, ["fold"]).withColumnRenamed(
            "fold", "own_fold"
        )
        exploded_df = counts_df.withColumn("fold", explode(folds))
        oof_count = when(col("fold") != col("own_fold"), col("n")).otherwise(0)
        return exploded_df.groupBy("fold", "feature", "value").agg(
            F.sum(oof_count).alias("n")
        )

    return _compute_fill_values(
        count_out_of_fold(spec.numeric), count_out_of_fold(spec.categorical), ["fold"]
    )


def _compute_fill_values(
    numeric_counts_df: DataFrame, category_counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    mode = coalesce(mode_of_counts(), lit(MISSING_CATEGORY)).alias("fill_text")
    modes_df = category_counts_df.groupBy(*keys, "feature").agg(
        F.sum("n").alias("n_values"), mode
    )
    return union_all(
        [exact_quantiles(numeric_counts_df, {"fill_number": 0.5}, keys), modes_df]
    )


def forward_fill(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Replace each null with the feature's last non-null value, ordered by a unique numeric key.

    Key ranges are filled in parallel. The values carried into each range come from a summary with
    one row per range, so a run of nulls can span any number of ranges.
    """
    features = present(df, features)
    if not features:
        return df
    ranged_df = with_key_ranges(df, key)
    last_values_df = ranged_df.groupBy("_range").agg(
        *[
            max_by(name, when(col(name).isNotNull(), col(key))).alias(f"_before_{name}")
            for name in features
        ]
    )
    last_values = {row[0]: row[1:] for row in last_values_df.collect()}
    range_ids = sorted(last_values)
    carry_values = accumulate(
        (last_values[range_id] for range_id in range_ids),
        _merge_last_non_null,
        initial=(None,) * len(features),
    )
    carry_df = create_local_dataframe(
        df.sparkSession,
        [(range_id, *values) for range_id, values in zip(range_ids, carry_values)],
        last_values_df.schema,
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_cols = {
        name: coalesce(
            last(name, ignorenulls=True).over(running_window), f"_before_{name}"
        )
        for name in features
    }
    return (
        ranged_df.join(broadcast(carry_df), "_range")
        .withColumns(filled_cols)
        .select(df.columns)
    )


def _merge_last_non_null(earlier: tuple, later: tuple) -> tuple:
    return tuple(old if new is None else new for old, new in zip(earlier, later))


def winsorize(
    df: DataFrame, features: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Clip each feature to its exact ``lower`` and ``upper`` quantiles, preserving nulls."""
    counts_df = value_counts(df, present(df, features))
    bounds = exact_quantiles(counts_df, {"low": lower, "high": upper}).collect()
    return df.withColumns(
        {b.feature: clip(col(b.feature), b.low, b.high) for b in bounds}
    )


def approximate_winsorize(
    df: DataFrame, features: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Like :func:`winsorize`, but with approximate quantiles: two scans and no value shuffle."""
    features = present(df, features)
    bounds = coalesce_for_sketching(df).approxQuantile(
        features, [lower, upper], 1 / QUANTILE_ACCURACY
    )
    return df.withColumns(
        {
            name: clip(col(name), *quantiles)
            for name, quantiles in zip(features, bounds)
            if quantiles
        }
    )
