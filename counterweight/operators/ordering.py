"""Running totals and row numbers that avoid sorting a table or large group in a single task.

Rows are split into ranges of the sort order. Each range is its own window partition, and a
summary with one row per range supplies the offset from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from counterweight.functions.randomness import DEFAULT_SEED, random_fraction
from counterweight.runtime import (
    broadcast_if_small,
    checkpoint,
    create_local_dataframe,
    get_shuffle_partitions,
)

# Several ranges per task reduce skew from hash partitioning. The cap limits the summary size.
RANGES_PER_TASK = 4
MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 64


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total`` for ``sum_cols``, per group of non-null ``keys``.

    The first sums the group's preceding rows in ``order_by`` order, the second all its rows.
    The rows are range-partitioned, so a large group spreads over as many tasks as it needs, and
    checkpointed, so the ranges are the same each time they are read.

    Only rows matching ``predicate``, a condition on ``sum_cols`` and those sums, are returned.
    It is first applied to each range aggregated into one row, pruning ranges before the sort.
    """
    predicate = lit(True) if predicate is None else predicate
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = checkpoint(ranged_df)
    range_keys = [*keys, "_range"]
    if ranged_df.rdd.getNumPartitions() <= 1:
        # Spark found the data small enough for one partition, so no range offsets are needed.
        result_df = ranged_df.withColumns(
            _build_window_sums(keys or range_keys, order_by, sum_cols)
        )
    else:
        range_totals_df = ranged_df.groupBy(*range_keys).agg(
            *[F.sum(name).alias(name) for name in sum_cols]
        )
        offsets_df = range_totals_df.withColumns(
            _build_window_sums(keys, ["_range"], sum_cols)
        ).filter(predicate)
        local_sums = _build_window_sums(range_keys, order_by, sum_cols)
        result_df = ranged_df.join(
            broadcast_if_small(offsets_df.drop(*sum_cols)), range_keys
        ).withColumns(
            {
                name: col(name) + local_sums[name]
                for name in local_sums
                if name.endswith("_before")
            }
        )
    return result_df.filter(predicate).drop("_range")


def _build_window_sums(
    keys: Sequence[str], order_by: Sequence[Column | str], sum_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in sum_cols:
        sums[f"{name}_before"] = F.sum(name).over(running_window) - col(name)
        sums[f"{name}_total"] = F.sum(name).over(full_window)
    return sums


def with_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Add ``_range``, an equal-frequency bucket id that is non-decreasing in the numeric ``key``.

    Boundaries are quantiles of a small key sample, so gaps and clusters in the keys cause no skew.
    They are fixed in the plan, which avoids checkpointing wide rows as range partitioning would.
    """
    n_ranges = min(
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    sample_fraction = _SAMPLES_PER_RANGE * n_ranges / max(df.count(), 1)
    sample_df = df.filter(
        random_fraction("ranges", DEFAULT_SEED, key) < sample_fraction
    )
    levels = ", ".join(f"{step / n_ranges!r}D" for step in range(1, n_ranges))
    quantiles_expr = (
        f"percentile_approx(double(`{key}`), array({levels}), {4 * n_ranges})"
    )
    boundaries = sorted(set(sample_df.selectExpr(quantiles_expr).first()[0] or [0.0]))
    splits = [float("-inf"), *boundaries, float("inf")]
    ranged_df = Bucketizer(splits=splits, inputCol=key, outputCol="_range").transform(
        df
    )
    return ranged_df.withColumn("_range", col("_range").cast("int"))


def with_row_number(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Add ``place``, the 1-based row number by a unique numeric key; also return the row count."""
    ranged_df = with_key_ranges(df, key)
    range_sizes = dict(sorted(ranged_df.groupBy("_range").count().collect()))
    offsets_df = create_local_dataframe(
        df.sparkSession,
        zip(range_sizes, accumulate(range_sizes.values(), initial=0)),
        "_range int, _start bigint",
    )
    row_number = col("_start") + F.row_number().over(
        Window.partitionBy("_range").orderBy(key)
    )
    numbered_df = ranged_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias("place")
    )
    return numbered_df, sum(range_sizes.values())
