"""Exact quantiles and modes, computed from value counts.

Spark's built-in ``percentile``, ``median`` and ``mode`` hold all of a group's distinct values in
the memory of one task. Counting values first combines duplicates before the shuffle, and the
counts stay distributed regardless of cardinality.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from counterweight.operators.ordering import with_running_totals


def melt(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into rows of ``id_cols``, the feature's ``position`` and ``value``."""
    return df.select(*id_cols, posexplode(array(*features)).alias("position", "value"))


def feature_name(features: Sequence[str]) -> Column:
    """Look up the feature name for :func:`melt`'s ``position``. Best applied after aggregating."""
    return get(lit(list(features)).cast("array<string>"), "position").alias("feature")


def value_counts(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences as ``n`` per ``keys``, ``feature`` and ``value``.

    The features must have the same type. Nulls get a row with ``n`` 0, so that a feature without
    values is still reported downstream.
    """
    selected_df = df.select(*keys, *features)
    if not keys:
        null_row_df = df.sparkSession.range(1, numPartitions=1).drop("id")
        selected_df = selected_df.unionByName(null_row_df, allowMissingColumns=True)
    grouped = melt(selected_df, features, keys).groupBy(*keys, "position", "value")
    return grouped.agg(count("value").alias("n")).select(
        *keys, feature_name(features), "value", "n"
    )


def exact_quantiles(
    counts_df: DataFrame, levels: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles per ``keys`` and feature from the output of :func:`value_counts`.

    Returns ``n_values`` and one column per level. A quantile interpolates linearly at position
    ``q * (n - 1)`` of the sorted non-null values, and is null if there are none.
    """
    if not all(0 <= q <= 1 for q in levels.values()):
        raise ValueError(
            f"Quantile levels must lie between 0 and 1, got {dict(levels)}"
        )
    first_rank = col("n_before")
    next_rank = col("n_before") + col("n")
    positions = {name: (col("n_total") - 1) * float(q) for name, q in levels.items()}
    is_bound = {
        name: (first_rank <= ceil(position))
        & (next_rank > floor(position))
        & (col("n") > 0)
        for name, position in positions.items()
    }
    predicate = reduce(operator.or_, is_bound.values(), col("n_total") == 0)

    def interpolate_quantile(name: str) -> Column:
        value = when(is_bound[name], col("value").cast("double"))
        lower = F.min(value)
        upper = F.max(value)
        fraction = F.max(positions[name] % 1)
        interpolated = lower * (1 - fraction) + upper * fraction
        return when(lower == upper, lower).otherwise(interpolated).alias(name)

    group_keys = [*keys, "feature"]
    bounds_df = with_running_totals(counts_df, group_keys, ["value"], ["n"], predicate)
    return bounds_df.groupBy(*group_keys).agg(
        F.max("n_total").alias("n_values"), *map(interpolate_quantile, levels)
    )


def mode_of_counts() -> Column:
    """Return an aggregate for the mode of :func:`value_counts` rows, the smallest value on ties."""
    sort_key = struct((-col("n")).alias("rarity"), col("value"))
    return F.min(when(col("n") > 0, sort_key))["value"]
