"""Per-class distribution statistics of numeric features, for use in common plots.

The per-class summaries have at most one row per feature and class, so they are safe to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from counterweight.operators.quantiles import (
    exact_quantiles,
    feature_name,
    melt,
    value_counts,
)
from counterweight.runtime import checkpoint
from counterweight.spec import TableSpec

_ALL_CLASSES = -1
_FENCE_TOLERANCE = 1e-9

# This bin resolution and kernel cutoff change the density estimate by well under 0.1%.
_BINS_PER_BANDWIDTH = 128
_KERNEL_RADIUS_IN_BANDWIDTHS = 10


def compute_class_mean_std(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute non-null count, mean and sample standard deviation per numeric feature and class."""
    grouped = _melt_by_class(df, spec).groupBy("position", "label_code")
    return grouped.agg(
        count("value").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    ).select(
        feature_name(spec.numeric),
        _decode_label(spec),
        "n_values",
        "mean_value",
        "std_value",
    )


def compute_class_median_deltas(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare each class's exact median with the overall median for every numeric feature."""
    counts_df = value_counts(
        _select_encoded_rows(df, spec), spec.numeric, ["label_code"]
    )
    class_and_overall = explode(array("label_code", lit(_ALL_CLASSES)))
    medians_df = exact_quantiles(
        counts_df.withColumn("label_code", class_and_overall),
        {"class_median": 0.5},
        ["label_code"],
    )
    is_overall = col("label_code") == _ALL_CLASSES
    overall_median = F.max(when(is_overall, col("class_median"))).over(
        Window.partitionBy("feature")
    )
    delta = col("class_median") - col("overall_median")
    return (
        medians_df.withColumn("overall_median", overall_median)
        .filter(~is_overall)
        .select(
            "feature",
            _decode_label(spec),
            "class_median",
            "overall_median",
            delta.alias("delta"),
        )
    )


def compute_class_box_stats(
    df: DataFrame, spec: TableSpec, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per numeric feature and class.

    Groups with no non-null values are omitted.
    """
    counts_df = checkpoint(
        value_counts(_select_encoded_rows(df, spec), spec.numeric, ["label_code"])
    )
    counts_df = counts_df.filter(col("n") > 0)
    quartiles_df = exact_quantiles(
        counts_df, {"q1": 0.25, "q2": 0.5, "q3": 0.75}, ["label_code"]
    )
    fence_distance = iqr_multiplier * (col("q3") - col("q1"))
    is_inlier = col("value").between(
        col("q1") - fence_distance - _FENCE_TOLERANCE,
        col("q3") + fence_distance + _FENCE_TOLERANCE,
    )
    return (
        counts_df.join(broadcast(quartiles_df), ["feature", "label_code"])
        .groupBy("feature", _decode_label(spec), "n_values", "q1", "q2", "q3")
        .agg(
            least("q1", F.min(when(is_inlier, col("value")))).alias("whisker_low"),
            greatest("q3", F.max(when(is_inlier, col("value")))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("n_outliers"),
        )
    )


def compute_class_density_curves(
    df: DataFrame, spec: TableSpec, n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per numeric feature and class.

    Groups with constant values are omitted. The bandwidth follows Scott's rule, and each curve
    extends three bandwidths beyond the minimum and maximum. Values are first aggregated into fine
    bins, so kernels are evaluated per bin rather than per row.
    """
    keys = ["position", "label_code"]
    values_df = _melt_by_class(df, spec).filter(col("value").isNotNull())
    grids_df = checkpoint(_build_density_grids(values_df, keys, n_points))
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")

    bin_index = floor((col("value") - start) / bandwidth * _BINS_PER_BANDWIDTH)
    bins_df = (
        values_df.join(broadcast(grids_df), keys)
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(count("*").alias("n"), avg(col("value") - start).alias("offset"))
        .join(broadcast(grids_df), keys)
    )
    kernel_radius = _KERNEL_RADIUS_IN_BANDWIDTHS * bandwidth
    points_in_radius = sequence(
        greatest(floor((col("offset") - kernel_radius) / step), lit(0)).cast("int"),
        least(ceil((col("offset") + kernel_radius) / step), lit(n_points - 1)).cast(
            "int"
        ),
    )
    distance = (col("point_no") * step - col("offset")) / bandwidth
    kernel_sums_df = (
        bins_df.withColumn("point_no", explode(points_in_radius))
        .groupBy(*keys, "point_no")
        .agg(F.sum(col("n") * exp(-0.5 * distance * distance)).alias("height"))
    )

    points_df = grids_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(n_points - 1)))
    )
    normalizer = col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    return points_df.join(kernel_sums_df, [*keys, "point_no"], "left").select(
        feature_name(spec.numeric),
        _decode_label(spec),
        "point_no",
        (start + col("point_no") * step).alias("x"),
        "bandwidth",
        (coalesce("height", lit(0.0)) / normalizer).alias("density"),
    )


def _build_density_grids(
    values_df: DataFrame, keys: Sequence[str], n_points: int
) -> DataFrame:
    stats_df = values_df.groupBy(*keys).agg(
        count("*").alias("n_values"),
        (stddev_samp("value") * F.pow(count("*"), -0.2)).alias("bandwidth"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    start = col("low") - 3 * col("bandwidth")
    end = col("high") + 3 * col("bandwidth")
    return stats_df.filter((col("low") < col("high")) & (col("bandwidth") > 0)).select(
        *keys,
        "n_values",
        "bandwidth",
        start.alias("start"),
        ((end - start) / (n_points - 1)).alias("step"),
    )


def build_scatter_points(
    df: DataFrame, spec: TableSpec, feature_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return labelled scatter plot points per feature pair, dropping those missing either value."""
    points = [
        struct(
            lit(x).alias("x_feature"),
            lit(y).alias("y_feature"),
            spec.key,
            col(x).alias("x"),
            col(y).alias("y"),
        )
        for x, y in feature_pairs
    ]
    return df.select(inline(array(*points)), spec.target).dropna(subset=["x", "y"])


def _select_encoded_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    labelled_df = df.filter(col(spec.target).isin(*spec.classes.names))
    return labelled_df.select(spec.label_code(), *spec.numeric)


def _melt_by_class(df: DataFrame, spec: TableSpec) -> DataFrame:
    return melt(_select_encoded_rows(df, spec), spec.numeric, ["label_code"])


def _decode_label(spec: TableSpec) -> Column:
    return spec.classes.decode("label_code").alias(spec.target)
