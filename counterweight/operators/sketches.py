"""Single-pass estimates from mergeable sketches, for tables where exact results are too costly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from counterweight.operators.quantiles import feature_name, melt
from counterweight.runtime import get_shuffle_partitions, union_all
from counterweight.spec import TableSpec

# Targets a quarter of the 0.001 rank error that callers may rely on.
QUANTILE_ACCURACY = 4_000

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce so that the partition count scales with cluster size rather than table size.

    Each task produces a sketch of up to about 100 kB per feature, and all of them must be merged.
    """
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def approximate_quantiles(
    df: DataFrame, spec: TableSpec, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate each numeric feature's percentiles per class and overall, with exact counts.

    The overall rows have ``scope`` 'all'.
    """
    levels = [percentile / 100 for percentile in percentiles]
    scoped_df = coalesce_for_sketching(df).withColumn(
        "scope", explode(array(spec.target, lit("all")))
    )
    return (
        melt(scoped_df, spec.numeric, ["scope"])
        .groupBy("position", "scope")
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", levels, QUANTILE_ACCURACY).alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("level", "estimate"))
        .withColumn("pct", get(lit(list(percentiles)), "level"))
        .select(feature_name(spec.numeric), "scope", "pct", "n_values", "estimate")
    )


def approximate_distinct(
    tables: Mapping[str, DataFrame],
    features: Sequence[str],
    combined_name: str = "both",
) -> DataFrame:
    """Return the non-null count and approximate distinct count for each feature and table.

    Rows for the dataset ``combined_name`` come from merging the sketches, without another scan.
    """

    def summarize(feature: str) -> Column:
        hashed = when(col(feature).isNotNull(), xxhash64(feature))
        sketch = hll_sketch_agg(hashed, _HLL_REGISTER_BITS)
        return struct(count(feature).alias("n"), sketch.alias("sketch")).alias(feature)

    summaries = [summarize(feature) for feature in features]
    sketches = union_all(
        melt(coalesce_for_sketching(df).agg(*summaries), features).withColumn(
            "dataset", explode(lit([name, combined_name]))
        )
        for name, df in tables.items()
    )
    return sketches.groupBy(feature_name(features), "dataset").agg(
        F.sum("value.n").alias("n_values"),
        hll_sketch_estimate(hll_union_agg("value.sketch")).alias("n_distinct"),
    )
