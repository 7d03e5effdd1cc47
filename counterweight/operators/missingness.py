"""Missing value counts and co-occurrence statistics. Only null counts as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    desc,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
)

from counterweight.functions.probabilities import total
from counterweight.operators.quantiles import feature_name
from counterweight.runtime import union_all
from counterweight.spec import TableSpec


def compute_table_statistics(
    tables: Mapping[str, DataFrame], spec: TableSpec
) -> DataFrame:
    """Compute each table's shape, null counts and, if it is labelled, label code statistics."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        null_counts = [F.count("*") - F.count(column) for column in df.columns]
        has_target = spec.target in df.columns
        label_code = (
            spec.classes.encode(spec.target) if has_target else lit(None).cast("int")
        )
        return df.agg(
            lit(name).alias("dataset"),
            F.count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            total(null_counts).alias("missing_cells"),
            total((count > 0).cast("int") for count in null_counts).alias(
                "columns_with_missing"
            ),
            F.sum(label_code).alias("target_sum"),
            avg(label_code).alias("target_mean"),
            stddev_samp(label_code).alias("target_std"),
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count and percentage per table and column, scanning each table once."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = array(*[F.count(column) for column in df.columns])
        totals_df = df.agg(
            F.count("*").alias("n_rows"), non_null_counts.alias("present")
        )
        per_column_df = totals_df.select(
            "n_rows", posexplode("present").alias("position", "n_present")
        )
        n_missing = col("n_rows") - col("n_present")
        return per_column_df.select(
            lit(name).alias("dataset"),
            feature_name(df.columns),
            n_missing.alias("n_missing"),
            try_divide(100 * n_missing, "n_rows").alias("missing_pct"),
        )

    return union_all(count_nulls(name, df) for name, df in tables.items())


def rank_missing_counts(counts_df: DataFrame) -> DataFrame:
    """Rank the non-zero :func:`count_missing_values` per table as ``place``, most nulls first."""
    rank_window = Window.partitionBy("dataset").orderBy(desc("n_missing"), "feature")
    nonzero_df = counts_df.filter(col("n_missing") > 0)
    return nonzero_df.withColumn("place", row_number().over(rank_window))


def missing_cooccurrence(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the joint null count and the correlation of null flags for each feature pair.

    Rows are first aggregated by null pattern, so pairs are exploded per pattern, not per row.
    """
    null_flags = [col(feature).isNull().alias(feature) for feature in features]
    patterns_df = df.groupBy(*null_flags).agg(F.count("*").alias("_n"))
    a_indices, b_indices = zip(*combinations(range(len(features)), 2))
    pairs_df = patterns_df.select(
        "_n",
        array(*features).alias("flags"),
        inline(arrays_zip(lit(list(a_indices)), lit(list(b_indices)))).alias("a", "b"),
    )
    a_missing = get("flags", "a")
    b_missing = get("flags", "b")
    cells = {
        "n_both": a_missing & b_missing,
        "only_a": a_missing & ~b_missing,
        "only_b": ~a_missing & b_missing,
        "neither": ~a_missing & ~b_missing,
    }
    contingency_df = pairs_df.groupBy("a", "b").agg(
        *[
            F.sum(cell.cast("int") * col("_n")).alias(name)
            for name, cell in cells.items()
        ]
    )
    both, only_a, only_b, neither = (col(name).cast("double") for name in cells)
    marginal_product = (
        (both + only_a) * (only_b + neither) * (both + only_b) * (only_a + neither)
    )
    feature_names = lit(list(features))
    return contingency_df.select(
        get(feature_names, "a").alias("feature_a"),
        get(feature_names, "b").alias("feature_b"),
        "n_both",
        try_divide(both * neither - only_a * only_b, sqrt(marginal_product)).alias(
            "correlation"
        ),
    )
