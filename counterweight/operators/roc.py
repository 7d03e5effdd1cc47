"""One-vs-rest ROC AUC of class probabilities, either exact or approximated from a histogram.

AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
counting half. Pairs are counted from running totals of negatives and never materialised. Scores
are binned into buckets that hold a bounded number of distinct 32-bit floats. Cross-bucket pairs
need only bucket totals, and the remaining pairs are counted within each bucket, so no window
partition grows with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from counterweight.functions.probabilities import probability_columns, total
from counterweight.runtime import (
    broadcast_if_small,
    checkpoint,
    session_settings,
    get_shuffle_partitions,
    num_partitions_for_rows,
)
from counterweight.spec import Classes

# 32 buckets per unit of log-odds gives under 4,000 buckets, each with under 530,000 distinct floats.
_BUCKETS_PER_LOGIT = 32
_ZERO_BUCKET, _ONE_BUCKET = -10_000, 10_000

# AQE coalesces small shuffle partitions up to this compressed size, about a million scores.
_ADVISORY_PARTITION_SIZE = "16m"


def exact_auc(
    scored_df: DataFrame,
    classes: Classes,
    keys: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Compute ``n_rows``, the exact ``auc_<class>`` and their mean ``macro_auc`` for each group.

    A class's AUC is null if it has no positives or no negatives. ``scored_df`` has ``label_code``
    and ``p_<class>`` columns; the probabilities are compared as 32-bit floats. Its rows are
    counted to size the shuffle partitions, unless ``n_rows`` provides an estimate.
    """
    group_keys = [*keys, "class_code"]
    n_rows = scored_df.count() if n_rows is None else n_rows
    buckets_df = _compute_exact_bucket_stats(
        _explode_class_scores(scored_df, classes, keys), group_keys
    )
    auc_df = _compute_with_sized_shuffles(
        _compute_auc_from_buckets(buckets_df, group_keys), n_rows
    )
    auc_names = classes.columns("auc")
    class_aucs = [
        F.max(when(col("class_code") == code, col("auc"))).alias(name)
        for code, name in enumerate(auc_names)
    ]
    row_count = F.max(col("n_positive") + col("n_negative")).alias("n_rows")
    pivoted_df = auc_df.groupBy(*keys).agg(row_count, *class_aucs)
    return pivoted_df.withColumn(
        "macro_auc", total(map(col, auc_names)) / len(auc_names)
    )


def approximate_auc(
    scored_df: DataFrame,
    classes: Classes,
    keys: Sequence[str] = (),
    max_error: float = 0.002,
    n_rows: int | None = None,
) -> DataFrame:
    """Estimate ``auc`` within ``max_error`` per group and ``class_code``, with exact class counts.

    Only a histogram is shuffled, and pairs within a bucket are treated as ties. Where a bucket's
    scores differ, those pairs bound the error; a group whose bound exceeds ``max_error`` falls
    back to the exact computation. For ``n_rows``, see :func:`exact_auc`.
    """
    group_keys = [*keys, "class_code"]
    n_rows = scored_df.count() if n_rows is None else n_rows
    class_scores_df = _explode_class_scores(scored_df, classes, keys)
    has_mixed_scores = (F.min("score") < F.max("score")).alias("mixed")
    histogram_df = class_scores_df.groupBy(*group_keys, "bucket").agg(
        *_class_count_aggs(), has_mixed_scores
    )
    bucket_estimates = {
        "wins_inside": _pair_count() / 2,
        "in_doubt": when(col("mixed"), _pair_count() / 2),
    }
    estimates_df = _compute_with_sized_shuffles(
        _compute_auc_from_buckets(
            histogram_df.withColumns(bucket_estimates), group_keys
        ),
        n_rows,
    )
    exceeds_max_error = coalesce(col("error_bound") > max_error, lit(False))
    fallback_groups_df = estimates_df.filter(exceeds_max_error).select(*group_keys)
    if not fallback_groups_df.isEmpty():
        fallback_scores_df = class_scores_df.join(
            broadcast_if_small(fallback_groups_df), group_keys, "left_semi"
        )
        exact_df = _compute_with_sized_shuffles(
            _compute_auc_from_buckets(
                _compute_exact_bucket_stats(fallback_scores_df, group_keys), group_keys
            ),
            n_rows,
        )
        estimates_df = estimates_df.filter(~exceeds_max_error).unionByName(exact_df)
    return estimates_df.drop("error_bound")


def _compute_with_sized_shuffles(auc_df: DataFrame, n_rows: int) -> DataFrame:
    """Materialise ``auc_df`` with enough shuffle partitions for ``n_rows`` scored rows.

    An explicit repartition would shuffle equal scores before they are partially aggregated.
    """
    spark = auc_df.sparkSession
    n_partitions = max(
        num_partitions_for_rows(spark, n_rows), get_shuffle_partitions(spark)
    )
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _ADVISORY_PARTITION_SIZE,
    }
    with session_settings(spark, settings):
        return checkpoint(auc_df)


def _explode_class_scores(
    scored_df: DataFrame, classes: Classes, keys: Sequence[str]
) -> DataFrame:
    probabilities = array(*[p.cast("float") for p in probability_columns(classes)])
    exploded_df = scored_df.select(
        *keys, "label_code", posexplode(probabilities).alias("class_code", "score")
    )
    return exploded_df.withColumn("bucket", _bucket(col("score").cast("double")))


def _bucket(score: Column) -> Column:
    logit_bucket = floor(log(score / (1 - score)) * _BUCKETS_PER_LOGIT)
    return (
        when(score <= 0, _ZERO_BUCKET)
        .when(score >= 1, _ONE_BUCKET)
        .otherwise(logit_bucket)
    )


def _class_count_aggs() -> list[Column]:
    is_positive = col("label_code") == col("class_code")
    return [
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
    ]


def _summed_count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_positive", "n_negative")]


def _pair_count() -> Column:
    """Count positive-negative pairs as a double, since the product can overflow a bigint."""
    return col("n_positive").cast("double") * col("n_negative")


def _concordant_pair_count(group_keys: Sequence[str], order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = F.sum("n_negative").over(running_window) - col("n_negative")
    return col("n_positive").cast("double") * negatives_below


def _compute_exact_bucket_stats(
    class_scores_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    # Put the bucket first: sorting is fastest when the leading key has high cardinality.
    bucket_keys = ["bucket", *group_keys]
    per_score_df = class_scores_df.groupBy(*bucket_keys, "score").agg(
        *_class_count_aggs()
    )
    concordant_df = per_score_df.withColumn(
        "wins", _concordant_pair_count(bucket_keys, "score") + _pair_count() / 2
    )
    return concordant_df.groupBy(*bucket_keys).agg(
        *_summed_count_aggs(),
        F.sum("wins").alias("wins_inside"),
        lit(0.0).alias("in_doubt"),
    )


def _compute_auc_from_buckets(
    buckets_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    concordant_df = buckets_df.withColumn(
        "wins", _concordant_pair_count(group_keys, "bucket") + col("wins_inside")
    )
    totals_df = concordant_df.groupBy(*group_keys).agg(
        *_summed_count_aggs(),
        F.sum("wins").alias("wins"),
        F.sum("in_doubt").alias("in_doubt"),
    )
    return totals_df.select(
        *group_keys,
        "n_positive",
        "n_negative",
        try_divide("wins", _pair_count()).alias("auc"),
        try_divide("in_doubt", _pair_count()).alias("error_bound"),
    )
