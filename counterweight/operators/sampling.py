"""Exact-size folds, samples and splits that do not depend on row order or partitioning.

Each stratum is ordered pseudo-randomly by a hash of the row key. The leading bits of the hash
divide that order into evenly sized buckets, so even a heavily skewed stratum is ranked in
parallel by many tasks. The number of buckets has no effect on the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    first,
    lead,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
)

from counterweight.functions.randomness import DEFAULT_SEED, random_long
from counterweight.operators.ordering import (
    RANGES_PER_TASK,
    with_row_number,
    with_running_totals,
)
from counterweight.runtime import (
    broadcast_if_small,
    checkpoint,
    get_shuffle_partitions,
    estimate_size_in_bytes,
)
from counterweight.spec import TableSpec

_BUCKET_KEY = ["_stratum", "_bucket"]
_ROWS_PER_CYCLE = 1_000


def with_stratified_folds(
    df: DataFrame, spec: TableSpec, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, overall and within each class.

    Rows are ordered by class, randomly within each class, and assigned to folds round-robin.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {n_folds}")
    bucketed_df = _assign_random_buckets(
        df, _class_stratum(spec), random_long("folds", seed, spec.key)
    )
    sizes = bucketed_df.groupBy(*_BUCKET_KEY).agg(count("*").alias("_n"))
    offsets = with_running_totals(sizes, [], _BUCKET_KEY, ["_n"]).select(
        *_BUCKET_KEY, "_n_before"
    )
    fold = (col("_n_before") + _row_number_in_bucket(spec.key) - 1) % n_folds
    return bucketed_df.join(offsets, _BUCKET_KEY).select(
        *df.columns, fold.cast("int").alias("fold")
    )


def stratified_sample(
    df: DataFrame, spec: TableSpec, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, preserving class proportions."""
    if size < 0:
        raise ValueError(f"A sample size cannot be negative, got {size}")
    bucketed_df = _assign_random_buckets(
        df, _class_stratum(spec), random_long("sample", seed, spec.key)
    )
    flagged_df = _with_sample_flag(
        bucketed_df, spec.key, lambda n_rows: min(size, n_rows)
    )
    return flagged_df.filter("_drawn").select(df.columns)


def with_stratified_split(
    df: DataFrame,
    key: str,
    stratum: str,
    validation_fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``side`` column with a train/validation split stratified by ``stratum``.

    Rows with a null stratum are dropped. The validation set gets ``validation_fraction`` of the
    remaining rows, rounded up.
    """
    fraction = _to_exact_fraction(validation_fraction)
    non_null_df = df.filter(col(stratum).isNotNull())
    bucketed_df = _assign_random_buckets(
        non_null_df, col(stratum), random_long("split", seed, key)
    )
    flagged_df = _with_sample_flag(
        bucketed_df, key, lambda n_rows: math.ceil(fraction * n_rows)
    )
    return flagged_df.select(*df.columns, _side(col("_drawn")))


def with_ordered_split(
    df: DataFrame, key: str, validation_fraction: float = 0.2
) -> DataFrame:
    """Add ``place`` (row number in key order) and ``side``; the largest keys go to validation."""
    train_fraction = 1 - _to_exact_fraction(validation_fraction)
    numbered_df, n_rows = with_row_number(df, key)
    return numbered_df.select(
        "*", _side(col("place") > math.floor(train_fraction * n_rows))
    )


def is_held_out(df: DataFrame, key: str, validation_fraction: float = 0.2) -> Column:
    """Return a predicate for :func:`with_ordered_split`'s validation rows, shuffling only keys."""
    split_df = with_ordered_split(df.select(key), key, validation_fraction)
    return (
        col(key)
        >= split_df.filter(col("side") == "validation").agg(F.min(key)).first()[0]
    )


def with_permuted_values(
    df: DataFrame, key: str, features: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``donor`` struct with another row's ``features``, using each row exactly once.

    Rows from across the table are hashed into cycles of bounded size, and each row takes the
    values of the next in its cycle. This needs one shuffle; joining two global rankings needs four.
    """
    n_cycles = max(1, df.count() // _ROWS_PER_CYCLE)
    row_hash = random_long(f"shuffle {' '.join(features)}", seed, key)
    hashed_df = df.withColumn("_draw", row_hash).withColumn(
        "_cycle", pmod("_draw", lit(n_cycles))
    )
    cycle_window = Window.partitionBy("_cycle").orderBy("_draw", key)
    values = struct(*features)
    donor = coalesce(lead(values).over(cycle_window), first(values).over(cycle_window))
    return hashed_df.select(*df.columns, donor.alias("donor"))


def shuffle_columns(
    df: DataFrame, key: str, features: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Permute each feature independently across all rows, including null values."""
    for feature in features:
        permuted_df = with_permuted_values(df, key, [feature], seed)
        df = permuted_df.withColumn(feature, col("donor")[feature]).drop("donor")
    return df


def _class_stratum(spec: TableSpec) -> Column:
    """Return the label code; unknown labels get an extra stratum so their rows are not dropped."""
    return coalesce(spec.classes.encode(spec.target), lit(len(spec.classes)))


def _assign_random_buckets(
    df: DataFrame, stratum: Column, row_hash: Column
) -> DataFrame:
    bucket_bits = math.ceil(
        math.log2(RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    hashed_df = df.withColumns({"_stratum": stratum, "_draw": row_hash})
    return hashed_df.withColumn("_bucket", shiftright("_draw", 64 - bucket_bits))


def _row_number_in_bucket(key: str) -> Column:
    return row_number().over(Window.partitionBy(*_BUCKET_KEY).orderBy("_draw", key))


def _with_sample_flag(
    bucketed_df: DataFrame, key: str, size_fn: Callable[[int], int]
) -> DataFrame:
    """Add a ``_drawn`` flag that is true for the first rows of each stratum, up to its quota.

    At most one bucket per stratum is partially sampled, so only that bucket needs to be ranked.
    """
    running_window = Window.partitionBy("_stratum").orderBy("_bucket")
    sizes = bucketed_df.groupBy(*_BUCKET_KEY).agg(count("*").alias("_n"))
    sizes = checkpoint(
        sizes.withColumn("_n_before", F.sum("_n").over(running_window) - col("_n"))
    )
    n_rows, n_bytes = sizes.agg(
        coalesce(F.sum("_n"), lit(0)), estimate_size_in_bytes(sizes)
    ).first()
    stratum_sizes = sizes.groupBy("_stratum").agg(F.sum("_n").alias("_n"))
    quotas = _allocate_quotas(stratum_sizes, size_fn(n_rows), n_rows)

    remaining_quota = (col("_quota") - col("_n_before")).alias("_wanted")
    buckets = checkpoint(
        sizes.join(quotas, "_stratum").select(*_BUCKET_KEY, "_n", remaining_quota)
    )
    joined_df = bucketed_df.join(broadcast_if_small(buckets, n_bytes), _BUCKET_KEY)
    is_partial = (col("_wanted") > 0) & (col("_wanted") < col("_n"))
    all_or_none_df = joined_df.filter(~is_partial).withColumn(
        "_drawn", col("_wanted") > 0
    )
    partial_df = joined_df.filter(is_partial).withColumn(
        "_drawn", _row_number_in_bucket(key) <= col("_wanted")
    )
    return all_or_none_df.unionByName(partial_df)


def _allocate_quotas(stratum_sizes: DataFrame, size: int, n_rows: int) -> DataFrame:
    """Allocate ``size`` rows by the largest remainder method; ties go to the lower stratum key."""
    numerator = col("_n").cast("decimal(19,0)") * size
    divisor = lit(max(n_rows, 1))
    shares = stratum_sizes.select(
        "_stratum",
        call_function("div", numerator, divisor).alias("_whole"),
        (numerator % divisor).alias("_remainder"),
        lit(1).alias("_strata"),
    )
    order = [desc("_remainder"), "_stratum"]
    ranked = with_running_totals(shares, [], order, ["_whole", "_strata"])
    gets_extra = col("_strata_before") < size - col("_whole_total")
    return ranked.select(
        "_stratum", (col("_whole") + gets_extra.cast("int")).alias("_quota")
    )


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert to an exact fraction to avoid floating-point error, so 0.1 of 30 rows is 3."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"The validation fraction must lie between 0 and 1, got {fraction}"
        )
    return Fraction(str(fraction))


def _side(is_validation: Column) -> Column:
    return when(is_validation, "validation").otherwise("train").alias("side")
