from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import desc

from counterweight.lifestyle import RECORDS_SPEC, TRAIN_ROWS
from counterweight.operators import sampling
from counterweight.queries import splits
from counterweight.runtime import create_local_dataframe
from tests.helpers import LABELS, assert_same_rows, read_table, to_pandas


def largest_remainder_quotas(sizes: dict[str, int], sample_size: int) -> dict[str, int]:
    n = sum(sizes.values())
    quotas = {name: sample_size * size // n for name, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda name: -(sample_size * sizes[name] % n))
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return {name: quota for name, quota in quotas.items() if quota}


def labelled(spark, class_sizes):
    labels = [label for label, size in zip(LABELS, class_sizes) for _ in range(size)]
    return create_local_dataframe(
        spark, enumerate(labels), "id bigint, health_condition string"
    )


def assert_balanced(folds: pd.DataFrame) -> None:
    counts = pd.crosstab(folds.fold, folds.health_condition).reindex(
        range(5), fill_value=0
    )
    counts["all"] = counts.sum(axis=1)
    assert counts["all"].sum() == len(folds)
    assert (counts.max() - counts.min() <= 1).all()


def test_folds_are_balanced_and_independent_of_id_order(spark, medium_data):
    folds = to_pandas(splits.stratified_folds(spark, medium_data)).sort_values("id")
    assert list(folds.id) == sorted(read_table(medium_data, "train_rows").id)
    assert_balanced(folds)
    assert (
        0.15
        < (folds.fold == folds.groupby("health_condition").fold.shift(-1)).mean()
        < 0.25
    )


@pytest.mark.parametrize("sizes", [(2, 13, 3), (0, 7, 1), (1, 1, 1)])
def test_folds_stay_balanced_with_classes_smaller_than_fold_count(
    spark, as_if_large, sizes
):
    assert_balanced(
        to_pandas(sampling.with_stratified_folds(labelled(spark, sizes), RECORDS_SPEC))
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.with_stratified_folds(df, RECORDS_SPEC, seed=seed),
        lambda df, seed: sampling.stratified_sample(df, RECORDS_SPEC, 100, seed),
        lambda df, seed: sampling.with_stratified_split(
            df, "id", "diet_type", seed=seed
        ),
        lambda df, seed: sampling.shuffle_columns(df, "id", ["bmi", "gender"], seed),
    ],
    ids=["folds", "sample", "split", "shuffle"],
)
def test_sampling_depends_on_seed_not_partitioning_or_order(
    spark, small_data, configure, draw
):
    df = TRAIN_ROWS.read(spark, small_data)
    baseline = draw(df, 42).toArrow()
    assert not baseline.sort_by("id").equals(draw(df, 43).toArrow().sort_by("id"))

    configure("spark.sql.shuffle.partitions", "19")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(draw(df.orderBy(desc("bmi")).repartition(3), 42), baseline)


def test_sample_has_exact_quotas_and_unchanged_rows(spark, medium_data):
    train = read_table(medium_data, "train_rows").set_index("id")
    sample = to_pandas(splits.stratified_sample(spark, medium_data)).set_index("id")

    sizes = train.health_condition.value_counts()[LABELS].to_dict()
    assert sample.index.is_unique
    assert Counter(sample.health_condition) == largest_remainder_quotas(sizes, 4000)
    pd.testing.assert_frame_equal(sample, train.loc[sample.index])
    assert 0.47 < (sample.index < train.index.to_series().median()).mean() < 0.53


@pytest.mark.parametrize(
    ("size", "expected"),
    [(0, []), (1, ["fit"]), (2, ["fit", "at-risk"]), (99, LABELS * 3)],
)
def test_sample_breaks_ties_by_class_order_and_caps_size(spark, size, expected):
    sample = sampling.stratified_sample(labelled(spark, (3, 3, 3)), RECORDS_SPEC, size)
    assert Counter(to_pandas(sample).health_condition) == Counter(expected)


def test_split_meets_quota_for_each_stratum(spark, medium_data):
    split = to_pandas(splits.stratified_split(spark, medium_data))
    source = read_table(medium_data, "source_rows").dropna(subset="stress_level")

    sizes = source.stress_level.value_counts().sort_index().to_dict()
    assert sorted(split.source_id) == sorted(source.source_id)
    validation_counts = Counter(split.stress_level[split.side == "validation"])
    assert validation_counts == largest_remainder_quotas(
        sizes, math.ceil(len(source) / 4)
    )


def test_split_handles_skewed_strata(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("counterweight.runtime.BROADCAST_BYTES", 0)
    strata = ["hot"] * 200 + [f"rare {i % 150}" for i in range(400)]
    df = create_local_dataframe(
        spark, enumerate([*strata, None]), "id bigint, kind string"
    )

    split = to_pandas(sampling.with_stratified_split(df, "id", "kind", 0.1))

    assert len(split) == 600
    validation_counts = Counter(split.kind[split.side == "validation"])
    assert validation_counts == largest_remainder_quotas(
        dict(sorted(Counter(strata).items())), 60
    )


def test_column_shuffle_preserves_marginals_and_breaks_correlations(spark, medium_data):
    before = read_table(medium_data, "train_rows").set_index("id").sort_index()
    after = (
        to_pandas(splits.column_shuffle(spark, medium_data))
        .set_index("id")
        .sort_index()
    )

    def count_values(pdf, *columns):
        return Counter(map(repr, pdf[list(columns)].itertuples(index=False)))

    assert after.health_condition.equals(before.health_condition)
    assert count_values(after, "sleep_duration") == count_values(
        before, "sleep_duration"
    )
    assert count_values(after, "stress_level") == count_values(before, "stress_level")
    shuffled_columns = ("sleep_duration", "stress_level")
    assert count_values(after, *shuffled_columns) != count_values(
        before, *shuffled_columns
    )
    assert abs(after.sleep_duration.corr(before.sleep_duration)) < 0.07


def test_rejects_invalid_sampling_arguments(spark):
    df = labelled(spark, (1, 1, 1))
    with pytest.raises(ValueError, match="two folds"):
        sampling.with_stratified_folds(df, RECORDS_SPEC, n_folds=1)
    with pytest.raises(ValueError, match="negative"):
        sampling.stratified_sample(df, RECORDS_SPEC, -1)
    with pytest.raises(ValueError, match="fraction"):
        sampling.with_ordered_split(df, "id", 20)
