from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from counterweight.operators.cleaning import forward_fill, winsorize
from counterweight.operators.ordering import (
    with_key_ranges,
    with_row_number,
    with_running_totals,
)
from counterweight.operators.quantiles import exact_quantiles, value_counts
from counterweight.runtime import create_local_dataframe
from tests.helpers import to_pandas


def test_running_totals_span_ranges_and_reset_per_group(spark, as_if_large):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "group": rng.choice(["hot", "a", "b"], 600, p=[0.9, 0.09, 0.01]),
            "order": rng.permutation(600),
            "n": rng.integers(0, 9, 600),
        }
    )
    actual = with_running_totals(
        spark.createDataFrame(pdf), ["group"], ["order"], ["n"]
    )

    actual = to_pandas(actual).sort_values("order")
    per_group = actual.groupby("group").n
    assert len(actual) == 600
    assert (actual.n_before == per_group.cumsum() - actual.n).all()
    assert (actual.n_total == per_group.transform("sum")).all()


def test_key_ranges_are_balanced_for_clustered_keys(spark):
    keys_df = spark.range(9000).select(
        expr("if(id % 3 = 0, id, id + 6000000000000)").alias("id")
    )
    range_sizes = to_pandas(with_key_ranges(keys_df, "id").groupBy("_range").count())[
        "count"
    ]
    assert range_sizes.max() < 9000 / 16


def test_row_number_distinguishes_keys_beyond_double_precision(spark):
    keys = [2**62 + 2, 2**62, -7, 2**62 + 1]
    numbered_df, n_rows = with_row_number(
        create_local_dataframe(spark, zip(keys), "id bigint"), "id"
    )
    assert n_rows == 4
    assert [row.id for row in numbered_df.orderBy("place").collect()] == sorted(keys)


def test_quantiles_match_numpy_on_skewed_long_tailed_data(spark, as_if_large):
    rng = np.random.default_rng(1)
    values = np.concatenate([np.full(700, 3.5), rng.standard_cauchy(1300)])
    df = create_local_dataframe(spark, zip([*values.tolist(), None]), "x double")
    levels = {f"q{i}": q for i, q in enumerate([0, 0.01, 1 / 3, 0.5, 0.8, 0.999, 1])}

    actual = exact_quantiles(value_counts(df, ["x"]), levels).first()

    assert actual.n_values == 2000
    np.testing.assert_allclose(
        [actual[q] for q in levels], np.quantile(values, [*levels.values()])
    )


def test_winsorize_rejects_out_of_range_quantile(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        winsorize(create_local_dataframe(spark, [(1.0,)], "x double"), ["x"], upper=99)


def test_forward_fill_propagates_values_across_ranges(spark):
    values = [None] * 500
    values[40], values[41], values[470] = 1.0, 2.0, 3.0
    df = create_local_dataframe(
        spark, enumerate(values), "id bigint, x double"
    ).repartition(5)

    filled_df = forward_fill(df, "id", ["x", "not a column"])

    expected = pd.Series(values, dtype=float).ffill()
    for result_df in (filled_df, forward_fill(filled_df, "id", ["x"])):
        np.testing.assert_array_equal(
            to_pandas(result_df).sort_values("id").x, expected
        )


def test_operators_handle_empty_dataframe(spark):
    empty_df = create_local_dataframe(spark, [], "id bigint, x double")
    assert forward_fill(empty_df, "id", ["x"]).count() == 0
    assert winsorize(empty_df, ["x"]).count() == 0
    assert with_row_number(empty_df, "id")[1] == 0
