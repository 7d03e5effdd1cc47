"""Spark's generated per-row code must stay within the JVM's JIT method size limit."""

from __future__ import annotations

import math
import re

import pytest
from counterweight.learning.examples import FeatureLayout
from counterweight.lifestyle import RECORDS_SPEC
from counterweight.runtime import create_local_dataframe

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def longest_method(capsys, configure):
    """Return a function that measures a plan's largest method in bytes, at Spark's default limit."""
    configure("spark.sql.codegen.hugeMethodLimit", "65535")
    configure("spark.sql.adaptive.enabled", "false")

    def get_max_method_size(df) -> int:
        capsys.readouterr()
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    return get_max_method_size


def test_feature_vector_contains_only_finite_values(spark):
    rows = [
        (x, 2**24 + 1, 0.5) for x in (1.5, None, math.nan, math.inf, -math.inf, 1e300)
    ]
    df = create_local_dataframe(spark, rows, "x double, n int, value float")
    vectors_df = df.select(FeatureLayout(tuple(df.columns)).vector())
    expected = [[x, 2**24 + 1, 0.5] for x in (1.5, 0, 3.4e38, 3.4e38, -3.4e38, 3.4e38)]
    assert [list(row.features) for row in vectors_df.collect()] == expected
