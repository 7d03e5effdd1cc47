"""Statistical expressions that Spark lacks or whose built-in versions fail on constant data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    java_method,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def pearson_correlation(x: Column, y: Column) -> Column:
    """Aggregate the correlation over non-null pairs; null if either side of them is constant."""
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    has_variance = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    stddev_product = stddev_pop(paired_x) * stddev_pop(paired_y)
    return when(
        has_variance, clip(try_divide(covar_pop(x, y), stddev_product), -1.0, 1.0)
    )


def chi_squared_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-squared distribution. Requires ``dof`` > 0."""
    gamma_class = lit("org.apache.commons.math3.special.Gamma")
    return java_method(
        gamma_class, lit("regularizedGammaQ"), dof / 2, statistic / 2
    ).cast("double")


def clip(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Clip ``value`` to the bounds. Null values are preserved, and null bounds are ignored."""
    return when(value < low, low).when(value > high, high).otherwise(value)
