"""Feature-label and feature-feature association statistics."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    regr_count,
    row_number,
    sqrt,
    try_divide,
    when,
)

from counterweight.functions.probabilities import total
from counterweight.functions.statistics import chi_squared_p_value, pearson_correlation
from counterweight.operators.labels import count_by_class
from counterweight.operators.quantiles import feature_name, melt
from counterweight.runtime import create_local_dataframe
from counterweight.spec import TableSpec

MIN_P_VALUE = 1e-9


def category_class_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``n_<class>`` counts per categorical feature and non-null ``category``."""
    encoded_df = df.select(spec.label_code(), *spec.categorical)
    melted_df = melt(encoded_df, spec.categorical, ["label_code"]).filter(
        col("value").isNotNull()
    )
    counts_df = melted_df.groupBy("position", "value").agg(
        *count_by_class(spec.classes)
    )
    return counts_df.select(
        feature_name(spec.categorical),
        col("value").alias("category"),
        *spec.classes.columns("n"),
    )


def category_class_crosstab(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return :func:`category_class_counts` plus each class's share of the category."""
    counts = [col(name) for name in spec.classes.columns("n")]
    share_inputs = zip(spec.classes.columns("share"), counts)
    return category_class_counts(df, spec).withColumns(
        {name: try_divide(count, total(counts)) for name, count in share_inputs}
    )


def category_association(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute Pearson's chi-squared test and Cramer's V for each categorical feature and the label.

    V is normalised by the total row count, including nulls, so frequently missing features rank
    lower. A feature with fewer than two categories or classes gets chi2 0, p-value 1 and a null V.
    """
    count_names = spec.classes.columns("n")
    total_names = spec.classes.columns("total")
    counts_df = category_class_counts(df, spec)
    class_totals_df = counts_df.groupBy("feature").agg(
        *[
            F.sum(name).alias(total_name)
            for name, total_name in zip(count_names, total_names)
        ]
    )
    observed = [col(name) for name in count_names]
    totals = [col(name) for name in total_names]
    expected = [
        try_divide(total(observed).cast("double") * t, total(totals)) for t in totals
    ]
    terms = [
        when(e > 0, (o - e) ** 2 / e).otherwise(0.0) for o, e in zip(observed, expected)
    ]
    chi2_df = (
        counts_df.join(broadcast(class_totals_df), "feature")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_categories"),
            F.max(total((t > 0).cast("int") for t in totals)).alias("n_classes"),
            F.sum(total(terms)).alias("chi2"),
        )
    )

    features_df = create_local_dataframe(
        df.sparkSession, zip(spec.categorical), "feature string"
    )
    min_dimension = least("n_categories", "n_classes")
    is_testable = min_dimension >= 2
    dof = (col("n_categories") - 1) * (col("n_classes") - 1)
    raw_p_value = chi_squared_p_value(col("chi2"), dof)
    p_value = when(raw_p_value < MIN_P_VALUE, 0.0).otherwise(raw_p_value)
    cramers_v = sqrt(col("chi2") / (df.count() * (min_dimension - 1)))
    return features_df.join(chi2_df, "feature", "left").select(
        "feature",
        coalesce("n_categories", lit(0)).alias("n_categories"),
        when(is_testable, col("chi2")).otherwise(0.0).alias("chi2"),
        when(is_testable, dof).otherwise(0).alias("dof"),
        when(is_testable, p_value).otherwise(1.0).alias("p_value"),
        when(is_testable, cramers_v).alias("cramers_v"),
    )


def correlation_matrix(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute Pearson correlations for all ordered pairs of numeric features and the encoded label.

    Nulls are handled by pairwise deletion: each pair uses all rows where both values are non-null.
    """
    variables = [*spec.numeric, spec.target]
    a_indices, b_indices = zip(*combinations_with_replacement(range(len(variables)), 2))
    values = array(*spec.numeric, spec.classes.encode(spec.target)).cast(
        "array<double>"
    )
    pairs_df = df.select(values.alias("values")).select(
        "values",
        inline(arrays_zip(lit(list(a_indices)), lit(list(b_indices)))).alias("a", "b"),
    )
    x, y = get("values", "a"), get("values", "b")
    upper_triangle_df = pairs_df.groupBy("a", "b").agg(
        regr_count(x, y).alias("n_pairs"),
        pearson_correlation(x, y).alias("correlation"),
    )
    symmetric_pairs = explode(array_distinct(array(array("a", "b"), array("b", "a"))))
    variable_names = lit(variables)
    return upper_triangle_df.withColumn("pair", symmetric_pairs).select(
        get(variable_names, col("pair")[0]).alias("variable_a"),
        get(variable_names, col("pair")[1]).alias("variable_b"),
        "n_pairs",
        expr("if(a = b, round(correlation), correlation)").alias("correlation"),
    )


def target_correlations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rank numeric features by correlation with the encoded label; ``place`` 1 is most positive."""
    melted_df = melt(
        df.select(spec.label_code(), *spec.numeric), spec.numeric, ["label_code"]
    )
    correlation = pearson_correlation(col("value"), col("label_code")).alias(
        "target_correlation"
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank = row_number().over(Window.orderBy(desc("target_correlation"), "feature"))
    return (
        melted_df.groupBy("position")
        .agg(correlation)
        .select(feature_name(spec.numeric), "target_correlation")
        .withColumn("place", rank)
    )
