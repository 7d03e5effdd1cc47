"""Reports on the input tables: statistics, the full feature profile and the score ceiling."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from counterweight.operators import associations, distributions, labels, missingness
from counterweight.operators.ceiling import Rule, rule_accuracy, score_ceiling
from counterweight.runtime import (
    checkpoint,
    create_local_dataframe,
    map_concurrently,
    run_concurrently,
    union_all,
)
from counterweight.sources import files
from counterweight.sources.tables import overwrite_table
from counterweight.spec import TableSpec

log = logging.getLogger(__name__)


def write_table_statistics(
    tables: Mapping[str, DataFrame | None], spec: TableSpec, output_path: str
) -> DataFrame:
    """Write statistics for the tables that exist to a JSON file and return one row per table."""
    existing_tables = {name: df for name, df in tables.items() if df is not None}
    if not existing_tables:
        raise FileNotFoundError(f"None of the tables {list(tables)} exists")
    statistics = missingness.compute_table_statistics(existing_tables, spec)
    spark = statistics.sparkSession
    rows = statistics.collect()
    files.write_json(spark, output_path, {row.dataset: row.asDict() for row in rows})
    return create_local_dataframe(spark, rows, statistics.schema)


def write_profile(
    train_df: DataFrame, score_df: DataFrame, spec: TableSpec, output_dir: str
) -> DataFrame:
    """Write each profile table to ``output_dir`` and return one summary row per feature."""
    missing_counts = checkpoint(
        missingness.count_missing_values({"train": train_df, "score": score_df})
    )
    builders = {
        "class_distribution": lambda: labels.class_distribution(train_df, spec),
        "majority_baseline": lambda: labels.majority_baseline(train_df, spec),
        "missing_rates": lambda: missingness.rank_missing_counts(missing_counts),
        "missing_cooccurrence": lambda: missingness.missing_cooccurrence(
            train_df, spec.features
        ),
        "class_medians": lambda: distributions.compute_class_median_deltas(
            train_df, spec
        ),
        "class_moments": lambda: distributions.compute_class_mean_std(train_df, spec),
        "class_boxes": lambda: distributions.compute_class_box_stats(train_df, spec),
        "category_classes": lambda: associations.category_class_crosstab(
            train_df, spec
        ),
        "category_association": lambda: associations.category_association(
            train_df, spec
        ),
        "correlations": lambda: associations.correlation_matrix(train_df, spec),
        "label_correlations": lambda: associations.target_correlations(train_df, spec),
    }

    def write_table(name: str) -> DataFrame:
        return overwrite_table(builders[name](), f"{output_dir}/{name}")

    profile = dict(
        zip(builders, map_concurrently(train_df.sparkSession, write_table, builders))
    )
    return _summarize_features(profile, missing_counts, spec)


def _summarize_features(
    profile: Mapping[str, DataFrame], missing_counts: DataFrame, spec: TableSpec
) -> DataFrame:
    missing_pct_columns = [
        when(col("dataset") == name, col("missing_pct")).alias(f"{name}_missing_pct")
        for name in ("train", "score")
    ]
    stats_df = union_all(
        [
            missing_counts.select("feature", *missing_pct_columns),
            profile["class_medians"].selectExpr(
                "feature", "overall_median AS median_value"
            ),
            profile["label_correlations"].drop("place"),
            profile["category_association"].select(
                "feature", "n_categories", "cramers_v"
            ),
        ]
    )
    kind = when(col("feature").isin(*spec.numeric), "numeric").otherwise("categorical")
    return (
        stats_df.filter(col("feature").isin(spec.features))
        .groupBy("feature", kind.alias("kind"))
        .agg(*[F.max(name).alias(name) for name in stats_df.drop("feature").columns])
    )


def evaluate_rule(
    train_df: DataFrame, source_df: DataFrame | None, spec: TableSpec, rule: Rule
) -> DataFrame:
    """Compute the rule's accuracy on complete training records and, if given, all source rows."""
    accuracies = {"train": rule_accuracy(train_df, spec, rule, complete_only=True)}
    if source_df is not None:
        accuracies["source"] = rule_accuracy(source_df, spec, rule, complete_only=False)
    return union_all(
        df.select(lit(name).alias("dataset"), "*") for name, df in accuracies.items()
    )


def report_score_ceiling(
    train_df: DataFrame,
    source_df: DataFrame | None,
    spec: TableSpec,
    rule: Rule,
    best_known: float,
    own_score: float,
    output_dir: str,
) -> DataFrame:
    """The score ceiling. It rests on the rule, whose accuracy goes to ``rule_check.json``."""
    accuracy_rows, ceiling = run_concurrently(
        train_df.sparkSession,
        evaluate_rule(train_df, source_df, spec, rule).collect,
        lambda: score_ceiling(train_df, spec, rule, best_known, own_score),
    )
    report = {row.dataset: row.asDict() for row in accuracy_rows}
    log.info("Rule check: %s", report)
    files.write_json(train_df.sparkSession, f"{output_dir}/rule_check.json", report)
    return ceiling
