"""Build a training data mixture from raw documents in five sequential stages.

Each stage takes the SparkSession, the previous stage's output and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Its output is materialized as Parquet and read
back for the next stage.

Null and empty texts pass through the four cleaning stages unchanged and contribute nothing to the
mixture. From the second stage on, rows with the same id are treated as one document; rows with a
null id are never treated as near-duplicates. Long texts are processed without truncation, extra
columns are preserved, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from counterweight.llm.decontamination import drop_contaminated
from counterweight.llm.mixing import mix_sources
from counterweight.llm.near_dedup import drop_near_duplicates
from counterweight.llm.queries import TRAINING_MIXTURE, read_table
from counterweight.llm.secret_scan import redact_secrets
from counterweight.llm.tables import materialize
from counterweight.llm.toxicity import drop_toxic, fit_toxicity_model


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled data in ``sf_dir``."""
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(train_docs, labels))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, preserving the rest of each document."""
    return _refresh_char_counts(redact_secrets(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and truncate sources to their target weights, with a row per document and epoch."""
    return _refresh_char_counts(mix_sources(docs, TRAINING_MIXTURE))


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("secret_scan", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )
