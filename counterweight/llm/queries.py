"""Predefined corpus jobs. Each reads Parquet tables from a directory and processes all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from counterweight.llm.decontamination import detect_contamination
from counterweight.llm.html_extraction import (
    fit_extractor,
    build_weakly_labelled_examples,
    with_main_text,
)
from counterweight.llm.license_scan import with_licenses
from counterweight.llm.license_templates import PHRASE_TEMPLATES
from counterweight.llm.minhash import MinHashConfig
from counterweight.llm.mixing import MixtureConfig, allocate_word_budget, cyclic_weights
from counterweight.llm.near_dedup import find_near_duplicate_groups
from counterweight.llm.quality import fit_quality_model, with_quality_score
from counterweight.llm.search import build_index, search
from counterweight.llm.secret_scan import PATTERN_KINDS, with_secrets
from counterweight.llm.suffix_dedup import remove_duplicate_substrings
from counterweight.llm.toxicity import fit_toxicity_model, with_toxicity

TRAINING_MIXTURE = MixtureConfig(cyclic_weights(3, 1, 2), volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page, dropping boilerplate."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = with_main_text(
        pages, fit_extractor(build_weakly_labelled_examples(pages))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of at least 100 bytes."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of four-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(
        docs, MinHashConfig(shingle_words=4, min_percent=80)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    allocated = allocate_word_budget(
        read_table(spark, sf_dir, "documents"), TRAINING_MIXTURE
    )
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return with_quality_score(
        docs, fit_quality_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 20th document as a query."""
    docs = read_table(spark, sf_dir, "documents")
    queries = docs.filter("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs), queries, k=10)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall probability and per-category probabilities."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return with_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id",
        (col("toxicity.toxic") >= 0.5).alias("toxic"),
        col("toxicity.toxic").alias("score"),
        col("toxicity").dropFields("toxic").alias("categories"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return with_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, top score and positions of common license phrases."""

    def format_labels(licenses: Column) -> Column:
        return array_join(sort_array(array_distinct(licenses["label"])), ",")

    phrase_matches = F.filter(
        "licenses", lambda match: match["template"] < len(PHRASE_TEMPLATES)
    )
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_licenses(docs).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("bigint").alias("n_base"),
        array_min(phrase_matches["first_word"]).alias("first_word"),
        array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )
