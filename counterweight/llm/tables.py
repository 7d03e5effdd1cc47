"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    shiftrightunsigned,
    xxhash64,
)

from counterweight.operators.ordering import with_running_totals
from counterweight.runtime import (
    BYTES_PER_FIELD,
    broadcast_if_small,
    new_work_folder,
    session_settings,
)

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size: the JVM and Python both retain off-heap memory for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def materialize(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared work directory and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately. It
    is deleted when the application exits.
    """
    spark = df.sparkSession
    output_dir = new_work_folder(spark, name)
    with session_settings(spark, _STAGING_CONF):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            output_dir, compression="zstd"
        )
    path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(output_dir)


def broadcast_if_few(df: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough.

    ``row_bytes`` is an upper bound on the row size, required unless all columns are numeric.
    """
    row_bytes = (
        lit(BYTES_PER_FIELD * len(df.columns)) if row_bytes is None else row_bytes
    )
    return broadcast_if_small(df, df.agg(F.sum(row_bytes)).first()[0] or 0)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Run ``groupBy(key).agg(...)`` so that the result can be joined back on a skewed ``key``.

    Spark only splits a skewed join if both sides come directly from a shuffle. A plain aggregate
    is already partitioned by the join key, so it would not be shuffled again.
    """
    aggregated = df.groupBy(F.struct(key).alias("grouped")).agg(*aggregates)
    return aggregated.select("grouped.*", *aggregated.columns[1:])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of that name."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping a row with the lexicographically greatest text.

    All rows with a null id are kept. Duplicates are detected by shuffling only the ids; full rows
    are then shuffled only for duplicated ids.
    """
    id_counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(
        id_counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_few(duplicate_ids)
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    return unique_docs.unionByName(deduplicated)


def split_by_size(
    df: DataFrame, key: str, size: Column, limit: int
) -> Iterator[DataFrame]:
    """Split a materialized table with a unique ``key`` into blocks of bounded total ``size``.

    A block may exceed ``limit`` by at most one row.
    """
    sizes = df.select(key, size.cast("bigint").alias("size"))
    total_size = sizes.agg(F.sum("size")).first()[0] or 0
    if total_size <= limit:
        yield df
        return
    running_totals = with_running_totals(sizes, [], [key], ["size"])
    block_ids = running_totals.selectExpr(key, f"size_before div {limit} AS block")
    with_block_ids = materialize(
        df.join(block_ids, key).sortWithinPartitions("block"), "blocks"
    )
    for block_id in range(total_size // limit + 1):
        yield with_block_ids.filter(col("block") == block_id).drop("block")


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``key`` hash, prefiltering to shrink the sort."""
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)
    return (
        df.filter(uniform_hash <= fraction).orderBy(uniform_hash, key).limit(max_rows)
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    features: Column,
    max_rows: int,
) -> pa.Table:
    """Collect ``features`` and binary ``targets`` for at most ``max_rows`` labelled documents.

    Documents are sampled by id hash and deduplicated. Label rows containing a null are dropped,
    and conflicting labels for an id resolve to 1.
    """
    label_aggs = [
        F.max((col(target).cast("int") > 0).cast("int")).alias(target)
        for target in targets
    ]
    doc_labels = (
        labels.select("doc_id", *targets).dropna().groupBy("doc_id").agg(*label_aggs)
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi"), "labels"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(hash_sample(matched_labels, "doc_id", max_rows)), "doc_id")
        .select("doc_id", *targets, features.alias("features"))
    )
    deduplicated = examples.groupBy("doc_id", *targets).agg(
        F.max("features").alias("features")
    )
    return deduplicated.toArrow().sort_by("doc_id")
