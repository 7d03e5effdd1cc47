"""Cluster-safe Spark session helpers for shared storage, checkpointing and size checks."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16
ROWS_PER_TASK = 500_000


def session_builder(app_name: str = "counterweight") -> SparkSession.Builder:
    """Return a builder with the recommended config; the caller sets master, memory and paths."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
        # The JVM does not JIT-compile methods over 8000 bytes, so make Spark split them instead.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # A training run builds and compiles hundreds of small plans; reduce the per-plan overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError("Set spark.checkpoint.dir to a folder on shared storage")
        folder = tempfile.mkdtemp(prefix="counterweight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(configured_partitions), spark.sparkContext.defaultParallelism)


def num_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that targets ``ROWS_PER_TASK`` rows each, at least one per core.

    Spark sizes tasks by compressed bytes, but narrow rows need 20x that memory to sort or group.
    """
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def fits_single_partition(n_rows: int) -> bool:
    return n_rows <= ROWS_PER_TASK


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that overestimates ``df``'s memory use (scalar columns)."""
    string_size_exprs = [
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join(
        [f"{BYTES_PER_FIELD * len(df.columns)}L", *string_size_exprs]
    )
    return expr(f"nvl(sum({row_size_expr}), 0)")


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, estimating its size unless ``n_bytes`` is given."""
    if n_bytes is None:
        df = checkpoint(df)
        n_bytes = df.agg(estimate_size_in_bytes(df)).first()[0]
    return broadcast(df) if n_bytes <= BROADCAST_BYTES else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 16,
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
