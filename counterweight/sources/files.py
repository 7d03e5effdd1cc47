"""Helpers for small-file I/O and folder listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as reported by file scans."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if len(statuses) == 0:
        return []
    # Fetch all paths as a single "{path,path}" string to avoid several JVM calls per entry.
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2, allow_nan=False) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
