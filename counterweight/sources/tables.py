"""Crash-safe output tables with atomic commits.

Every write goes to a new subdirectory and is committed only once its marker file exists. Readers
therefore see the last committed state, replayed batches are detected by their tag, and nothing
relies on renames or deletes. Each directory supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from counterweight.runtime import create_local_dataframe
from counterweight.sources import files

_FULL_VERSION_TAG = "full"


class Version(NamedTuple):
    tag: str
    path: str


class VersionedFolder:
    """A directory of committed versions, each named ``<number>-<tag>-<token>``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        names = files.list_names(self.spark, f"{self.folder}/_finished")
        return [
            Version(name.partition("-")[2].rpartition("-")[0], f"{self.folder}/{name}")
            for name in names
        ]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved in {self.folder}")
        return versions[-1].path

    @contextmanager
    def new_version(self, tag: str = _FULL_VERSION_TAG) -> Iterator[str]:
        """Yield a path to write to, and commit it if the block exits without an error."""
        name = f"{len(self.versions()) + 1:08d}-{tag}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder}/{name}"
        files.write_text(self.spark, f"{self.folder}/_finished/{name}", "")


class StoredTable(VersionedFolder):
    """A Parquet table made up of its latest full snapshot and the batches appended since."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        super().__init__(spark, folder)
        self.schema = schema

    def live_paths(self) -> list[str]:
        """Return the table's active directories. All others can be archived or deleted."""
        versions = self.versions()
        start = max(
            (
                i
                for i, version in enumerate(versions)
                if version.tag == _FULL_VERSION_TAG
            ),
            default=0,
        )
        return [version.path for version in versions[start:]]

    def read(self) -> DataFrame:
        """Read the table. Before the first write it is empty, provided the schema is known."""
        return self.read_parts(self.live_paths())

    def read_parts(self, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the :meth:`live_paths`."""
        if paths:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reader.parquet(*paths)
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been saved in {self.folder}")
        return create_local_dataframe(self.spark, [], self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, _FULL_VERSION_TAG)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, skipping the write if ``batch_id`` is already committed."""
        if batch_id is None:
            self._write(rows, "rows")
        elif all(version.tag != f"batch{batch_id}" for version in self.versions()):
            self._write(rows, f"batch{batch_id}")

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        if self.versions():
            rows = rows.join(self.read().select(*key), list(key), "left_anti").select(
                rows.columns
            )
        self.append(rows)

    def _write(self, rows: DataFrame, tag: str) -> None:
        with self.new_version(tag) as path:
            rows.write.parquet(path)
        self.schema = self.schema or rows.schema


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table: an upsert appends its batch instead of rewriting the table.

    ``merge`` reduces rows to one per ``key``, and must give the same result however the rows are
    split into batches. Batches are reduced before writing and merged on read; once there are more
    than ``max_parts`` they are compacted into a new full snapshot.
    """

    parts: StoredTable
    key: list[str]
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 64

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self.parts.append(self.merge(rows), batch_id)
        if len(self.parts.live_paths()) > self.max_parts:
            self.compact()

    def compact(self) -> None:
        self.parts.replace(self.read())

    def read(self) -> DataFrame:
        """Return one row per key. Snapshot rows with no later changes bypass the merge."""
        paths = self.parts.live_paths()
        snapshot_df = self.parts.read_parts(paths[:1])
        if len(paths) <= 1:
            return snapshot_df
        changes_df = self.parts.read_parts(paths[1:])
        matched_df, unmatched_df = (
            snapshot_df.join(changes_df.select(self.key), self.key, how)
            for how in ("left_semi", "left_anti")
        )
        return self.merge(matched_df.unionByName(changes_df)).unionByName(unmatched_df)


def overwrite_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, folder)
    table.replace(rows)
    return table.read()
