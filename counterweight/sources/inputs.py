"""Input tables, read from Parquet or CSV with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace, substr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from counterweight.functions.parsing import null_if_marked
from counterweight.sources import files
from counterweight.spec import TableSpec

# Spreadsheet exports are often CSV text under the wrong extension.
_EXTENSIONS = (".parquet", ".csv", ".xls")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header, regardless of extension, and cast them to ``schema``.

    Columns are matched by name, and common missing-value markers become null. A line with the
    wrong number of fields fails the job; ``operators.intake`` quarantines such lines instead.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    missing_columns = [name for name in schema.names if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return raw_df.select(
        [
            null_if_marked(col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    sample_files = spark.read.text(path).inputFiles()[:1]
    return all(
        files.starts_with(spark, unquote(file), b"PAR1") for file in sample_files
    )


@dataclass(frozen=True)
class InputTable:
    """A table stored in a data directory as ``<name>.parquet`` or ``<name>.csv``."""

    name: str
    schema: StructType
    other_names: tuple[str, ...] = ()

    def locate(self, spark: SparkSession, data_dir: str) -> str | None:
        names = (self.name, *self.other_names)
        paths = (
            f"{data_dir}/{name}{extension}"
            for name in names
            for extension in _EXTENSIONS
        )
        return next((path for path in paths if files.exists(spark, path)), None)

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory as Parquet if detected, else as (possibly compressed) CSV."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There is no table at {path}")
        if path.rstrip("/").endswith(".parquet") or _contains_parquet(spark, path):
            return spark.read.schema(self.schema).parquet(path)
        return read_csv(spark, path, self.schema)

    def read_if_present(self, spark: SparkSession, data_dir: str) -> DataFrame | None:
        path = self.locate(spark, data_dir)
        return None if path is None else self.read_path(spark, path)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        df = self.read_if_present(spark, data_dir)
        if df is None:
            raise FileNotFoundError(f"{data_dir} holds no table {self.name}")
        return df


def get_record_tables(spec: TableSpec) -> dict[str, InputTable]:
    """Return the labelled ('train') and unlabelled ('score') input tables."""
    return {
        "train": InputTable("train_rows", spec.labelled_schema, ("train",)),
        "score": InputTable("score_rows", spec.unlabelled_schema, ("test",)),
    }


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_PROBABILITIES_SCHEMA = _build_schema(
    id=LongType(), model=StringType(), fold=IntegerType(), proba=ArrayType(FloatType())
)

OOF_PROBS = InputTable("oof_probs", _PROBABILITIES_SCHEMA)
SCORE_PROBS = InputTable("score_probs", _PROBABILITIES_SCHEMA)
WEIGHT_DRAWS = InputTable(
    "weight_draws", _build_schema(draw_id=LongType(), weights=ArrayType(DoubleType()))
)
INTAKE_LINES = InputTable(
    "intake_lines",
    _build_schema(
        file_name=StringType(),
        line_no=LongType(),
        exported_at=TimestampType(),
        received_at=TimestampType(),
        raw_line=StringType(),
    ),
)
RUN_FILES = InputTable(
    "run_files",
    _build_schema(
        run_id=LongType(),
        file_path=StringType(),
        written_at=TimestampType(),
        body=StringType(),
    ),
)


def read_run_folders(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read the JSON files under ``<runs_dir>/<run number>/`` into the ``run_files`` schema."""
    files_df = _read_json_files(spark, runs_dir)
    run_id = regexp_extract("file_path", r"^(?:run_)?([0-9]+)/", 1).try_cast("bigint")
    return files_df.select(
        run_id.alias("run_id"),
        regexp_replace("file_path", "^[^/]*/", "").alias("file_path"),
        "written_at",
        "body",
    ).filter(col("run_id").isNotNull())


def read_run_folder(spark: SparkSession, run_dir: str, run_id: int = 0) -> DataFrame:
    """Read the JSON files of a single run directory into the ``run_files`` schema."""
    return _read_json_files(spark, run_dir).select(
        lit(run_id).cast("bigint").alias("run_id"), "*"
    )


def _read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    prefix = files.qualify_path(spark, folder) + "/"
    reader = spark.read.format("binaryFile")
    files_df = reader.options(recursiveFileLookup=True, pathGlobFilter="*.json").load(
        folder
    )
    return files_df.select(
        substr("path", lit(len(prefix) + 1)).alias("file_path"),
        col("modificationTime").alias("written_at"),
        col("content").cast("string").alias("body"),
    )
