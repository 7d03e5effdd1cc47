"""Ordinal encoding of categorical features, for vocabularies of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    nullif,
    nvl2,
    octet_length,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from counterweight.functions.probabilities import total
from counterweight.operators.cleaning import MISSING_CATEGORY, present
from counterweight.operators.ordering import with_running_totals
from counterweight.operators.quantiles import mode_of_counts, value_counts
from counterweight.runtime import (
    BROADCAST_BYTES,
    BYTES_PER_FIELD,
    get_shuffle_partitions,
)
from counterweight.sources import files

# A vocabulary within both limits is inlined in the query plan as a literal, avoiding a join.
_LISTED_ENTRIES = 64
_LISTED_ENTRY_BYTES = 256


@dataclass(frozen=True)
class CategorySummary:
    """Summary statistics for one feature's vocabulary.

    ``listed`` holds all categories in code order, or None if the vocabulary is too large to inline.
    """

    mode: str
    n_entries: int
    n_bytes: int
    listed: list[str] | None


@dataclass(frozen=True)
class Vocabulary:
    """Maps each feature's distinct values to zero-based codes in Unicode code point order.

    ``table`` has the columns ``feature``, ``category`` and ``code``, and stays distributed.
    """

    table: DataFrame
    summaries: dict[str, CategorySummary]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Vocabulary:
        entries_df = _assign_category_codes(df, features)
        entry_bytes = octet_length("category")
        can_inline = (col("code") < _LISTED_ENTRIES) & (
            entry_bytes <= _LISTED_ENTRY_BYTES
        )
        inline_categories = sort_array(collect_list(when(can_inline, col("category"))))
        summaries_df = entries_df.groupBy("feature").agg(
            coalesce(mode_of_counts(), lit(MISSING_CATEGORY)).alias("mode"),
            count("*").alias("n_entries"),
            F.sum(entry_bytes + 2 * BYTES_PER_FIELD).alias("n_bytes"),
            when(size(inline_categories) == count("*"), inline_categories).alias(
                "listed"
            ),
        )
        return cls(
            entries_df.select("feature", "category", "code"),
            {row.feature: CategorySummary(*row[1:]) for row in summaries_df.collect()},
        )

    @property
    def modes(self) -> dict[str, str]:
        return {feature: summary.mode for feature, summary in self.summaries.items()}

    def encode(
        self, df: DataFrame, key: str, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Replace categories with their codes. Unseen ones map to 0 and count towards ``n_unseen``.

        Null maps to a reserved code, one past the last category, so it cannot collide with any.
        """
        features = present(df, self.summaries)
        codes, joined_df = {}, df
        for feature in features:
            summary = self.summaries[feature]
            if summary.listed is not None:
                position = array_position(lit(summary.listed), col(feature)).cast("int")
                codes[feature] = nullif(position, lit(0)) - 1
                continue
            codes[feature] = col(f"_code_{feature}")
            entries_df = self.table.filter(col("feature") == feature).select(
                col("category").alias(feature), col("code").alias(f"_code_{feature}")
            )
            if summary.n_bytes <= broadcast_bytes:
                joined_df = joined_df.join(broadcast(entries_df), feature, "left")
            else:
                joined_df = _salted_lookup(joined_df, df, entries_df, feature, key)

        for feature, code in codes.items():
            codes[feature] = nvl2(feature, code, lit(self.summaries[feature].n_entries))
        zero = lit(0)
        encoded_cols = {
            feature: coalesce(code, zero) for feature, code in codes.items()
        }
        encoded_cols["n_unseen"] = total(
            [zero, *[nvl2(c, zero, lit(1)) for c in codes.values()]]
        )
        return joined_df.withColumns(encoded_cols).select(*df.columns, "n_unseen")

    def save(self, path: str) -> None:
        self.table.write.parquet(f"{path}/entries")
        summaries = {
            feature: asdict(summary) for feature, summary in self.summaries.items()
        }
        files.write_json(self.table.sparkSession, f"{path}/summaries.json", summaries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        reader = spark.read.schema("feature string, category string, code int")
        summaries = files.read_json(spark, f"{path}/summaries.json")
        return cls(
            reader.parquet(f"{path}/entries"),
            {
                feature: CategorySummary(**fields)
                for feature, fields in summaries.items()
            },
        )


def build_vocabulary_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build a :class:`Vocabulary` lookup table. An all-null feature gets one 'missing' entry."""
    return _assign_category_codes(df, features).select("feature", "category", "code")


def _assign_category_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    counts_df = value_counts(df, present(df, features)).withColumns(
        {
            "value": col("value").cast("string"),
            "entries": col("value").isNotNull().cast("int"),
        }
    )
    indexed_df = with_running_totals(counts_df, ["feature"], ["value"], ["entries"])
    return indexed_df.filter(
        col("value").isNotNull() | (col("entries_total") == 0)
    ).withColumns(
        {
            "category": coalesce("value", lit(MISSING_CATEGORY)),
            "code": col("entries_before").cast("int"),
        }
    )


def _salted_lookup(
    rows: DataFrame, source: DataFrame, entries: DataFrame, feature: str, key: str
) -> DataFrame:
    """Left-join a vocabulary too large to broadcast, salting to avoid skew on frequent categories.

    Rows are salted by a hash of their key, and each entry is replicated only for the salts it
    occurs with in ``source``. That requires an extra scan, which streaming DataFrames do not
    support, so streams must be encoded per micro-batch.
    """
    if rows.isStreaming:
        raise ValueError(
            f"The vocabulary of {feature} is large; encode the stream in foreachBatch"
        )
    salt = pmod(xxhash64(key), lit(get_shuffle_partitions(rows.sparkSession)))
    salted_entries_df = (
        source.select(feature, salt.alias("_salt")).distinct().join(entries, feature)
    )
    return (
        rows.withColumn("_salt", salt)
        .join(salted_entries_df, [feature, "_salt"], "left")
        .drop("_salt")
    )
