"""Mix sources to target weights, truncating each at its exact word budget.

Each document gets a sort key by hashing its id and text, and each source is consumed in key order.
Keys are uniformly distributed, so equal-width ranges spread even the largest source evenly across
tasks. A document's word offset is the total of earlier ranges plus a running sum within its range.
A source whose budget exceeds its size is repeated for full epochs, and the last epoch is truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    split,
    struct,
    when,
)

from counterweight.llm.tables import materialize, unique_column_name, with_struct_fields
from counterweight.runtime import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
    get_shuffle_partitions,
)

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_RANGES_PER_TASK = 4
_KEY_BITS = 62


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and limits for a data mixture.

    ``weights`` is a mapping from source to weight, or a callable that builds one from the sources
    present, passed in code point order with null last. Sources without a weight are excluded. The
    total budget is ``volume`` times the corpus word count. Each source is capped at ``max_epochs``
    times its own word count, and any shortfall is redistributed among the others by weight.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the target word count for each source, given the source sizes in words."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = self.weights(sources) if callable(self.weights) else self.weights
        if min(self.volume, self.max_epochs, *raw_weights.values()) < 0:
            raise ValueError("Weights, volume and max_epochs must not be negative")
        weights = {
            source: _to_fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source)
        }
        remaining_words = _to_fraction(self.volume) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sources, Fraction(0))
        # Sort by size-to-weight ratio so that sources that hit the epoch cap are allocated first.
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            share = remaining_words * weights[source] / remaining_weight
            targets[source] = min(share, _to_fraction(self.max_epochs) * sizes[source])
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_word_budget(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken``, the words allocated to each row.

    For each source, ``taken`` sums to its target, rounded down. The result depends on the seed,
    not on the partitioning. Inputs with more than ``MAX_SOURCES`` sources are rejected.

    Null is treated as a regular source. A text that is null or has no words has size 0 and
    contributes nothing; long texts are counted in full. Rows are counted independently, even with
    null or duplicate ids: ties are broken by a hash of the text, and identical rows are
    interchangeable.
    """
    spark = docs.sparkSession
    position_col = unique_column_name(docs, "own")
    offsets_col = unique_column_name(docs, "carry")
    range_width = (1 << _KEY_BITS) // (_RANGES_PER_TASK * get_shuffle_partitions(spark))
    sort_key_sql = (
        f"shiftrightunsigned(xxhash64({mixture.seed}, doc_id, text), {64 - _KEY_BITS})"
    )
    position = struct(
        col("source").cast("string").alias("source"),
        expr(f"{sort_key_sql} div {range_width}").alias("range"),
        expr(sort_key_sql).alias("key"),
        word_count("text").alias("size"),
    )
    keyed_docs = docs.withColumn(position_col, position)
    range_offsets = _compute_range_offsets(
        keyed_docs.select(f"{position_col}.*"), mixture
    ).select(struct("*").alias(offsets_col))

    doc = col(position_col)
    key_range = col(offsets_col)
    join_condition = doc["source"].eqNullSafe(key_range["source"]) & (
        doc["range"] == key_range["range"]
    )
    range_window = Window.partitionBy(doc["source"], doc["range"]).orderBy(
        doc["key"], "doc_id"
    )
    range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    word_offset = (
        key_range["before"] + F.sum(doc["size"]).over(range_window) - doc["size"]
    )
    last_epoch_words = least(
        doc["size"], greatest(key_range["rest"] - word_offset, lit(0))
    )
    allocation = struct(
        doc["size"].alias("size"),
        key_range["source_size"].alias("source_size"),
        key_range["target"].alias("target"),
        (key_range["epochs"] * doc["size"] + last_epoch_words).alias("taken"),
    )
    return with_struct_fields(
        keyed_docs.join(range_offsets, join_condition), allocation
    ).drop(position_col, offsets_col)


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the mixed corpus: one row per sampled document and ``epoch``, with its ``n_words``.

    The document that exhausts a source's budget is truncated after its last allocated word. Edge
    cases are handled as in ``allocate_word_budget``, so texts without words are dropped.
    """
    packed = docs.select(
        "doc_id", "source", "text", struct(*_non_text_columns(docs)).alias("rest")
    )
    sampled = allocate_word_budget(packed, mixture).filter("taken > 0")
    epoch_rows = sampled.selectExpr(
        "*", "explode(sequence(0, int((taken - 1) div size))) AS epoch"
    )
    n_words = least("size", col("taken") - col("epoch") * col("size"))
    words = split("text", f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])")
    truncated_text = array_join(F.slice(words, 1, n_words.cast("int")), "")
    text = when(n_words < col("size"), truncated_text).otherwise(col("text"))
    derived_columns = {"text": text, "epoch": col("epoch"), "n_words": n_words}
    column_names = [
        name.lower() if name.lower() in derived_columns else name
        for name in docs.columns
    ]
    columns = {name: col("rest")[name] for name in column_names} | derived_columns
    return epoch_rows.select(*[column.alias(name) for name, column in columns.items()])


def word_count(column_name: str) -> Column:
    """Count the words in a column, delimited by ASCII whitespace. Null counts as 0."""
    return coalesce(
        regexp_count(column_name, lit(f"[^{_WHITESPACE_CHARS}]+")), lit(0)
    ).cast("bigint")


def _to_fraction(number: float) -> Fraction:
    """Convert via the decimal string to avoid float error, so 0.3 of 100 words is exactly 30."""
    return Fraction(str(number))


def _non_text_columns(docs: DataFrame) -> list[Column]:
    return [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]


def _compute_range_offsets(positions: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the word offset (``before``) and source budget for each source and key range."""
    range_totals = materialize(
        positions.groupBy("source", "range").agg(F.sum("size").alias("words")), "ranges"
    )
    sizes = dict(
        collect_bounded(
            range_totals.groupBy("source").sum("words"), MAX_SOURCES, "sources"
        )
    )
    budgets = create_local_dataframe(
        positions.sparkSession,
        [
            (
                source,
                sizes[source],
                float(target),
                *divmod(int(target), sizes[source] or 1),
            )
            for source, target in mixture.targets(sizes).items()
        ],
        "name string, source_size bigint, target double, epochs bigint, rest bigint",
    )
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    offsets = range_totals.withColumn("before", running_total - col("words"))
    return broadcast_if_small(
        offsets.join(budgets, col("source").eqNullSafe(col("name")))
    )
