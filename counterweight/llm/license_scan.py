"""Detect license text in documents using n-gram matching and diagonal voting.

Every word n-gram in the corpus is hashed and joined to the template n-grams. Each match votes for
a diagonal: its position in the text minus its offset in the template. An exact copy of a template
puts all its votes on one diagonal, while an inserted or deleted word shifts the remaining votes to
an adjacent one, so nearby diagonals are merged into bands. Candidate spans with enough votes are
then verified by word-level alignment against their template.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lag,
    size,
    struct,
    xxhash64,
)

from counterweight.llm.arrays import to_list_array
from counterweight.llm.batches import map_text_batches
from counterweight.llm.license_templates import TEMPLATES, Template
from counterweight.llm.tables import (
    broadcast_if_few,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from counterweight.llm.words import ALPHANUMERIC, TokenizedTexts
from counterweight.runtime import (
    BYTES_PER_FIELD,
    broadcast_if_small,
    create_local_dataframe,
)

_NGRAM_SCHEMA = (
    "gram bigint, template int, offset int, length int, slack int, min_votes int"
)
_RESULT_SCHEMA = (
    "n_words bigint, licenses array<struct<"
    "first_word: bigint, end_word: bigint, template: int, label: string, score: double>>"
)
_SPAN_BYTES = 64


class _LicenseMatch(NamedTuple):
    first_word: int
    end_word: int
    template: int
    label: str
    score: float


def with_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the verified license spans of each text sorted by position.

    Each span has a word range (zero-based, end exclusive), its template's index and label, and a
    score: the number of aligned words divided by the length of the span or the template, whichever
    is longer. Every occurrence of an exact-match template is reported. Where fuzzy matches overlap,
    only the highest-scoring ones are reported, including ties. Each row's result depends only on
    its full text, not its id; null and empty texts have no words and no spans.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    spans = materialize(
        _find_candidate_spans(docs, template_ngrams, ngram_size), "license-spans"
    )
    candidates_col = unique_column_name(docs, "voted")
    spans = spans.select(struct("*").alias(candidates_col))
    spans = broadcast_if_few(spans, _SPAN_BYTES * (1 + size(f"{candidates_col}.spans")))
    joined = docs.join(
        spans, xxhash64("text") == col(f"{candidates_col}.text_hash"), "left"
    )
    verified = map_text_batches(
        partial(_verify_spans, templates),
        _RESULT_SCHEMA,
        col(f"{candidates_col}.spans"),
    )
    return with_struct_fields(joined, verified).drop(candidates_col)


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    return TokenizedTexts.split([text.lower() for text in texts], ALPHANUMERIC)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return one row per template n-gram, with the template's edit tolerance and vote threshold."""
    rows = []
    for template_index, template in enumerate(templates):
        words = _tokenize([template.text.encode()])
        ngrams, length = words.shingles(ngram_size)[0].view(np.int64).tolist(), len(
            words.starts
        )
        if not ngrams:
            raise ValueError(
                f"Template {template.text!r} has fewer than {ngram_size} words"
            )
        slack = math.floor(length / template.min_score + 1e-9) - length
        min_votes = max(len(ngrams) - slack * ngram_size, 1)
        rows += [
            (ngram, template_index, offset, length, slack, min_votes)
            for offset, ngram in enumerate(ngrams)
        ]
    ngrams = create_local_dataframe(spark, rows, _NGRAM_SCHEMA)
    return broadcast_if_small(ngrams, len(rows) * len(ngrams.columns) * BYTES_PER_FIELD)


def _find_candidate_spans(
    docs: DataFrame, template_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the ``spans`` that meet the vote threshold, per text. Duplicate texts count once."""

    def hash_ngrams(texts: list[bytes]) -> pa.Array:
        hashes, offsets = _tokenize(texts).shingles(ngram_size)
        return to_list_array(hashes.view(np.int64), offsets)

    hashed = docs.select(
        xxhash64("text"), map_text_batches(hash_ngrams, "array<bigint>")
    )
    matches = (
        hashed.toDF("text_hash", "grams")
        .selectExpr("text_hash", "posexplode(grams) AS (place, gram)")
        .join(template_ngrams, "gram")
    )
    group_cols = ["text_hash", "template", "length", "slack", "min_votes"]
    diagonal = (col("place") - col("offset")).alias("diagonal")
    votes = matches.groupBy(*group_cols, diagonal).agg(
        size(collect_set("offset")).alias("votes")
    )

    diagonal_window = Window.partitionBy("text_hash", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("slack")
    return (
        votes.repartition("text_hash")
        .withColumn("band", count_if(is_new_band).over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(
            *map(
                expr,
                (
                    "sum(votes) AS votes",
                    "min(diagonal) AS low",
                    "max(diagonal) AS high",
                ),
            )
        )
        .filter("votes >= min_votes")
        .selectExpr(
            "*", "greatest(low - slack, 0) AS start", "high + length + slack AS end"
        )
        .groupBy("text_hash")
        .agg(collect_list(struct("template", "start", "end")).alias("spans"))
    )


def _verify_spans(
    templates: Sequence[Template], texts: list[bytes], spans: list[list[dict] | None]
) -> list[tuple]:
    words, results = _tokenize(texts), []
    for text_offset, n_words, candidates in zip(
        words.bounds.tolist(), words.counts.tolist(), spans
    ):
        matches = set()
        for span in candidates or ():
            template_index = span["template"]
            start = span["start"]
            span_words = words.spelled(
                text_offset + start, text_offset + min(span["end"], n_words)
            )
            for match_start, match_end, score in _find_alignments(
                span_words, templates[template_index]
            ):
                label = templates[template_index].label
                matches.add(
                    _LicenseMatch(
                        start + match_start,
                        start + match_end,
                        template_index,
                        label,
                        score,
                    )
                )
        results.append((n_words, _resolve_overlaps(sorted(matches), templates)))
    return results


def _find_alignments(
    span_words: list[bytes], template: Template
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, score)`` for each alignment that meets the template's ``min_score``.

    Long spans are aligned in overlapping windows.
    """
    tokenized = _tokenize([template.text.encode()])
    template_words = tokenized.spelled(0, len(tokenized.starts))
    max_match_length = math.ceil(len(template_words) / template.min_score)
    for offset in range(
        0, max(len(span_words) - max_match_length, 1), max_match_length
    ):
        matcher = SequenceMatcher(
            None,
            span_words[offset : offset + 2 * max_match_length],
            template_words,
            autojunk=False,
        )
        if blocks := matcher.get_matching_blocks()[:-1]:
            start = blocks[0].a
            end = blocks[-1].a + blocks[-1].size
            score = sum(block.size for block in blocks) / max(
                len(template_words), end - start
            )
            if score >= template.min_score:
                yield offset + start, offset + end, score


def _resolve_overlaps(
    matches: list[_LicenseMatch], templates: Sequence[Template]
) -> list[_LicenseMatch]:
    """Drop fuzzy matches that overlap a higher-scoring fuzzy match. ``matches`` must be sorted."""
    suppressed, active_matches = set(), []
    for match in matches:
        if templates[match.template].min_score < 1:
            active_matches = [
                other for other in active_matches if other.end_word > match.first_word
            ]
            for other in active_matches:
                if other.score != match.score:
                    suppressed.add(min(other, match, key=lambda m: m.score))
            active_matches.append(match)
    return [match for match in matches if match not in suppressed]
