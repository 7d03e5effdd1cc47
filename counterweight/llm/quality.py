"""Score document quality with an additive model over text statistics.

The features describe form rather than topic or language: character distribution, word and line
lengths, and repetition. Scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from counterweight.llm.additive_model import AdditiveModel
from counterweight.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    unique_counts,
    to_list_array,
)
from counterweight.llm.batches import map_text_batches
from counterweight.llm.tables import collect_labelled_sample
from counterweight.llm.words import NON_WHITESPACE, TokenizedTexts, rolling_hashes

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "exclamations": b"!?",
    "commas": b",;:",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "spaces": b" \t",
    "line_ends": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "n_words",
    "mean_word_length",
    "word_length_variance",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    "words_per_line",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
) -> AdditiveModel:
    """Fit on a hash-based sample of at most ``max_rows`` documents with a 0/1 ``label_col``.

    Null labels are dropped, ids are deduplicated, and conflicting labels resolve to 1. With no
    labelled documents, every text scores 0.5. The model's tables follow the order of
    ``FEATURE_NAMES``.
    """
    sample = collect_labelled_sample(
        docs,
        labels,
        [label_col],
        map_text_batches(_extract_feature_lists, "array<double>"),
        max_rows,
    )
    features = from_list_array(sample["features"])[0].reshape(-1, len(FEATURE_NAMES))
    return AdditiveModel.fit(features, sample[label_col].to_numpy())


def with_quality_score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1.

    Each row's score depends only on its full text. A null text is scored as an empty one, whose
    features are all zero.
    """
    score = map_text_batches(
        lambda texts: model.predict(extract_text_features(texts)), "double"
    )
    return docs.withColumn("score", score)


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_ratios = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    entropy = -(byte_ratios * np.log2(np.maximum(byte_ratios, 1e-12))).sum(axis=1)

    words = TokenizedTexts.split([text.lower() for text in texts], NON_WHITESPACE)
    text_indices = offsets_to_segment_ids(words.bounds)
    hashes = words.hashes()
    lengths = words.lengths
    mean_length, mean_sq_length, short_ratio, long_ratio = (
        np.bincount(text_indices, values, len(texts)) / np.maximum(words.counts, 1)
        for values in (lengths, lengths**2, lengths <= 3, lengths >= 15)
    )
    repetition = [
        _repetition_features(text, hashes[start:end])
        for text, (start, end) in zip(texts, pairwise(words.bounds.tolist()))
    ]
    class_ratios = [
        byte_ratios[:, list(byte_values)].sum(axis=1)
        for byte_values in _BYTE_CLASSES.values()
    ]
    return np.column_stack(
        [
            *class_ratios,
            entropy,
            words.counts,
            mean_length,
            mean_sq_length - mean_length**2,
            short_ratio,
            long_ratio,
            repetition,
        ]
    )


def _repetition_features(text: bytes, word_hashes: np.ndarray) -> tuple[float, ...]:
    if not len(word_hashes):
        return (0.0,) * 6
    word_counts = unique_counts(word_hashes)[1]
    trigram_counts = unique_counts(rolling_hashes(word_hashes, 3))[1]
    lines = [line for line in text.split(b"\n") if line]
    return (
        len(word_counts) / len(word_hashes),
        word_counts.max() / len(word_hashes),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(word_hashes),
        (trigram_counts.sum() - len(trigram_counts)) / len(word_hashes),
        1 - len(set(lines)) / len(lines),
        len(word_hashes) / len(lines),
    )


def _extract_feature_lists(texts: list[bytes]) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(),
        np.arange(len(texts) + 1) * len(FEATURE_NAMES),
    )
