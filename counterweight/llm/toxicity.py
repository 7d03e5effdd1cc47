"""Score documents for toxicity with a chain of linear classifiers, one per category.

Features are hashed indicators for the words and stems (word prefixes) in a text, plus indicators
for those that occur more than once. Stems let the model generalise to word forms that are absent
from the training data. Scoring takes a single pass over the corpus and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from counterweight.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    unique_counts,
    to_list_array,
)
from counterweight.llm.batches import map_text_batches
from counterweight.llm.classifier_chain import ClassifierChain
from counterweight.llm.tables import collect_labelled_sample
from counterweight.llm.words import TokenizedTexts

# Common English keywords used to assign categories to documents already labelled as toxic.
SEED_WORDS = {
    "insult": ("idiot", "stupid", "moron", "loser", "dumb", "fool", "jerk", "clown"),
    "contempt": (
        "worthless",
        "disgusting",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "filth",
    ),
    "obscenity": ("fuck", "shit", "bitch", "bastard", "asshole", "crap"),
    "threat": ("kill", "murder", "shoot", "stab", "strangle", "hurt"),
}
_STEM_BYTES = (4, 6)
# Bit set on a feature ID to indicate that the word or stem occurs more than once in a text.
_REPEAT_FLAG = 1 << 31
_FEATURE_FILTER_SIZE = 1 << 18


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_rows: int = 10_000,
    n_folds: int = 3,
) -> ClassifierChain:
    """Fit a classifier chain on a hash-based sample of at most ``max_rows`` labelled documents.

    ``categories`` names the binary columns of ``labels`` in chain order, ending with the overall
    toxicity label. Categories in ``seed_words`` that are not listed there are prepended to the
    chain with weak labels: a document is positive if it is toxic and contains one of the
    category's seed words.

    Null labels are ignored, documents are deduplicated by ID, and conflicting labels resolve to
    toxic. If there are no toxic examples, the model classifies nothing as toxic.
    """
    sample = collect_labelled_sample(
        docs, labels, categories, map_text_batches(_features, "array<int>"), max_rows
    )
    features, offsets = from_list_array(sample["features"])
    provided_labels = {category: sample[category].to_numpy() for category in categories}
    weak_labels = {}
    for category in (name for name in seed_words if name not in provided_labels):
        seed_hashes = TokenizedTexts.normalised(
            [word.encode() for word in seed_words[category]]
        ).hashes()
        match_indices = np.flatnonzero(
            np.isin(features, _hash_to_feature_id(seed_hashes))
        )
        weak_labels[category] = provided_labels[categories[-1]] * np.diff(
            np.searchsorted(match_indices, offsets)
        )
    return ClassifierChain.fit(
        features, offsets, weak_labels | provided_labels, n_folds
    )


def with_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``toxicity`` struct column with the probability of each category.

    Each row is scored independently on its full text. Null or empty text gets the lowest score.
    """
    return docs.withColumn("toxicity", _toxicity_column(chain))


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose probability from the chain's final classifier is below ``threshold``."""
    return docs.filter(_toxicity_column(chain)[list(chain.links)[-1]] < lit(threshold))


def _toxicity_column(chain: ClassifierChain) -> Column:
    feature_filter = np.zeros(_FEATURE_FILTER_SIZE, bool)
    for classifier in chain.links.values():
        feature_filter[classifier.features & (_FEATURE_FILTER_SIZE - 1)] = True
    schema = ", ".join(f"`{category}` double" for category in chain.links)
    return map_text_batches(partial(_score_texts, chain, feature_filter), schema)


def _hash_to_feature_id(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_REPEAT_FLAG - 1)).astype(np.int32)


def _extract_row_features(
    texts: list[bytes], sieve: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature ID) pairs as two parallel arrays.

    ``sieve`` is an optional boolean prefilter that avoids sorting features the model does not use.
    """
    tokens = TokenizedTexts.normalised(texts)
    key_arrays = []
    row_bits = offsets_to_segment_ids(tokens.bounds) << 32
    for max_bytes in (None, *_STEM_BYTES):
        keys = row_bits | _hash_to_feature_id(tokens.hashes(max_bytes))
        keys = keys[tokens.lengths > (max_bytes or 0)]
        key_arrays.append(
            keys if sieve is None else keys[sieve[keys & (_FEATURE_FILTER_SIZE - 1)]]
        )
    unique_keys, counts = unique_counts(np.concatenate(key_arrays))
    packed_pairs = np.sort(
        np.append(unique_keys, unique_keys[counts > 1] | _REPEAT_FLAG)
    )
    return packed_pairs >> 32, packed_pairs.astype(np.int32)


def _features(texts: list[bytes]) -> pa.Array:
    row_indices, features = _extract_row_features(texts, None)
    return to_list_array(
        features, np.searchsorted(row_indices, np.arange(len(texts) + 1))
    )


def _score_texts(
    chain: ClassifierChain, sieve: np.ndarray, texts: list[bytes]
) -> pa.Array:
    probabilities = chain.predict(*_extract_row_features(texts, sieve), len(texts))
    return pa.StructArray.from_arrays(list(probabilities.T), list(chain.links))
