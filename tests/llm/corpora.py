"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random

from counterweight.runtime import create_local_dataframe

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouäé"]


def words(seed, count):
    """Generate random synthetic words. Different seeds give unrelated sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, count):
    return " ".join(words(seed, count))


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(f"e{seed}", n_edits)
    ):
        tokens[index] = f"{word}x"
    return " ".join(tokens)


def documents(spark, texts, partitions=3):
    """Create a DataFrame from strings (with ids assigned from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)


def with_conflicting_columns(df, *names):
    """Add string columns that collide with an operator's internal names, plus a dotted name."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in (*names, "odd.name")])


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
