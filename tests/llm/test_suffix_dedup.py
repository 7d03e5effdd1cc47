from __future__ import annotations

import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from counterweight.llm.difference_cover import DIFFERENCE_COVERS, SuffixSorter
from counterweight.llm.queries import read_table, repeated_strings
from counterweight.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    make_text,
    with_conflicting_columns,
)


def brute_force_suffix_dedup(texts, min_bytes):
    """Return (removed spans, retained bytes) by doc_id, removing every previously seen byte window."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], retained
    return result


def outcome(df):
    return {
        doc_id: (list(map(tuple, row.removed)), row.kept)
        for doc_id, row in collect_by_id(df).items()
    }


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("depth", [16, 37, 100, 150])
def test_sorts_suffixes_lexicographically_within_buckets(depth):
    rng = random.Random(depth)
    text = bytearray(bytes(rng.choices(b"ab\xff", k=211)) * 12)
    for position in rng.sample(range(len(text)), 15):
        text[position] = 0
    text = bytes(text)
    suffixes = np.random.default_rng(0).permutation(len(text) - depth + 1)
    bucket_offsets = np.array([0, 1, 900, len(suffixes)])
    sorted_suffixes, run_starts = SuffixSorter(text, depth).sort(
        suffixes, bucket_offsets
    )
    expected = [
        (start, window)
        for start, end in pairwise(bucket_offsets)
        for window in sorted(
            text[offset : offset + depth] for offset in suffixes[start:end]
        )
    ]
    assert [text[offset : offset + depth] for offset in sorted_suffixes] == [
        window for _, window in expected
    ]
    assert list(run_starts) == [
        i for i, row in enumerate(expected) if row != expected[i - 1]
    ]


def test_substring_deduplication_matches_brute_force(spark):
    passage = make_text("passage", 60)
    random_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    texts = [
        f"{make_text(0, 40)} {passage} {make_text(1, 40)}",
        f"{passage} {make_text(2, 30)} {passage}",
        replace_random_words(make_text(0, 40) + " " + passage, 3, 2),
        random_text,
        f"#{random_text[:99]}#",
        f"%{random_text[:100]}%",
        random_text[100:200] + random_text[300:],
        random_text[150:210],
        random_text[210:290],
        "a" * 500,
        "xyz" * 200,
        random_text,
        "short",
        "short",
        "",
        None,
        make_text("long", 30_000) + passage + make_text("long", 9_000),
    ]
    result = outcome(remove_duplicate_substrings(documents(spark, texts)))
    assert result == brute_force_suffix_dedup(dict(enumerate(texts)), 100)
    assert [result[n][0] for n in (4, 5, 6, 9)] == [
        [],
        [(1, 101)],
        [(0, 200)],
        [(1, 500)],
    ]


def test_splitting_skewed_buckets_preserves_results(spark, as_if_large):
    line = make_text("line", 12)
    texts = [
        f"{make_text(n, n % 9)} {line[: 30 + n]} {make_text(-n, 6)}" for n in range(70)
    ]
    texts += ["".join(random.Random(n).choices("ab", [9, 1], k=200)) for n in range(8)]
    result_df = remove_duplicate_substrings(
        documents(spark, texts), min_bytes=40, bucket_pieces=2
    )
    assert outcome(result_df) == brute_force_suffix_dedup(dict(enumerate(texts)), 40)


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    text = make_text(1, 50)
    rows = [
        (5, text),
        (5, text),
        (5, None),
        (None, text),
        (2**40, text),
        (-3, text[:10]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "bucket", "count", "row"
    )
    assert outcome(remove_duplicate_substrings(docs_df)) == {
        -3: ([], text[:10].encode()),
        5: ([], text.encode()),
        None: ([], text.encode()),
        2**40: ([(0, len(text.encode()))], b""),
    }


def test_handles_empty_table_and_rejects_too_small_min_bytes(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(documents(spark, []), min_bytes=8)


def test_job_counts_and_digests_match_brute_force(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    result = collect_by_id(repeated_strings(spark, small_data))
    assert len(result) == len(texts)
    for doc_id, (spans, retained) in brute_force_suffix_dedup(texts, 100).items():
        n_bytes = len((texts[doc_id] or "").encode())
        digest = hashlib.sha256(retained).hexdigest()
        assert result[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            digest,
        )
