from __future__ import annotations

import random
import re

import pytest

from counterweight.llm.license_scan import with_licenses
from counterweight.llm.license_templates import NOTICE_TEMPLATES, Template
from counterweight.llm.queries import license_labels
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
    words,
)

LICENSE_PHRASES = {
    "mit": b"under the mit license".split(),
    "apache-2": b"apache license version 2".split(),
    "cc-by-nc": b"cc by nc".split(),
}


def test_job_finds_all_license_phrase_occurrences(spark, tmp_path):
    fragments = [
        "Under the",
        "MIT",
        "mit_License",
        "Apache License,",
        "Version 2.0",
        "CC BY",
        "nc",
    ]
    fragments += ["cc-by-nc", "é", "nc—", "\n", "version 20"]
    texts = [" ".join(random.Random(n).choices(fragments, k=n)) for n in range(150)] + [
        None,
        "...",
    ]
    texts += [
        "cc by",
        "nc",
        f"{make_text(1, 30_000)} under the MIT license",
        "cc by nc " * 500,
    ]
    documents(spark, texts, 1).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_by_id(license_labels(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        tokens = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = {
            offset: label
            for label, phrase in LICENSE_PHRASES.items()
            for offset in range(len(tokens))
            if tokens[offset : offset + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        offset_bounds = min(matches, default=None), max(matches, default=None)
        expected = (
            doc_id,
            len(tokens),
            len(matches),
            *offset_bounds,
            labels,
            labels,
            float(bool(matches)),
        )
        assert result[doc_id] == expected


def test_matches_edited_notices_across_alignment_diagonals(spark, as_if_large):
    notice = words("notice", 40)
    edited = (
        notice[:9]
        + ["added", "words"]
        + notice[9:20]
        + notice[23:31]
        + ["x"]
        + notice[32:]
    )
    swapped = notice[20:] + notice[:20]
    token_lists = [
        [*words(1, 7), *edited, *words(2, 7)],
        notice[:25],
        swapped,
        notice * 2,
    ]
    docs_df = documents(spark, [" ".join(tokens) for tokens in token_lists])
    result = collect_by_id(
        with_licenses(docs_df, [Template("own", " ".join(notice), 0.8)])
    )
    assert [result[n].licenses for n in range(4)] == [
        [(7, 46, 0, "own", 0.9)],
        [],
        [],
        [(0, 40, 0, "own", 1.0), (40, 80, 0, "own", 1.0)],
    ]


def test_each_notice_matches_only_its_own_label(spark):
    docs_df = documents(
        spark,
        [
            f"{make_text(1, 9)}\n# {notice.text}.\n{make_text(2, 9)}"
            for notice in NOTICE_TEMPLATES
        ],
    )
    result = collect_by_id(with_licenses(docs_df))
    for doc_id, notice in enumerate(NOTICE_TEMPLATES):
        assert {span.label for span in result[doc_id].licenses} == {notice.label}


def test_handles_edge_case_rows_conflicting_columns_and_invalid_templates(spark):
    rows = [
        (1, "CC BY-NC"),
        (1, "CC BY-NC"),
        (1, "none"),
        (None, "cc by nc"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "licenses", "voted", "spans", "fields"
    )
    result = with_licenses(docs_df).collect()
    counts = sorted((row.n_words, len(row.licenses)) for row in result)
    assert counts == [(0, 0), (1, 0), *[(3, 1)] * 3]
    assert {(row.voted, row.spans, row.fields) for row in result} == {("mine",) * 3}
    assert with_licenses(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="fewer than 3 words"):
        with_licenses(docs_df, [Template("short", "two words")])
