"""HTML extraction tests. The pages defined here are synthetic and differ from the training pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from counterweight.llm.boosted_trees import BoostedTrees
from counterweight.llm.dom import DomForest
from counterweight.llm.html_extraction import (
    decode,
    extract,
    fit_extractor,
    build_weakly_labelled_examples,
    with_main_text,
)
from counterweight.llm.page_layouts import generated_page
from counterweight.llm.queries import main_texts, read_table
from counterweight.runtime import create_local_dataframe
from tests.llm.corpora import collect_by_id, make_text, with_conflicting_columns

TITLE = make_text(0, 6)
ONE = f"{make_text(1, 70)}."
TWO = "Short."
THREE = f"{make_text(3, 45)}."
ARTICLE = "\n\n".join([TITLE, ONE, TWO, THREE])
LINKS_HTML = "".join(f'<li><a href="/{n}">{make_text(n, 2)}</a>' for n in range(6))
COMMENTS_HTML = "".join(
    f"<div><b>user{n}</b><p>{make_text(n, 60)}.</p></div>" for n in range(20, 24)
)
LAYOUTS = {
    "marked": f"""<header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header>
        <div id="cookieBanner"><p>{make_text(9, 30)}.</p><button>OK</button></div>
        <main><article><h1>{TITLE}</h1><p>{ONE}<div class="ad-slot">{make_text(8, 12)}</div>
        <p>{TWO}<aside><p>{make_text(7, 40)}.</aside><p>{THREE}<footer>{make_text(6, 9)}</footer></article>
        <section class="comments"><h2>Comments</h2>{COMMENTS_HTML}</section>
        <form><p>{make_text(5, 20)}.</p><input></form></main><footer><p>{make_text(4, 50)}.</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="topMenu"><ul>{LINKS_HTML}</ul></div>
        <div class="sidebar"><div class="widget-content"><p>{make_text(9, 90)}.</p></div></div>
        <div class="post"><h1>{TITLE}</h1><div class="post-body"><p>{ONE}</p><p>{TWO}</p>
        <p>{THREE}</p></div><div class="share-bar">{make_text(8, 4)}</div></div>
        <div id="comments">{COMMENTS_HTML}</div><div class="site-footer">{make_text(7, 25)}.</div></div>""",
    "bare": f"""<div class="x1"><ul>{LINKS_HTML}</ul></div><div class="x2"><div class="x3">
        <h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div><div class="x4">{COMMENTS_HTML}</div>
        <div class="x5"><h3>More</h3><ul>{LINKS_HTML}</ul></div></div><div>{make_text(7, 12)}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><h2>{TITLE}</h2><div>{ONE}</div>
        <div>{TWO}</div><div>{THREE}</div></table><center>{make_text(7, 8)}</center>""",
    "in a form": f"""<form id="page"><nav>{LINKS_HTML}</nav><div role="main"><h1>{TITLE}</h1>
        <p>{ONE}<p>{TWO}<p>{THREE}</div><div role="contentinfo">{make_text(7, 20)}</div></form>""",
    "alone": f"<h1>{TITLE}</h1><p>{ONE}<p>{TWO}<p>{THREE}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        build_weakly_labelled_examples(create_local_dataframe(spark, [], "html string"))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a\n\t b<br>c<B>d</B> <p>e</p>f", ["a b cd", "e", "f"]),
        ("<p>&amp;lt; &#233;&#x1F600;&nbsp;&copy 1 < 2", ["&lt; é😀 © 1 < 2"]),
        (
            '<script>x="</p><p>"</script><style>p{}</STYLE><!-- <p>x --><title>x</title>a',
            ["a"],
        ),
        ("<p title='>' data-x=\"<p>\">a</div></span><li>b<li>c", ["a", "b", "c"]),
        (
            'a<i hidden>x<i>x</i>x</i>b<div style="display: none"><p>x</div>c',
            ["ab", "c"],
        ),
        ("<p>a<button>x</button><select><option>x</select><svg/>b<script>x", ["ab"]),
        ("a<!-- never closed", ["a"]),
        (f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_malformed_html_into_text_blocks(page, blocks):
    assert [text for text in DomForest.parse([page.encode()]).texts if text] == blocks


def test_decode_returns_highest_scoring_consistent_labelling():
    forest = DomForest.parse(
        [b"<div><p>a</p><p>b</p></div><div></div><div>c<p>d</div>"]
    )
    nodes = range(len(forest.parents))

    def is_consistent(selected):
        parents = {forest.parents[node] for node in nodes if selected[node]} - {-1}
        return parents == {
            node for node in nodes if selected[node] and not forest.texts[node]
        }

    candidates = np.array(
        list(filter(is_consistent, product([False, True], repeat=len(nodes))))
    )
    for log_odds in np.random.default_rng(0).normal(size=(300, len(nodes))):
        assert (
            decode(forest, log_odds)
            == candidates[(candidates @ log_odds).argmax()].tolist()
        )


def test_boosted_trees_learn_circular_decision_boundary():
    points = np.random.default_rng(0).normal(size=(6000, 3))
    labels = np.hypot(points[:, 0], points[:, 2]) < 1.2
    trees = BoostedTrees.fit(points[:4000], labels[:4000])
    assert ((trees.log_odds(points[4000:]) > 0) == labels[4000:]).mean() > 0.97


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(model, layout):
    assert extract(model, [LAYOUTS[layout].encode()]) == [ARTICLE]


def test_accuracy_on_held_out_generated_pages(model):
    pages, expected = zip(*map(generated_page, range(10_000, 10_400)))
    actual = extract(model, [page.encode() for page in pages])
    assert (
        np.mean(
            [text == expected_text for text, expected_text in zip(actual, expected)]
        )
        > 0.9
    )


def test_handles_edge_case_pages_and_conflicting_columns(spark, model):
    long_html = "".join(f"<p>{make_text(n, 20)}." for n in range(5000))
    cases = {
        None: "",
        "": "",
        "<<<>": None,
        f"<nav>{LINKS_HTML}</nav><footer>{ONE}</footer>": "",
        "<div>" * 5000 + LAYOUTS["marked"]: ARTICLE,
        f"<article>{long_html}</article>": long_html[3:].replace("<p>", "\n\n"),
    }
    pages_df = create_local_dataframe(
        spark, [(page,) for page in cases] * 2, "html string"
    )
    rows = with_main_text(
        with_conflicting_columns(pages_df, "text", "main_text"), model
    ).collect()
    assert len(rows) == 2 * len(cases)
    assert all(
        cases[row.html] in (None, row.text) and row.text is not None for row in rows
    )
    assert with_main_text(pages_df.limit(0), model).count() == 0


def test_job_extracts_text_blocks_of_every_article(spark, medium_data):
    result = collect_by_id(main_texts(spark, medium_data), "page_id")
    for page in read_table(spark, medium_data, "pages").collect():
        article = (
            re.search("<article>(.*)</article>|$", page.html or "", re.DOTALL)[1] or ""
        )
        blocks = [re.sub("<.*?>", "", block) for block in article.split("<p>")]
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert result[page.page_id] == (page.page_id, page.url, text, len(text))
