"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text. Classifying nodes independently
could keep a paragraph inside a discarded comment section, so labels are decoded jointly over the
tree. The result is the most likely labelling in which every selected node has a selected parent
and every selected element has a selected child.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from counterweight.llm.arrays import from_list_array
from counterweight.llm.batches import map_text_batches
from counterweight.llm.boosted_trees import BoostedTrees
from counterweight.llm.dom import DomForest
from counterweight.llm.dom_features import (
    MAIN_HINT,
    TreeAggregator,
    extract_node_features,
)
from counterweight.llm.page_layouts import generated_page
from counterweight.llm.tables import hash_sample, materialize

_BLOCK_SEPARATOR = "\n\n"


def build_weakly_labelled_examples(
    pages: DataFrame, max_pages: int = 300, n_generated: int = 2000
) -> DataFrame:
    """Build ``html`` and ``main_text`` training examples from an unlabelled crawl.

    Within a hash sample of ``max_pages`` pages, those with a single ``article`` element are
    labelled with its text. ``n_generated`` synthetic pages cover layouts without such markup.
    """

    def generate_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = map(generated_page, batch["id"].to_pylist())
            yield pa.record_batch(list(map(list, zip(*pairs))), ["html", "main_text"])

    sample = hash_sample(pages.select("html"), "html", max_pages)
    labelled = sample.withColumn(
        "main_text", map_text_batches(_extract_article_texts, "string", name="html")
    )
    seeds = pages.sparkSession.range(n_generated)
    generated = seeds.mapInArrow(generate_pages, labelled.schema)
    return materialize(
        labelled.filter("main_text != ''").union(generated), "page-examples"
    )


def fit_extractor(
    examples: DataFrame, max_pages: int = 2500, nodes_per_page: int = 150
) -> BoostedTrees:
    """Fit on a hash sample of ``max_pages`` examples, using up to ``nodes_per_page`` nodes each.

    ``examples`` has ``html`` and ``main_text`` columns, with text blocks separated by a blank line.
    """
    sample_nodes = partial(_sample_labelled_nodes, nodes_per_page)
    sample = hash_sample(
        examples.select("html", "main_text").dropna(), "html", max_pages
    )
    nodes = map_text_batches(
        sample_nodes, "array<array<float>>", col("main_text"), name="html"
    )
    table = (
        sample.select(xxhash64("html"), nodes)
        .toDF("key", "nodes")
        .toArrow()
        .sort_by("key")
    )
    if not table.num_rows:
        raise ValueError("There are no examples to fit on")
    values, offsets = from_list_array(table["nodes"].combine_chunks().flatten())
    matrix = values.reshape(len(offsets) - 1, -1)
    return BoostedTrees.fit(matrix[:, :-1], matrix[:, -1])


def with_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column of the selected ``html`` blocks in page order, joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    Each row is processed independently on its full page, with no limit on length or nesting depth.
    Null pages and pages without main text produce an empty string.
    """
    return pages.withColumn(
        "text", map_text_batches(partial(extract, model), "string", name="html")
    )


def extract(model: BoostedTrees, pages: list[bytes]) -> list[str]:
    """Return the main text of each page."""
    forest = DomForest.parse(pages)
    trees = TreeAggregator(forest)
    return _join_text_blocks(
        forest,
        trees,
        decode(forest, model.log_odds(extract_node_features(forest, trees))),
    )


def decode(forest: DomForest, log_odds: np.ndarray) -> list[bool]:
    """Select the tree-consistent set of nodes with the highest total log-odds. Ties drop a node."""
    scores = log_odds.tolist()
    parents = forest.parents
    best_child = [-1] * len(scores)
    best_child_score = [-np.inf] * len(scores)
    for node in reversed(range(len(scores))):
        if not forest.texts[node]:
            scores[node] += min(best_child_score[node], 0.0)
        if (parent := parents[node]) >= 0:
            scores[parent] += max(scores[node], 0.0)
            if scores[node] >= best_child_score[parent]:
                best_child[parent], best_child_score[parent] = node, scores[node]
    selected = []
    for node, parent in enumerate(parents):
        is_best_child = parent >= 0 and best_child[parent] == node
        selected.append(
            (parent < 0 or selected[parent]) and (scores[node] > 0 or is_best_child)
        )
    return selected


def _join_text_blocks(
    forest: DomForest, trees: TreeAggregator, selected: Iterable[bool]
) -> list[str]:
    blocks = [[] for _ in range(trees.pages[-1] + 1)]
    for page, text, is_selected in zip(trees.pages.tolist(), forest.texts, selected):
        if is_selected and text:
            blocks[page].append(text)
    return [_BLOCK_SEPARATOR.join(page_blocks) for page_blocks in blocks]


def _extract_article_texts(pages: list[bytes]) -> list[str]:
    """Return the text of each page's only ``article``, excluding elements with boilerplate hints."""
    forest = DomForest.parse(pages)
    trees = TreeAggregator(forest)
    tags = np.array(forest.tags)
    is_boilerplate = (np.array(forest.hints) > MAIN_HINT) & (
        trees.below(tags == "h1") == 0
    )
    is_content = trees.above(is_boilerplate) == 0
    is_article = is_content & (tags == "article")
    has_single_article = trees.below(is_article)[trees.roots] == 1
    return _join_text_blocks(
        forest, trees, has_single_article & is_content & (trees.above(is_article) > 0)
    )


def _sample_labelled_nodes(
    limit: int, pages: list[bytes], main_texts: list[str]
) -> list[list]:
    """Sample up to ``limit`` evenly spaced nodes per page, as feature rows with the label last."""
    forest = DomForest.parse(pages)
    trees = TreeAggregator(forest)
    main_blocks = [set(text.split(_BLOCK_SEPARATOR)) - {""} for text in main_texts]
    is_main = np.array(
        [text in main_blocks[page] for page, text in zip(trees.pages, forest.texts)]
    )
    rows = np.column_stack(
        [extract_node_features(forest, trees), trees.below(is_main) > 0]
    )
    return [
        list(
            page_rows[
                np.linspace(0, len(page_rows) - 1, min(len(page_rows), limit))
                .round()
                .astype(int)
            ]
        )
        for page_rows in np.split(rows, np.unique(trees.roots)[1:])
    ]
