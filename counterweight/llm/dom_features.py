"""Extract features for each DOM node from its subtree, attributes, ancestors and siblings."""

from __future__ import annotations

import numpy as np

from counterweight.llm.dom import HEADING_TAGS, HINT_KEYWORDS, TEXT_TAG, DomForest

MAIN_HINT, _COMMENTS = (
    1 << list(HINT_KEYWORDS).index(category) for category in ("main", "comments")
)
_TAG_GROUPS = (
    {TEXT_TAG},
    {"p", "pre", "blockquote"},
    {"h1"},
    {"h2"},
    HEADING_TAGS - {"h1", "h2"},
    {"li", "dt", "dd", "ul", "ol", "dl"},
    {"table", "tr", "td", "th"},
    {"article"},
    {"main"},
)
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS, 1) for tag in tags
}


class TreeAggregator:
    """Vectorised sums and maxima over the trees of a forest. Each page's root is its own parent."""

    def __init__(self, forest: DomForest):
        ends = list(range(1, len(forest.parents) + 1))
        for node, parent in reversed(list(enumerate(forest.parents))):
            if parent >= 0 and ends[parent] < ends[node]:
                ends[parent] = ends[node]
        parents = np.array(forest.parents)
        self.nodes = np.arange(len(ends))
        self.ends = np.array(ends)
        self.parents = np.where(parents < 0, self.nodes, parents)
        self.pages = np.cumsum(parents < 0) - 1
        self.roots = np.flatnonzero(parents < 0)[self.pages]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values)[:-1])

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parents, values * (self.parents != self.nodes), len(self.nodes)
        )

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the argmax of ``values`` within its page (the first on ties)."""
        return np.lexsort((-values, self.pages))[self.roots]

    def holds(self, targets: np.ndarray) -> np.ndarray:
        """Return whether each node is, or is an ancestor of, the corresponding target node."""
        return (self.nodes <= targets) & (targets < self.ends)


def extract_node_features(forest: DomForest, trees: TreeAggregator) -> np.ndarray:
    """Return the feature matrix, with one row per node."""
    nodes = trees.nodes
    parents = trees.parents
    roots = trees.roots
    tag_groups = np.array([_TAG_TO_GROUP.get(tag, 0) for tag in forest.tags])
    hints = np.array(forest.hints)
    ones = np.ones(len(nodes), np.int64)
    node_chars = np.array([len(text) for text in forest.texts])
    node_link_chars = np.array(forest.link_chars)
    chars = trees.below(node_chars)
    blocks = trees.below(node_chars > 0)
    depth = trees.above(ones)
    link_density = trees.below(node_link_chars) / np.maximum(chars, 1)
    n_punctuation = trees.below(
        np.array([text.count(".") + text.count(",") for text in forest.texts])
    )

    is_title, is_article, is_main = (
        tag_groups == _TAG_TO_GROUP[t] for t in ("h1", "article", "main")
    )
    # An element enclosing the marked-up main content is a wrapper regardless of its hints, unless
    # it is a page section with content of its own, such as a teaser or a comment.
    text_fraction = chars / np.maximum(chars[roots], 1)
    spans_page = (trees.below(is_title | is_main) > 0) | (text_fraction > 0.5) & (
        hints & _COMMENTS == 0
    )
    is_wrapper = spans_page & (trees.below(hints == MAIN_HINT) > 0)
    is_boilerplate = (hints > MAIN_HINT) & ~is_wrapper
    boilerplate_depth = trees.above(is_boilerplate)
    main_depth = trees.above(hints == MAIN_HINT)
    # The content node is the element with the most body text directly in it or in its paragraphs.
    body_chars = trees.over_children(
        (node_chars - node_link_chars) * (boilerplate_depth == 0)
    )
    is_paragraph = trees.ends - nodes == 2
    direct_chars = body_chars * ~is_paragraph + trees.over_children(
        body_chars * is_paragraph
    )
    content_node = trees.best_of_page(direct_chars)
    # The title is the top-scoring h1 or h2: outside boilerplate, in main content, near most text.
    title_score = 1 + 8 * (boilerplate_depth == 0) + 4 * (main_depth > 0) + is_title
    is_heading = is_title | (tag_groups == _TAG_TO_GROUP["h2"])
    title_node = trees.best_of_page(
        is_heading
        * (title_score + 2 * direct_chars[parents] / (direct_chars[content_node] + 1))
    )

    n_children = trees.over_children(ones)
    next_sibling = np.minimum(trees.ends, len(nodes) - 1)
    has_next = trees.ends < trees.ends[parents]
    same_as_next = (
        has_next
        & (tag_groups[next_sibling] == tag_groups)
        & (blocks[next_sibling] == blocks)
    )
    is_repeated = same_as_next | (
        np.bincount(next_sibling, same_as_next, len(nodes)) > 0
    )
    chars_before = np.cumsum(node_chars) - node_chars
    next_block = np.minimum.accumulate(
        np.where(node_chars > 0, nodes, nodes[-1])[::-1]
    )[::-1]
    first_block_group = tag_groups[parents[next_block]]
    subtree_features = [
        chars,
        blocks,
        chars / np.maximum(blocks, 1),
        chars / (trees.ends - nodes),
        text_fraction,
        link_density,
        n_punctuation / np.maximum(chars, 1),
        trees.below(node_chars * (boilerplate_depth == 0)) / np.maximum(chars, 1),
    ]
    attribute_features = [
        tag_groups,
        tag_groups[parents],
        *[hints >> bit & 1 for bit in range(len(HINT_KEYWORDS))],
        boilerplate_depth,
        main_depth,
        trees.above(is_boilerplate * hints),
        trees.above(is_boilerplate & (trees.below(is_title) == 0)),
        trees.above(is_boilerplate & (main_depth == 0)),
        trees.above(is_article | is_main),
        np.where(
            trees.below((hints == MAIN_HINT) & (boilerplate_depth == 0))[roots],
            main_depth,
            -1,
        ),
        np.where(
            trees.below(is_article & (boilerplate_depth == 0))[roots],
            trees.above(is_article),
            -1,
        ),
    ]
    sibling_features = [
        n_children,
        n_children[parents],
        chars / np.maximum(chars[parents], 1),
        link_density[parents],
        link_density[parents[parents]],
        np.where(has_next, link_density[next_sibling], -1),
        trees.above(
            is_repeated & (blocks > 1) & (tag_groups != _TAG_TO_GROUP["table"])
        ),
        trees.above(link_density > 0.5),
        trees.over_children(tag_groups == 0)[parents]
        / np.maximum(n_children[parents], 1),
        *[
            first_block_group[ancestor]
            for ancestor in (nodes, parents, parents[parents])
        ],
    ]
    position_features = [
        depth,
        (chars_before - chars_before[roots]) / np.maximum(chars[roots], 1),
    ]
    for ref_node in (title_node, content_node):
        lca_depth = trees.above(trees.holds(ref_node))
        position_features += [
            depth[ref_node] - lca_depth,
            depth - lca_depth,
            nodes >= ref_node,
        ]
    return np.array(
        [
            *subtree_features,
            *attribute_features,
            *sibling_features,
            *position_features,
            tag_groups[title_node],
        ],
        np.float32,
    ).T
