"""Node features and training labels for the content model. All features are language-independent."""

from __future__ import annotations

import numpy as np

from termloom.llm.dom import (
    BOILERPLATE,
    CONTENT,
    FRAME,
    HINTS,
    TAGS,
    UNLABELLED,
    Forest,
)

# Position of a node relative to a reference node. MISSING means the page has no reference node.
MISSING, BEFORE, ANCESTOR, SAME, CHILD, DEEPER, AFTER = PLACES = range(7)

LINK_DENSITY_BINS = [0.01, 0.2, 0.5, 0.8]
TEXT_LENGTH_BINS = [1, 15, 50, 150, 500]
PAGE_FRACTION_BINS = [0.02, 0.2, 0.6, 0.95]
# Score multipliers for finding a page's densest text. They apply, respectively, for each ancestor with
# a boilerplate hint, inside an element with a content keyword, and next to the headline.
HINTED_WEIGHT = 1e-4
NAMED_WEIGHT = 8.0
HEADLINE_WEIGHT = 6.0


def extract_node_features(forest: Forest) -> tuple[np.ndarray, int]:
    """Return a row of feature indices for each node, and the total number of features.

    Features cover a node's tag, keywords, text and links, and its position relative to two reference
    nodes on its page: the element with the densest text, and the headline's container.
    """
    chars = forest.below(forest.chars)
    leaf_counts = forest.below(forest.chars > 0)
    non_link_chars = forest.chars - forest.link_chars
    link_density_bin = np.digitize(
        forest.below(forest.link_chars) / np.maximum(chars, 1), LINK_DENSITY_BINS
    )
    page_fraction_bin = _bin_page_fraction(forest, forest.chars)
    has_hint = forest.hint > 0
    named_content = (forest.named_content > 0) & ~has_hint
    # Content signals from weakest to strongest: a keyword such as a class name, a <main> tag, an <article> tag.
    signals = [
        named_content,
        named_content & forest.has_tag("main", "article"),
        named_content & forest.has_tag("article"),
    ]
    node_signal = np.sum(signals, axis=0)
    path_signal = np.sum([forest.above(signal) > 0 for signal in signals], axis=0)
    page_signal = np.maximum.reduceat(node_signal, forest.roots)[forest.page]
    weight = (
        HINTED_WEIGHT ** np.minimum(forest.above(has_hint), 8)
        * NAMED_WEIGHT**path_signal
    )

    # The site name is often an <h1> too, but in the page header rather than the article header.
    is_article_header = (forest.hint == HINTS.index("header")) & (path_signal > 0)
    outside_boilerplate = (
        forest.above(
            has_hint
            & ~is_article_header
            & (page_fraction_bin < len(PAGE_FRACTION_BINS))
        )
        == 0
    )
    is_headline = forest.has_tag("h1") & (chars > 0) & outside_boilerplate
    headline = _argmax_per_page(forest, is_headline * weight)
    headline_container = _find_headline_containers(forest, headline, leaf_counts)
    rel_headline = _relative_positions(forest, headline)
    rel_container = _relative_positions(forest, headline_container)
    contains_headline = np.isin(rel_headline, (ANCESTOR, SAME))

    # The more boilerplate hints a page has, the more likely it is that the unhinted remainder is the article.
    page_hints = np.minimum(
        forest.below(has_hint & (forest.hint != HINTS.index("form")))[forest.roots], 3
    )[forest.page]
    densest = _find_densest_elements(
        forest, non_link_chars * weight, leaf_counts, rel_container
    )
    # An element with no content keyword or headline is only a section if its parent looks like the article.
    is_article = named_content | (rel_container == SAME)
    is_section = (
        ~is_article
        & ((is_article | (page_hints == 3)) & ~forest.has_tag("body", "#page"))[
            forest.parent
        ]
    )
    densest = np.where(
        (densest >= 0) & (is_section & (forest.parent >= 0))[densest],
        forest.parent[densest],
        densest,
    )
    rel_densest = _relative_positions(forest, densest)
    contains_densest = np.isin(rel_densest, (ANCESTOR, SAME))
    outside_densest = ~np.isin(rel_densest, (SAME, CHILD, DEEPER))
    # A hint on a wrapper around the densest text is a weak signal. A hint on a separate branch is a strong one.
    in_hinted_branch = forest.above(has_hint & ~contains_densest) > 0
    has_hinted_wrapper = (forest.above(has_hint)[densest] > 0)[forest.page]
    densest_fraction_bin = _bin_page_fraction(
        forest, non_link_chars * ~in_hinted_branch
    )[densest][forest.page]
    link_counts = np.minimum(forest.below(forest.links), 3)

    feature_crosses = [
        [(forest.tag, len(TAGS)), (outside_densest, 2)],
        [(forest.hint, len(HINTS)), (contains_headline, 2), (contains_densest, 2)],
        [
            (has_hint & contains_densest, 2),
            (page_fraction_bin * (has_hint & contains_densest), 5),
        ],
        [(has_hint, 2), (contains_headline, 2), (path_signal, 4)],
        [(node_signal, 4), (rel_densest, len(PLACES))],
        [
            (
                node_signal[headline_container][forest.page]
                * (rel_container != MISSING),
                4,
            ),
            (rel_container, len(PLACES)),
        ],
        [
            (in_hinted_branch, 2),
            (has_hinted_wrapper, 2),
            (path_signal, 4),
            (page_signal, 4),
        ],
        [
            (in_hinted_branch, 2),
            (has_hinted_wrapper, 2),
            (rel_densest, len(PLACES)),
            (densest_fraction_bin * ~in_hinted_branch, 5),
        ],
        [
            (in_hinted_branch, 2),
            (rel_densest, len(PLACES)),
            (rel_container, len(PLACES)),
        ],
        [
            (np.isin(rel_headline, (SAME, CHILD)), 2),
            (in_hinted_branch, 2),
            (path_signal > 0, 2),
            (page_signal > 0, 2),
        ],
        [
            (in_hinted_branch | has_hinted_wrapper, 2),
            (page_hints, 4),
            (path_signal == page_signal, 2),
        ],
        [
            (link_density_bin * (outside_densest | (link_counts > 1)), 5),
            (link_counts, 4),
        ],
        [
            (np.digitize(chars, TEXT_LENGTH_BINS) * outside_densest, 6),
            (forest.chars > 0, 2),
        ],
    ]
    columns, n_features = [], 0
    for cross in feature_crosses:
        values, cardinalities = zip(*cross)
        columns.append(n_features + np.ravel_multi_index(values, cardinalities))
        n_features += int(np.prod(cardinalities))
    return np.stack(columns, axis=1), n_features


def marked_labels(forest: Forest) -> np.ndarray:
    """Return node labels for annotated pages. Nodes with no content in their subtree are boilerplate."""
    contains_content = forest.below(forest.mark == CONTENT) > 0
    return np.where(
        forest.mark != UNLABELLED,
        forest.mark,
        np.where(contains_content, FRAME, BOILERPLATE),
    )


def semantic_labels(forest: Forest) -> np.ndarray:
    """Infer weak labels from semantic HTML tags, leaving other nodes unlabelled.

    Unhinted paragraphs and headings in a page's only article are content. Menus, footers and asides are boilerplate.
    """
    is_article = forest.has_tag("article")
    is_only_article = (
        is_article & (forest.below(is_article)[forest.roots] == 1)[forest.page]
    )
    is_article_text = (
        forest.has_tag("p", "h1", "h2", "h3") & is_only_article[forest.parent]
    )
    is_content = (forest.above(is_article_text) > 0) & (
        forest.above(forest.hint > 0) == 0
    )
    is_boilerplate = forest.has_tag("nav", "footer", "aside") & (
        forest.below(is_article) == 0
    )
    return np.where(
        is_content,
        CONTENT,
        np.where(forest.above(is_boilerplate) > 0, BOILERPLATE, UNLABELLED),
    )


def _bin_page_fraction(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Bin each subtree's fraction of the page total of ``values`` using ``PAGE_FRACTION_BINS``."""
    totals = forest.below(values)
    return np.digitize(
        totals / np.maximum(totals[forest.roots], 1)[forest.page], PAGE_FRACTION_BINS
    )


def _find_densest_elements(
    forest: Forest,
    weights: np.ndarray,
    leaf_counts: np.ndarray,
    rel_container: np.ndarray,
) -> np.ndarray:
    """Return the element on each page with the most weighted text in its own paragraphs."""
    text_nodes = np.flatnonzero(forest.chars)
    parents = forest.parent[text_nodes]
    is_paragraph = ((leaf_counts[parents] == 1) | forest.has_tag("p")[parents]) & (
        forest.parent[parents] >= 0
    )
    # A single-leaf element directly under <body>, or with its own keyword, is a page region rather than a paragraph.
    is_region = (
        (forest.named_content[parents] > 0)
        | (forest.hint[parents] > 0)
        | (forest.depth[parents] <= 2)
    )
    elements = np.where(
        is_paragraph & (forest.has_tag("p", "h1")[parents] | ~is_region),
        forest.parent[parents],
        parents,
    )
    scores = np.bincount(elements, weights[text_nodes], len(forest))
    return _argmax_per_page(
        forest,
        scores * np.where(np.isin(rel_container, (SAME, CHILD)), HEADLINE_WEIGHT, 1),
    )


def _find_headline_containers(
    forest: Forest, headlines: np.ndarray, leaf_counts: np.ndarray
) -> np.ndarray:
    """Return each headline's parent, or its grandparent if the parent is a wrapper or header."""
    parents = np.where(headlines >= 0, forest.parent[headlines], -1)
    is_wrapper = ((leaf_counts == 1) | (forest.hint == HINTS.index("header"))) & (
        forest.parent >= 0
    )
    is_wrapper &= ~forest.has_tag("article", "main")
    return np.where(
        (parents >= 0) & is_wrapper[parents], forest.parent[parents], parents
    )


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return each page's highest-scoring node (the last on ties), or -1 if no score is positive."""
    is_max = (scores == np.maximum.reduceat(scores, forest.roots)[forest.page]) & (
        scores > 0
    )
    return np.maximum.reduceat(
        np.where(is_max, np.arange(len(forest)), -1), forest.roots
    )


def _relative_positions(forest: Forest, reference_by_page: np.ndarray) -> np.ndarray:
    node = np.arange(len(forest))
    reference = reference_by_page[forest.page]
    cases = {
        MISSING: reference < 0,
        BEFORE: forest.end <= reference,
        ANCESTOR: node < reference,
        SAME: node == reference,
        CHILD: forest.parent == reference,
        DEEPER: node < forest.end[reference],
    }
    return np.select(list(cases.values()), list(cases), AFTER)
