"""Array-based DOM trees and node attributes for a batch of pages.

Nodes are block elements, form controls, and text leaves between them. Other inline markup adds no
nodes, so a sentence is kept or dropped as a whole. Nodes are indexed in document order (preorder):
the subtree of node i is the range ``[i, end[i])``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np

from termloom.llm.markup import (
    BLOCK_TAGS,
    BREAK_TAGS,
    INVISIBLE_TAGS,
    parse_attributes,
    decode,
    collapse_whitespace,
    tokenize_html,
)
from termloom.llm.words import lengths_to_offsets

# Node labels. A FRAME node contains both main content and boilerplate.
UNLABELLED = -1
FRAME = 0
CONTENT = 1
BOILERPLATE = 2
# In a labelled page, this attribute marks the article, and any boilerplate inside it.
LABEL_ATTRIBUTE = "data-label"
LABELS = {"content": CONTENT, "boilerplate": BOILERPLATE}

# Keywords in tag names, classes, ids and roles that suggest boilerplate, grouped by hint category.
HINT_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsense adslot sponsor sponsored promo promotion",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog overlay disclaimer paywall notification",
    "form": "form button label select search login signup subscribe subscription newsletter",
    "related": "related recommended share sharing social tags teaser teasers trending popular",
    "sidebar": "aside sidebar side widget widgets rail complementary",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "footer": "footer foot copyright legal colophon contentinfo",
    "header": "header masthead banner topbar logo",
    "hidden": "",
}
CONTENT_WORDS = frozenset(
    "article main content post entry story body text prose".split()
)
# Class prefixes that describe a state or a topic, as in "has-sidebar" or "tag-social".
MODIFIER_WORDS = frozenset("has with without no is tag category".split())
# Position prefixes and container suffixes that can be attached to a hint keyword, as in "topnav" or "adbox".
PLACE_WORDS = "top|bottom|left|right|main|site|page|post|user|inline"
SHAPE_WORDS = "area|banner|bar|block|box|buttons|container|links|list|panel|posts|section|slot|unit|wrap|wrapper"

HINTS = ["none", *HINT_WORDS]
CONTROL_TAGS = frozenset({"button", "label", "select"})
TAGS = ["#page", "#text", "#inline", *sorted(BLOCK_TAGS | CONTROL_TAGS)]
# Open elements that each start tag implicitly closes. Any other block tag closes a paragraph.
CLOSED_BY = {
    "li": {"p", "li"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

_TAG_IDS = {tag: index for index, tag in enumerate(TAGS)}
_HINT_IDS = {
    word: HINTS.index(hint)
    for hint, words in HINT_WORDS.items()
    for word in words.split()
}
_HINT_PATTERN = re.compile(
    f"(?:{PLACE_WORDS})?({'|'.join(_HINT_IDS)})(?:{SHAPE_WORDS})?"
)
_PAGE, _TEXT, _INLINE = range(3)
_INLINE_HINTS = (HINTS.index("advert"), HINTS.index("hidden"))
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HINT_ATTRIBUTE_PATTERN = re.compile("class|hidden|style", re.IGNORECASE)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Forest:
    """The DOM trees of a batch of pages. Each attribute below is an array with one entry per node.

    Attributes:
        parent: The parent's index; -1 for the root of a page.
        tag: An index into ``TAGS``.
        hint: An index into ``HINTS``.
        named_content: Whether the tag name, class, id or role contains a word from ``CONTENT_WORDS``.
        mark: The annotated label of the node or its nearest annotated ancestor, if any.
        chars: The number of characters in a text leaf.
        link_chars: The number of those characters that are inside links.
        links: The number of the leaf's text fragments that are inside links.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        builder = _ForestBuilder()
        for html in pages:
            builder.add_page(html)
        parent, tag, hint, named_content, label = (
            np.array(builder.nodes, np.int64).reshape(-1, 5).T
        )
        end = np.array(builder.ends, np.int64)
        # Collapse plain divs that are the only child of another: they add no signal, and long chains would dominate.
        is_plain_div = (tag == _TAG_IDS["div"]) & (hint == 0) & (named_content == 0)
        keep_mask = ~(
            is_plain_div
            & is_plain_div[parent]
            & (parent == np.arange(len(parent)) - 1)
            & (end == end[parent])
        )
        new_index = lengths_to_offsets(keep_mask)
        self.parent = new_index[parent[keep_mask] + 1] - 1
        self.end = new_index[end[keep_mask]]
        self.tag = tag[keep_mask]
        self.hint = hint[keep_mask]
        self.named_content = named_content[keep_mask]
        self.mark = np.maximum.reduceat(label, np.flatnonzero(keep_mask))
        self.depth = self.above(self.parent >= 0)
        self.roots = np.flatnonzero(self.parent < 0)
        self.page = np.cumsum(self.parent < 0) - 1
        self._pieces = builder.pieces
        self._leaves = new_index[np.array(builder.leaves, np.int64)]
        lengths = np.fromiter(map(len, self._pieces), np.int64)
        self.chars = np.bincount(self._leaves, lengths, len(self)).astype(np.int64)
        self.link_chars = np.bincount(
            self._leaves, lengths * builder.linked, len(self)
        ).astype(np.int64)
        self.links = np.bincount(self._leaves, builder.linked, len(self)).astype(
            np.int64
        )

    def __len__(self) -> int:
        return len(self.parent)

    def has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self.tag, [_TAG_IDS[tag] for tag in tags])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes on the path from the root to each node, inclusive."""
        return np.cumsum(
            flags - np.bincount(self.end[flags], minlength=len(self) + 1)[:-1]
        )

    def texts(self, keep_mask: np.ndarray) -> list[str]:
        """Return the text of each page's selected leaves, in document order with whitespace collapsed."""
        fragments = [
            fragment if keep else " "
            for fragment, keep in zip(self._pieces, keep_mask[self._leaves].tolist())
        ]
        bounds = np.searchsorted(self._leaves, [*self.roots, len(self)]).tolist()
        return [
            collapse_whitespace("".join(fragments[start:stop]))
            for start, stop in pairwise(bounds)
        ]


class _ForestBuilder:
    """Builds trees without recursion. Unmatched end tags are ignored, and missing end tags are inferred."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, ...]] = []
        self.ends: list[int] = []
        self.pieces: list[str] = []
        self.leaves: list[int] = []
        self.linked: list[bool] = []
        self._open: list[tuple[str, int, int]] = []
        self._open_names: Counter[str] = Counter()

    def add_page(self, html: str) -> None:
        self._push("#page", _PAGE, 0, False, UNLABELLED)
        leaf = None
        separator = ""
        link_depth = 0
        invisible_tag = None
        invisible_depth = 0
        for text, closing, name, attribute_text in tokenize_html(html):
            if text and not invisible_tag:
                if text.isspace():
                    separator = " "
                else:
                    if leaf is None:
                        leaf = self._add(_TEXT, 0, False, UNLABELLED)
                    self.pieces.append(separator + decode(text))
                    self.leaves.append(leaf)
                    self.linked.append(link_depth > 0)
                    separator = ""
            if not name:
                continue
            name = name.lower()
            if invisible_tag:
                if name == invisible_tag:
                    invisible_depth += -1 if closing else 1
                    invisible_tag = invisible_tag if invisible_depth else None
            elif name in BLOCK_TAGS:
                self._end(name) if closing else self._start(name, attribute_text)
                leaf, separator = None, " "
                link_depth = link_depth if link_depth <= len(self._open) else 0
            elif name == "a":
                link_depth = (
                    0
                    if closing or "href" not in attribute_text.lower()
                    else len(self._open)
                )
            elif name in BREAK_TAGS:
                separator = " "
            elif name in INVISIBLE_TAGS:
                if not closing and not attribute_text.endswith("/"):
                    invisible_tag, invisible_depth = name, 1
            elif (
                self._open_names[name]
                or not closing
                and _is_removable_inline(name, attribute_text)
            ):
                (
                    self._end(name)
                    if closing
                    else self._push(name, *_classify_element(name, attribute_text))
                )
                leaf = None
        while self._open:
            self._pop()

    def _start(self, name: str, attribute_text: str) -> None:
        tags_to_close = CLOSED_BY.get(name, ("p",))
        while self._open[-1][0] in tags_to_close:
            self._pop()
        self._push(name, *_classify_element(name, attribute_text))

    def _end(self, name: str) -> None:
        if self._open_names[name]:
            while self._pop() != name:
                pass

    def _add(self, tag: int, hint: int, named_content: bool, label: int) -> int:
        _, parent, parent_label = self._open[-1] if self._open else ("", -1, UNLABELLED)
        self.nodes.append(
            (parent, tag, hint, named_content, parent_label if label < 0 else label)
        )
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1

    def _push(self, name: str, *node_fields: int) -> None:
        node = self._add(*node_fields)
        self._open.append((name, node, self.nodes[node][-1]))
        self._open_names[name] += 1

    def _pop(self) -> str:
        name, node, _ = self._open.pop()
        self._open_names[name] -= 1
        self.ends[node] = len(self.nodes)
        return name


def _is_removable_inline(name: str, attribute_text: str) -> bool:
    """Return whether an inline element may be dropped from the middle of a sentence."""
    if name in CONTROL_TAGS:
        return True
    may_have_hint = name in ("span", "ins", "small") and _HINT_ATTRIBUTE_PATTERN.search(
        attribute_text
    )
    return (
        bool(may_have_hint)
        and _classify_element(name, attribute_text)[1] in _INLINE_HINTS
    )


@lru_cache(maxsize=4096)
def _classify_element(name: str, attribute_text: str) -> tuple[int, int, bool, int]:
    """Return an element's tag id, hint id, content keyword flag and annotated label."""
    attributes = parse_attributes(attribute_text)
    identifiers = " ".join(
        [name, *(attributes.get(key, "") for key in ("class", "id", "role"))]
    )
    words = []
    # Skip identifiers on <body>, since they describe the whole page.
    for identifier in () if name == "body" else identifiers.split():
        parts = [part.lower() for part in _NAME_PART.findall(identifier)]
        words += parts if MODIFIER_WORDS.isdisjoint(parts[:-1]) else []
    # aria-label is free text, often a headline, so it only counts if the entire value matches a hint.
    hint_matches = map(
        _HINT_PATTERN.fullmatch,
        [*words, attributes.get("aria-label", "").lower().replace(" ", "")],
    )
    hint = min((_HINT_IDS[match[1]] for match in hint_matches if match), default=0)
    if "hidden" in attributes or _INVISIBLE_STYLE.search(attributes.get("style", "")):
        hint = HINTS.index("hidden")
    label = LABELS.get(attributes.get(LABEL_ATTRIBUTE), UNLABELLED)
    return _TAG_IDS.get(name, _INLINE), hint, not CONTENT_WORDS.isdisjoint(words), label
