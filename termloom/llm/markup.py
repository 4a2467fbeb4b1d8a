"""A lenient HTML tokenizer for tags, attributes and text. Accepts any input, including malformed HTML."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
# Void elements that separate the surrounding text.
BREAK_TAGS = frozenset({"br", "hr"})
# Elements whose content is markup that browsers don't render as text.
INVISIBLE_TAGS = frozenset(
    {
        "audio",
        "canvas",
        "datalist",
        "iframe",
        "noscript",
        "object",
        "svg",
        "template",
        "video",
    }
)
# Raw text elements: nothing before the end tag is parsed as markup.
RAW_TAGS = ("script", "style", "textarea", "title")

_RAW = "|".join(
    rf"{name}(?=[\s>])(?![^<>]*/>).*?(?:</{name}[^>]*>?|\Z)" for name in RAW_TAGS
)
_TAG = r"""(/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|{_RAW}|{_TAG})",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def tokenize_html(
    html: str,
) -> Iterator[tuple[str, str | None, str | None, str | None]]:
    """Split HTML into ``(raw_text, slash, tag_name, attribute_text)`` tuples: a text span and the tag after it.

    ``slash`` is ``/`` for end tags and empty for start tags. The three tag fields are None after the last
    text span, and for comments, declarations and raw text elements.
    """
    parts = iter([*_MARKUP.split(html), None, None, None])
    return zip(parts, parts, parts, parts)


def parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = _ATTRIBUTE.findall(text)
    return {
        name.lower(): decode(double or single or unquoted)
        for name, double, single, unquoted in reversed(matches)
    }


def decode(text: str) -> str:
    """Decode HTML character references in ``text``."""
    try:
        return unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's integer string conversion limit.
        return unescape(re.sub("&#[0-9]{100,};?", "�", text))


def collapse_whitespace(text: str) -> str:
    return " ".join(text.split())
