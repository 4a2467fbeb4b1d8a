"""Parse archived HTTP responses: read headers, decode the body, and extract page text and links."""

from __future__ import annotations

import codecs
import re
import zlib
from dataclasses import dataclass, field

from termloom.llm.markup import (
    BLOCK_TAGS,
    BREAK_TAGS,
    INVISIBLE_TAGS,
    parse_attributes,
    decode,
    collapse_whitespace,
    tokenize_html,
)
from termloom.llm.warc import Fields, fields_to_dict, parse_fields

HTML_TYPES = ("text/html", "application/xhtml+xml")
# A body that decompresses beyond this size is treated as a decompression bomb and reported.
MAX_INFLATED_BYTES = 2**27
# The zlib wbits values to try for each content encoding.
ZLIB_FORMATS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}
BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers treat these charset labels as Windows-1252.
WESTERN_LABELS = ("ascii", "us-ascii", "iso-8859-1", "latin1")
# The URL attribute of each tag that links are extracted from.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_TITLE = re.compile(r"<title(?:\s[^<>]*)?>([^<]*)", re.IGNORECASE)


@dataclass
class Response:
    """A parsed HTTP response. ``text`` is None if the body is not text, or is unreadable (see ``problem``)."""

    payload: bytes
    status: int | None = None
    headers: Fields = field(default_factory=list)
    media_type: str | None = None
    text: str | None = None
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)
    problem: str | None = None


def parse_response(block: bytes) -> Response:
    """Parse the content block of a WARC response record. Accepts arbitrary bytes."""
    if not block.startswith(b"HTTP/"):
        return Response(block, problem="not an HTTP response")
    header_bytes, payload = [*_HEAD_END.split(block, maxsplit=1), b""][:2]
    header_text = header_bytes.decode("latin-1")
    status_match = _STATUS.match(header_text)
    response = Response(
        payload,
        int(status_match[1]) if status_match else None,
        parse_fields(header_text),
    )
    headers = fields_to_dict(response.headers)
    content_type = headers.get("content-type", "")
    response.media_type = content_type.partition(";")[0].strip().lower() or None
    try:
        body = (
            _decode_chunked(payload)
            if "chunked" in headers.get("transfer-encoding", "").lower()
            else payload
        )
        body = _decompress_body(body, headers.get("content-encoding", "").lower())
    except ValueError as error:
        response.problem = str(error)
        return response
    if (
        response.media_type in HTML_TYPES
        or not response.media_type
        and body[:1024].lstrip().startswith(b"<")
    ):
        _parse_html_page(
            _decode_text(body, f"{content_type} {body[:1024].decode('latin-1')}"),
            response,
        )
    elif response.media_type == "text/plain":
        response.text = _decode_text(body, content_type)
    return response


def _parse_html_page(html: str, response: Response) -> None:
    """Populate ``response`` with the page's title, metadata, links and visible text, one line per block."""
    lines, fragments, hidden_depth = [], [], 0
    for text, closing, tag, attribute_text in tokenize_html(html):
        if text and not hidden_depth:
            fragments.append(decode(text))
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            if fragments:
                lines.append(collapse_whitespace("".join(fragments)))
                fragments = []
            continue
        if tag in INVISIBLE_TAGS and not attribute_text.endswith("/"):
            hidden_depth = max(hidden_depth + (-1 if closing else 1), 0)
        if closing:
            continue
        if tag == "meta":
            response.metas.append(parse_attributes(attribute_text))
        elif tag in LINK_ATTRIBUTES and (
            url := parse_attributes(attribute_text).get(LINK_ATTRIBUTES[tag])
        ):
            response.links.append({"tag": tag, "url": url})
    response.text = "\n".join(
        filter(None, [*lines, collapse_whitespace("".join(fragments))])
    )
    if title_match := _TITLE.search(html):
        response.title = collapse_whitespace(decode(title_match[1]))


def _decode_chunked(payload: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers store the decoded body but keep the original header; such bodies are returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(payload))
        chunks.append(payload[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    for wbits in ZLIB_FORMATS.get(encoding, ()):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_INFLATED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_INFLATED_BYTES:
            raise ValueError(
                f"the body inflates to more than {MAX_INFLATED_BYTES} bytes"
            )
        return decompressed
    raise ValueError(f"the content encoding {encoding} can't be read")


def _decode_text(body: bytes, declarations: str) -> str:
    """Decode using the byte order mark, falling back to the first usable declared charset and then UTF-8."""
    bom_charsets = [
        charset for bom, charset in BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in [*bom_charsets, *_CHARSET.findall(declarations)]:
        try:
            return body.decode(
                "cp1252" if charset.lower() in WESTERN_LABELS else charset, "replace"
            )
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
