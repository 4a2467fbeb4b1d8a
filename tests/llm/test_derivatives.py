"""Tests for WARC I/O and WAT/WET derivatives. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json

from termloom.llm import warc
from termloom.llm.derivatives import build_derivatives
from tests.llm.support import make_df
from tests.support import to_multiset

PAGE = (
    '<title>Café &amp; bar</title><meta name=author content="A. Person"><script>x("<p>")</script>'
    '<nav><a href="/a?x=1&amp;y=2">Home</a></nav><p>First\n <b>li</b>ne<br>WARC/1.1<img src=i.png>'
)
PAGE_TEXT = "Home\nFirst line\nWARC/1.1"


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(name, body, *http_headers):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    header = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: https://example.org/{name}\r\nX-Note: one\r\nX-Note: two\r\n  folded\r\n"
        f"WARC-Payload-Digest: {sha1_digest(body)}\r\nWARC-Block-Digest: md5:00\r\nContent-Length: {len(block)}"
    )
    return header, block


def serialize_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_responses_produce_linked_metadata_and_text_records(spark, tmp_path):
    compressed = gzip.compress(PAGE.encode("cp1252"))
    chunked = b"5\r\n%s\r\n%x;x=1\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = (
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
        "Content-Type: text/html; charset=ISO-8859-1",
    )
    cases = {
        "page": (
            PAGE_TEXT,
            PAGE.encode(),
            "Content-Type: text/html",
            "Set-Cookie: a",
            "Set-Cookie: b",
        ),
        "encoded": (PAGE_TEXT, chunked, *encoding_headers),
        "plain": (
            "é\r\n\r\n�",
            b"\xc3\xa9\r\n\r\n\xff",
            "Content-Type: text/plain; charset=nonsense",
        ),
        "long": ("\n".join(["some words"] * 200_000), b"<p>some words" * 200_000),
        "empty": ("", b"", "Content-Type: text/html"),
        "image": (None, b"\x89PNG", "Content-Type: image/png"),
        "broken": (
            None,
            b"no gzip",
            "Content-Type: text/html",
            "Content-Encoding: gzip",
        ),
    }
    rows = [make_response_record(name, *case[1:]) for name, case in cases.items()]
    rows += [
        ("WARC/1.1\r\nWARC-Type: request\r\nContent-Length: 0", b""),
        (None, b"x"),
        (None, None),
    ]
    output_rows = build_derivatives(
        make_df(spark, warc.RECORD_SCHEMA, rows), str(tmp_path)
    ).collect()
    records = {}
    for row in output_rows:
        fields = dict(line.split(": ", 1) for line in row.header.split("\r\n")[1:])
        assert (fields["WARC-Block-Digest"], int(fields["Content-Length"])) == (
            sha1_digest(row.block),
            len(row.block),
        )
        if fields["WARC-Type"] != "warcinfo":
            assert row.file.endswith(
                {"metadata": ".warc.wat.gz", "conversion": ".warc.wet.gz"}[
                    fields["WARC-Type"]
                ]
            )
            name = fields["WARC-Target-URI"].rpartition("/")[2]
            assert (fields["WARC-Refers-To"], fields["WARC-Date"]) == (
                f"<urn:test:{name}>",
                "2020-01-02T03:04:05Z",
            )
            assert fields["Source-Payload-Digest"] == sha1_digest(cases[name][1])
            records[name, fields["WARC-Type"]] = fields, row.block.decode()

    assert {
        name: records.get((name, "conversion"), [None, None])[1] for name in cases
    } == {name: case[0] for name, case in cases.items()}
    metadata = {name: json.loads(records[name, "metadata"][1]) for name in cases}
    page = metadata["page"]
    assert (
        records["page", "metadata"][0]["WARC-Concurrent-To"]
        == records["page", "conversion"][0]["WARC-Record-ID"]
    )
    assert [value for name, value in page["warc_headers"] if name == "X-Note"] == [
        "one",
        "two folded",
    ]
    assert page["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert (page["digests"]["payload_verified"], page["digests"]["block_verified"]) == (
        True,
        False,
    )
    assert page["links"] == [
        {"tag": "a", "url": "/a?x=1&y=2"},
        {"tag": "img", "url": "i.png"},
    ]
    assert page["metas"] == [{"name": "author", "content": "A. Person"}]
    assert page["title"] == metadata["encoded"]["title"] == "Café & bar"
    assert [name for name in cases if metadata[name]["problem"]] == ["broken"]


def test_handles_minimal_duplicate_responses_and_empty_input(spark, tmp_path):
    minimal_df = make_df(
        spark, warc.RECORD_SCHEMA, [("WARC/1.1\r\nWARC-Type: response", None)] * 2
    )
    first, second = (
        build_derivatives(minimal_df, str(tmp_path / "a"))
        .filter("header LIKE '%: metadata%'")
        .collect()
    )
    assert (
        first[1:] == second[1:]
        and json.loads(first.block)["problem"] == "not an HTTP response"
    )
    assert (
        build_derivatives(
            make_df(spark, warc.RECORD_SCHEMA, []), str(tmp_path / "b")
        ).collect()
        == []
    )


def test_records_round_trip_byte_for_byte(spark, tmp_path):
    rows = [
        make_response_record(str(n), bytes(range(n)) + b"\r\n\r\nWARC/1.0\r\n")
        for n in range(200)
    ]
    warc.write_warc(make_df(spark, warc.RECORD_SCHEMA, rows), str(tmp_path))
    responses_df = warc.read_warc_output(spark, str(tmp_path)).filter(
        warc.get_header_field("WARC-Type") == "response"
    )
    assert to_multiset(responses_df.select("header", "block")) == to_multiset(rows)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("files/*.warc.gz")
    )
    assert all(serialize_record(*row) in content for row in rows)


def test_reports_corruption_and_reads_valid_records(spark, tmp_path):
    first, second = (
        serialize_record(*make_response_record(name, b"body"))
        for name in ("one", "two")
    )
    (tmp_path / "a b.warc").write_bytes(
        first + b"junk\r\nmore\r\nWARC/1.0\r\nA: b\r\n\r\n" + second + first[:-10]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:30]
    )
    actual_df = warc.read_warc(spark, str(tmp_path)).select(
        warc.get_header_field("WARC-Record-ID"), "problem"
    )
    errors = ["bytes outside any record", "a record without a length"]
    errors += ["a record that is cut short", "damaged compression"]
    record_ids = ["<urn:test:one>", "<urn:test:one>", "<urn:test:two>"]
    assert to_multiset(actual_df) == to_multiset(
        [
            *((record_id, None) for record_id in record_ids),
            *((None, error) for error in errors),
        ]
    )
