"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its response in ``WARC-Refers-To`` and copies its target URI, date and digests.
The metadata record also references the conversion record in ``WARC-Concurrent-To``. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm import warc
from termloom.llm.columns import sanitize_text
from termloom.llm.responses import parse_response
from termloom.llm.runtime import Columns, map_chunks


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a metadata record per response in ``records`` (``header``, ``block``), plus a conversion if it has text.

    The metadata is JSON: all WARC and HTTP header fields in order, the source digests and their verification
    results, and the page's title, meta elements and links. A conversion holds the visible text in UTF-8.

    Rows of other types or without a header are skipped. A response with a null, empty or unparseable
    block produces only a metadata record describing the problem. Missing digests are computed, a missing id
    is derived from the record, and a missing target URI is omitted. Derived ids depend only on the
    source id, so duplicate rows produce duplicate records. Other columns are ignored, blocks are converted
    in full, and empty input returns no rows.
    """
    responses = records.select(
        sanitize_text("header").alias("header"),
        F.coalesce("block", F.lit(b"")).alias("block"),
    )
    responses = responses.filter(
        F.lower(F.trim(warc.get_header_field("WARC-Type"))) == "response"
    )
    return map_chunks(responses, _derive_chunk, warc.RECORD_SCHEMA)


def build_derivatives(records: DataFrame, output: str) -> DataFrame:
    """Write the output of ``derive_records`` to ``.warc.wat.gz`` and ``.warc.wet.gz`` files, and read them back."""
    is_metadata = warc.get_header_field("WARC-Type") == "metadata"
    warc.write_warc(
        derive_records(records),
        output,
        F.when(is_metadata, ".warc.wat.gz").otherwise(".warc.wet.gz"),
    )
    return warc.read_warc_output(records.sparkSession, output)


def _derive_chunk(chunk: pa.RecordBatch) -> Columns:
    responses = zip(
        *(column.to_numpy(zero_copy_only=False) for column in chunk.columns)
    )
    derived = [
        record
        for header, block in responses
        for record in _derive_from_response(header, block)
    ]
    return list(map(list, zip(*derived)))


def _derive_from_response(header: str, block: bytes) -> Iterator[tuple[str, bytes]]:
    fields = warc.parse_fields(header)
    source = warc.fields_to_dict(fields)
    response = parse_response(block)
    source_id = source.get("warc-record-id") or warc.record_id(
        "response", header, warc.digest(block)
    )
    metadata_id = warc.record_id("metadata", source_id)
    conversion_id = (
        None if response.text is None else warc.record_id("conversion", source_id)
    )
    block_digest = source.get("warc-block-digest")
    payload_digest = source.get("warc-payload-digest")
    digests = {
        "block": block_digest or warc.digest(block),
        "block_verified": warc.digest_matches(block_digest, block),
        "payload": payload_digest or warc.digest(response.payload),
        "payload_verified": warc.digest_matches(payload_digest, response.payload),
    }

    def build_record(
        warc_type: str,
        record_id: str,
        concurrent_id: str | None,
        content_type: str,
        content: str,
    ) -> tuple[str, bytes]:
        record_block = content.encode(errors="replace")
        record_fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", source.get("warc-date") or warc.DEFAULT_DATE),
            ("WARC-Target-URI", source.get("warc-target-uri")),
            ("WARC-Refers-To", source_id),
            ("WARC-Concurrent-To", concurrent_id),
            (
                "WARC-Truncated",
                source.get("warc-truncated") if warc_type == "conversion" else None,
            ),
            ("Source-Block-Digest", digests["block"]),
            ("Source-Payload-Digest", digests["payload"]),
            ("Content-Type", content_type),
        ]
        return warc.make_header(record_fields, record_block), record_block

    metadata = {
        "warc_headers": fields,
        "digests": digests,
        "http_status": response.status,
        "http_headers": response.headers,
        "media_type": response.media_type,
        "payload_length": len(response.payload),
        "title": response.title,
        "metas": response.metas,
        "links": response.links,
        "problem": response.problem,
    }
    yield build_record(
        "metadata", metadata_id, conversion_id, "application/json", json.dumps(metadata)
    )
    if conversion_id:
        yield build_record(
            "conversion",
            conversion_id,
            None,
            "text/plain; charset=utf-8",
            response.text,
        )
