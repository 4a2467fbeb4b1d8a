"""Read and write WARC files (ISO 28500).

Each record is a row with a ``header`` (the text from the version line up to the blank line) and a
binary ``block``. The header is stored verbatim to preserve all fields, including their case and order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import task_files
from termloom.llm.runtime import CHUNK_BYTES, Columns, map_partitions

Fields = list[tuple[str, str]]

RECORD_SCHEMA = "header string, block binary"
FILE_SCHEMA = "file string, records long"
VERSION = "WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b"
# The wbits value that makes zlib write gzip members.
GZIP_FORMAT = 31
# Any header, or line between records, longer than this is assumed to be corrupt.
MAX_HEADER_BYTES = 2**20
# Fallback for records whose source has no date.
DEFAULT_DATE = "1970-01-01T00:00:00Z"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r?\n", re.IGNORECASE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files matching a path or glob. See ``read_warc_files`` for the output columns."""
    return read_warc_files(
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file")
    )


def read_warc_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from a directory committed by ``write_warc``."""
    files, directory = task_files.read_manifest(spark, path, FILE_SCHEMA)
    return read_warc_files(
        files.select(F.concat(F.lit(f"{directory}/"), "file").alias("file"))
    )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read the URIs in the ``file`` column, returning ``file``, ``header``, ``block`` and ``problem`` per record.

    Each task streams one file, so there is no file size limit. Corrupt data yields a row with ``problem``
    set and a null header and block, and reading resumes at the next record, if any.
    """
    return map_partitions(
        task_files.repartition_by_file(files),
        _read_files,
        f"file string, {RECORD_SCHEMA}, problem string",
    )


def write_warc(
    records: DataFrame, output_path: str, suffix: Column | None = None, level: int = 1
) -> None:
    """Write records to a new directory, one gzip member per record. Every file starts with a warcinfo record.

    Rows with a null header are not records and are skipped. A null block is written as empty.

    Args:
        output_path: A directory shared by all executors, on a file system supported by both Spark and Arrow.
        suffix: The file name suffix for each record. Keep its cardinality low: each task writes one file per suffix.
        level: The gzip compression level.
    """
    valid_records = records.filter("header IS NOT NULL").select(
        "header",
        F.coalesce("block", F.lit(b"")).alias("block"),
        (F.lit(".warc.gz") if suffix is None else suffix).alias("suffix"),
    )
    write_partition = partial(
        _write_files,
        task_files.prepare_output(records.sparkSession, output_path),
        level,
    )
    task_files.commit_output(
        map_partitions(valid_records, write_partition, FILE_SCHEMA), output_path
    )


def get_header_field(name: str) -> Column:
    """Extract a field's first value from the ``header`` column, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract("header", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def parse_fields(header: str) -> Fields:
    """Parse a WARC or HTTP header into (name, value) pairs, skipping the first line and joining folded lines."""
    lines = (
        line.partition(":") for line in _FOLDED_LINE.sub(" ", header).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def make_header(fields: Iterable[tuple[str, str | None]], block: bytes) -> str:
    """Build a header from the non-empty fields, followed by the block's digest and length."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    return "\r\n".join(
        [VERSION, *(f"{name}: {value}" for name, value in fields if value)]
    )


def record_id(*parts: str) -> str:
    """Derive a deterministic record id from ``parts``, so it is stable across reruns and task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts)).urn}>"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a base32 or hex digest. Return None if the digest is missing or its algorithm unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def parse_records(
    stream: BinaryIO,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    """Yield (header, block, problem) for each record in an uncompressed stream."""
    skipping = False
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.startswith(b"WARC/"):
            if line.strip() and not skipping:
                skipping = True
                yield None, None, "bytes outside any record"
            continue
        header = bytearray(line)
        while len(header) < MAX_HEADER_BYTES and (
            line := stream.readline(MAX_HEADER_BYTES)
        ).rstrip(b"\r\n"):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        skipping = length_match is None
        if skipping:
            yield None, None, "a record without a length"
        elif len(block := _read_up_to(stream, int(length_match[1]))) < int(
            length_match[1]
        ):
            yield None, None, "a record that is cut short"
        else:
            yield header.decode(errors="replace").rstrip("\r\n"), block, None


def _read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so a corrupt length can't cause an oversized allocation."""
    chunks = []
    while size and (chunk := stream.read(min(size, CHUNK_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def _read_file_records(
    uri: str,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    with io.BufferedReader(task_files.open_file(uri), 2**20) as file:
        try:
            is_gzipped = file.peek(2).startswith(GZIP_MAGIC)
            yield from parse_records(
                gzip.GzipFile(fileobj=file) if is_gzipped else file
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None, None, "damaged compression"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_size = [], 0
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        for header, block, problem in _read_file_records(uri):
            rows.append((uri, header, block, problem))
            buffered_size += len(uri) + len(header or "") + len(block or b"")
            if buffered_size >= CHUNK_BYTES:
                yield list(map(list, zip(*rows)))
                rows, buffered_size = [], 0
    if rows:
        yield list(map(list, zip(*rows)))


def _write_files(
    directory: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def compress_record(header: str, block: bytes) -> bytes:
        compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
        return (
            compressor.compress(
                b"".join([header.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])
            )
            + compressor.flush()
        )

    file_names = {}
    streams = {}
    record_counts = Counter()
    with ExitStack() as stack:
        for batch in batches:
            for header, block, suffix in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                if suffix not in streams:
                    file_names[suffix] = task_files.attempt_file_name(suffix)
                    streams[suffix] = stack.enter_context(
                        task_files.create_file(f"{directory}/{file_names[suffix]}")
                    )
                    streams[suffix].write(
                        compress_record(*_make_warcinfo(file_names[suffix], header))
                    )
                streams[suffix].write(compress_record(header, block))
                record_counts[suffix] += 1
    yield list(file_names.values()), [record_counts[suffix] for suffix in file_names]


def _make_warcinfo(file_name: str, first_header: str) -> tuple[str, bytes]:
    block = b"software: termloom\r\nformat: WARC File Format 1.1\r\n"
    fields = [
        ("WARC-Type", "warcinfo"),
        ("WARC-Record-ID", record_id("warcinfo", file_name)),
        (
            "WARC-Date",
            fields_to_dict(parse_fields(first_header)).get("warc-date") or DEFAULT_DATE,
        ),
        ("WARC-Filename", file_name),
        ("Content-Type", "application/warc-fields"),
    ]
    return make_header(fields, block), block
