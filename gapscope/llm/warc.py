"""Parse WARC records (ISO 28500) into DataFrames and canonicalise URLs."""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gapscope.llm.file_systems import can_open, open_stream, path_to_uri

_RECORD_FIELDS = pa.schema(
    {
        "record_id": pa.string(),
        "warc_type": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.timestamp("us", "UTC"),
        "profile": pa.string(),
        "is_truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
RECORD_SCHEMA = from_arrow_schema(_RECORD_FIELDS)

# A batch of parsed records is flushed when it reaches either limit.
BATCH_RECORDS = 256
BATCH_BYTES = 8 << 20

_READ_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\b")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")

_WEB_URL = re.compile(
    r"(?is)(?P<scheme>https?)://(?:[^/?#]*@)?(?P<host>\[[^\]/]*\]|[^/?#:]+)(?::0*(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_PERCENT_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")

# Query parameters that track the visitor and do not affect the content.
_TRACKING_PARAM = re.compile(r"(?i)(utm_\w+|gclid|fbclid|msclkid)(=|$)")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into the same schema as :func:`parse_records`.

    Spark lists the files and assigns them to tasks by size. Each task streams its files, so it buffers only a few
    megabytes or one record regardless of file size. If Arrow cannot open the file system, Spark loads each file fully
    into memory instead, which limits files to 2 GB.

    An interrupted crawl leaves a truncated file. Its complete records are read, and the last one is marked truncated.
    Empty files and folders produce no rows. Corrupt compressed data fails the job.
    """
    files = spark.read.format("binaryFile").load(path)
    can_stream = all(
        can_open(path_to_uri(file.path)) for file in files.select("path").take(1)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_column_values(batches):
            with (
                open_stream(path_to_uri(file)) if can_stream else pa.BufferReader(file)
            ) as stream:
                yield from _parse_batches(_iter_records(stream))

    return files.select("path" if can_stream else "content").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column, one WARC record per row, into ``RECORD_SCHEMA``.

    ``status`` and ``headers`` come from the record's HTTP response, if any. A record is truncated if it has a
    ``WARC-Truncated`` header or is shorter than its declared length. Missing or malformed fields and records are null.
    """
    return records.select("record").mapInArrow(
        lambda batches: _parse_batches(_iter_column_values(batches)), RECORD_SCHEMA
    )


def canonical_url(url: str | None) -> str | None:
    """Return a canonical key shared by equivalent URLs, or None if the input is not an HTTP or HTTPS URL.

    Removes the scheme, credentials, a leading ``www.``, default ports, dot segments, tracking parameters and the
    fragment. The host is lower-cased, percent-encoding is normalised per RFC 3986, and parameters are sorted by name.
    """
    url_match = _WEB_URL.fullmatch(
        _PERCENT_ESCAPE.sub(_normalise_escape, (url or "").strip(" \t<>"))
    )
    if not url_match:
        return None
    scheme, host, port, path, query = url_match.groups("")
    host = host.lower().rstrip(".").removeprefix("www.")
    port = f":{port}" if port not in ("", _DEFAULT_PORTS.get(scheme.lower())) else ""
    parameters = [
        parameter
        for parameter in query.split("&")
        if parameter and not _TRACKING_PARAM.match(parameter)
    ]
    query = "&".join(
        sorted(parameters, key=lambda parameter: parameter.partition("=")[0])
    )
    return f"{host}{port}{_remove_dot_segments(path)}{'?' * bool(query)}{query}"


def _normalise_escape(escape: re.Match) -> str:
    character = chr(int(escape[0][1:], 16))
    return character if character in _UNRESERVED else escape[0].upper()


def _remove_dot_segments(path: str) -> str:
    segments = []
    for segment in path.split("/")[1:]:
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    return "/" + "/".join(segments + [""] * path.endswith(("/.", "/..")))


class _TruncationTolerantGzipReader(io.RawIOBase):
    """A gzip reader that treats truncated input as EOF instead of raising."""

    def __init__(self, compressed: io.BufferedIOBase):
        self._file = gzip.open(compressed)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto1(buffer)
        except EOFError:
            return 0


def _iter_column_values(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (value.as_py() for batch in batches for value in batch.column(0))


def _iter_records(file: pa.NativeFile) -> Iterator[bytes]:
    stream = io.BufferedReader(file, _READ_BYTES)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(_TruncationTolerantGzipReader(stream))
    while header := stream.readline(_READ_BYTES):
        if header.startswith(b"WARC/"):
            while (line := stream.readline()).strip():
                header += line
            length_match = _CONTENT_LENGTH.search(header)
            yield b"".join(
                [
                    header,
                    line,
                    *_read_up_to(stream, int(length_match[1]) if length_match else 0),
                ]
            )


def _read_up_to(stream: io.BufferedIOBase, n_bytes: int) -> Iterator[bytes]:
    """Read up to ``n_bytes`` in chunks, so that an incorrect declared length cannot cause a large allocation."""
    while chunk := stream.read(min(n_bytes, _READ_BYTES)):
        n_bytes -= len(chunk)
        yield chunk


def _split_message(
    message: bytes, encoding: str
) -> tuple[list[tuple[str, str]], bytes]:
    """Split a message into header fields and body, skipping the start line."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD.sub(" ", header.decode(encoding, "replace")).split(
            "\n"
        )[1:]
    )
    return [
        (name.strip(), value.strip()) for name, colon, value in lines if colon
    ], b"".join(body)


def _parse_batches(records: Iterable[bytes | None]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        rows.append(_parse_record(record))
        n_bytes += len(record or b"")
        if len(rows) == BATCH_RECORDS or n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_FIELDS)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_FIELDS)


def _parse_record(record: bytes | None) -> dict:
    if not record or not record.startswith(b"WARC/"):
        return {}
    fields, block = _split_message(record, "utf-8")
    fields = {name.lower(): value for name, value in fields}
    declared_length = fields.get("content-length", "")
    length = (
        int(declared_length)
        if declared_length.isdecimal() and len(declared_length) < 19
        else len(block)
    )
    status_match = _STATUS_LINE.match(block, endpos=length)
    headers, payload = (
        _split_message(block[:length], "latin-1")
        if status_match
        else (None, block[:length])
    )
    return {
        "record_id": fields.get("warc-record-id"),
        "warc_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "warc_date": _parse_timestamp(fields.get("warc-date", "")),
        "profile": fields.get("warc-profile"),
        "is_truncated": "warc-truncated" in fields or len(block) < length,
        "status": status_match and int(status_match[1]),
        "headers": headers,
        "payload": payload,
    }


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(timezone.utc)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=timezone.utc)
        )
    except (ValueError, OverflowError):
        return None
