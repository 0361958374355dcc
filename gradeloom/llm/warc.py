"""Read web archives (WARC, ISO 28500) into a table of records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gradeloom.distributed.frames import prevent_inlining
from gradeloom.llm.tables import limit_arrow_batch_size

_HEADERS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_PARSED_RECORD_TYPE = pa.struct(
    [
        ("fields", _HEADERS_TYPE),
        ("status", pa.int32()),
        ("headers", _HEADERS_TYPE),
        ("payload", pa.binary()),
    ]
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_MAX_BATCH_BYTES = 16 << 20
_RAW_RECORD_SCHEMA = pa.schema([("file", pa.string()), ("record", pa.binary())])

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PADDING_PATTERN = re.compile(rb"\0*")
# A compressed chunk of this size inflates to at most about 16 MB.
_INFLATE_CHUNK_BYTES = 16 << 10


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped archives under a path into ``file`` and raw ``record`` columns.

    Each run of gzip members that are truncated or fail their checksum yields one null record, so
    corrupt files can be identified. Reading resumes at the next valid member.

    Spark loads each file whole, so files should not exceed the customary size of about 1 GB.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_records(content.as_py()):
                    records.append({"file": file, "record": record})
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= _MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RAW_RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RAW_RECORD_SCHEMA)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "content").mapInArrow(
        split_files, "file string, record binary"
    )


def parse_records(raw_df: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse raw records into one row each.

    The WARC columns are ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``
    and ``payload_digest``. The HTTP columns are ``status``, ``headers`` (ordered pairs of lower-case
    name and value) and ``payload``. Missing or unparseable values are null.
    """

    @F.arrow_udf(from_arrow_type(_PARSED_RECORD_TYPE))
    def parse_batch(records: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_record(record.as_py() or b"") for record in records],
            _PARSED_RECORD_TYPE,
        )

    limit_arrow_batch_size(raw_df.sparkSession)
    parsed = prevent_inlining(parse_batch(F.col(record_column).cast("binary")))
    parsed_df = raw_df.select(parsed.alias("parts"))
    fields = F.col("parts.fields")
    return parsed_df.select(
        header(fields, "warc-record-id").alias("record_id"),
        F.lower(header(fields, "warc-type")).alias("warc_type"),
        F.btrim(header(fields, "warc-target-uri"), F.lit("<>")).alias("target_uri"),
        header(fields, "warc-date").try_cast("timestamp").alias("warc_date"),
        header(fields, "warc-profile").alias("profile"),
        header(fields, "warc-payload-digest").alias("payload_digest"),
        "parts.status",
        "parts.headers",
        "parts.payload",
    )


def header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header called ``name`` (lower case); null if absent or empty."""
    first_match = F.get(F.filter(headers, lambda pair: pair["name"] == name), 0)
    return F.nullif(first_match["value"], F.lit(""))


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    """Yield a file's records. Gzip members are validated first, as the checksum follows the data."""
    if not content.startswith(_GZIP_MAGIC):
        yield from _split_records(io.BytesIO(content))
        return
    start = 0
    while start >= 0:
        end = start
        while member_end := _find_gzip_member_end(content, end):
            end = member_end
        yield from _split_records(gzip.GzipFile(fileobj=io.BytesIO(content[start:end])))
        in_corrupt_run = 0 < start == end
        if end < len(content) and not in_corrupt_run:
            yield None
        start = content.find(_GZIP_MAGIC, end + 1)


def _find_gzip_member_end(content: bytes, start: int) -> int | None:
    """Return the offset past the gzip member at ``start`` and its padding, or None if invalid."""
    codec = zlib.decompressobj(zlib.MAX_WBITS | 16)
    with suppress(zlib.error):
        for offset in range(start, len(content), _INFLATE_CHUNK_BYTES):
            chunk = content[offset : offset + _INFLATE_CHUNK_BYTES]
            codec.decompress(chunk)
            if codec.eof:
                return _PADDING_PATTERN.match(
                    content, offset + len(chunk) - len(codec.unused_data)
                ).end()
    return None


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records, skipping text between them and keeping a truncated last one."""
    for line in stream:
        if line.startswith(b"WARC/"):
            lines = [line]
            while lines[-1].strip(b"\r\n"):
                lines.append(stream.readline())
            header_bytes = b"".join(lines)
            yield header_bytes + stream.read(
                _content_length(_parse_headers(header_bytes)[0]) or 0
            )


def _parse_record(record: bytes) -> tuple:
    if not record.startswith(b"WARC/"):
        return None, None, None, None
    fields, block = _parse_headers(record)
    block = block[: _content_length(fields)]
    status_match = _STATUS_LINE_PATTERN.match(block)
    return (
        (fields, int(status_match[1]), *_parse_headers(block))
        if status_match
        else (fields, None, None, block)
    )


def _parse_headers(message: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Split a message into headers and body, skipping the start line and joining folded lines."""
    header_bytes, *body_parts = _BLANK_LINE_PATTERN.split(message, maxsplit=1)
    lines = re.sub(r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\n"
    )[1:]
    split_lines = (line.partition(":") for line in lines)
    headers = [
        (name.strip().lower(), value.strip())
        for name, colon, value in split_lines
        if colon
    ]
    return headers, b"".join(body_parts)


def _content_length(fields: list[tuple[str, str]]) -> int | None:
    raw_length = dict(fields).get("content-length", "")
    return int(raw_length) if re.fullmatch(r"[0-9]{1,10}", raw_length) else None
