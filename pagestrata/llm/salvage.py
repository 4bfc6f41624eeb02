"""Read WARC archives, recovering the records that follow a corrupt byte range.

A record is valid only if it passes every check: its gzip member decompresses with a matching
checksum, it starts with a version line and has the mandatory fields, its block has the declared
length and trailing CRLFs, and its block digest matches. After a failed check, the reader skips to
the next gzip header or version line that starts a valid record and reports the skipped bytes as a gap.

An archive compressed as a single gzip member has no next member to resume from. Records in a corrupt
multi-record member are therefore recovered, and flagged as ``rescued``, if they still decompress
and match their block digest.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagestrata.llm.byte_streams import (
    ByteStreamReader,
    iter_file_streams,
    read_raw_lines,
)

SUFFIXES = (".gz", ".warc")
# A record must fit in one row. Records with a larger declared length are quarantined.
MAX_RECORD_BYTES = 1 << 30
_WINDOW_BYTES = 1 << 24
_TYPICAL_HEADER_BYTES = 1 << 10
_INFLATE_CHUNK_BYTES = 1 << 14
# The output of the chunk containing the corruption is lost, so recovery uses small chunks.
_RECOVERY_CHUNK_BYTES = 1 << 8
_BATCH_BYTES = 1 << 22
_GZIP_MAGIC = b"\x1f\x8b\x08"
_START_MARKER = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
# Matches a complete header through its blank line, or a partial header at the end of the buffer.
_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n(?P<fields>(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+)"
    rb"(?:(?P<blank>\r\n)|[^\r\n]*+\r?\Z)"
)
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_ENTRY_SCHEMA = (
    "archive string, start long, end long, fault string, "
    "fields map<string, string>, http_head string, payload binary, rescued boolean"
)


class ArchiveEntry(NamedTuple):
    """A byte range of an archive: a record, or a gap whose ``fault`` is the error at its start."""

    start: int
    end: int
    fault: str | None = None
    fields: dict[str, str] | None = None
    http_head: str | None = None
    payload: bytes | None = None
    rescued: bool = False


class _CorruptArchiveError(Exception):
    """Raised when a record or gzip member fails validation."""


def _parse_block_digest(fields: dict[str, str]) -> tuple[str, str] | None:
    """Return the block digest's algorithm and value, or None if it is missing or unsupported."""
    algorithm, _, value = fields.get("warc-block-digest", "").lower().partition(":")
    return (algorithm, value.rstrip("=")) if algorithm in _DIGEST_ALGORITHMS else None


def _check_digest(block: bytes, algorithm: str, expected: str) -> None:
    digest = hashlib.new(algorithm, block).digest()
    if expected != digest.hex() and expected != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise _CorruptArchiveError("wrong block digest")


def _read_header(reader: ByteStreamReader) -> re.Match[bytes]:
    read_size = _TYPICAL_HEADER_BYTES
    while header := _HEADER.match(reader.read(reader.position, read_size)):
        if header["blank"]:
            return header
        if header.end() < read_size or read_size >= MAX_RECORD_BYTES:
            break
        read_size *= 4
    raise _CorruptArchiveError("no valid header")


def _read_record(reader: ByteStreamReader) -> ArchiveEntry:
    start = reader.position
    header = _read_header(reader)
    lines = re.sub(r"\r\n[ \t]+", " ", header["fields"].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    if not _REQUIRED_HEADERS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptArchiveError("mandatory field missing or invalid")
    length = int(fields["content-length"])
    if length > MAX_RECORD_BYTES:
        raise _CorruptArchiveError("record too large")
    end = start + header.end() + length
    if reader.read(end, 4) != b"\r\n\r\n":
        raise _CorruptArchiveError("block cut off or of another length")
    block = bytes(reader.read(end - length, length))
    if declared_digest := _parse_block_digest(fields):
        _check_digest(block, *declared_digest)
    if not fields.get("content-type", "").startswith("application/http"):
        return ArchiveEntry(start, end + 4, None, fields, None, block)
    http_head, _, payload = block.partition(b"\r\n\r\n")
    return ArchiveEntry(
        start, end + 4, None, fields, http_head.decode("latin-1"), payload
    )


def _inflate_member(
    reader: ByteStreamReader, chunk_size: int = _INFLATE_CHUNK_BYTES
) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed chunks of a gzip member, each with its end offset in the input."""
    decompressor = zlib.decompressobj(wbits=31)
    end = reader.position
    while not decompressor.eof:
        compressed = reader.read(end, chunk_size)
        if not compressed:
            raise _CorruptArchiveError("gzip member cut off")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptArchiveError("corrupt gzip member") from error
        end += len(compressed) - len(decompressor.unused_data)
        yield chunk, end


def _read_gzip_member(reader: ByteStreamReader) -> tuple[Iterator[ArchiveEntry], int]:
    """Return a gzip member's entries, each with the member's byte range, and its end offset.

    Large members are decompressed twice: once to verify the checksum and once to parse the records.
    """
    chunks, decompressed_bytes, start = [], 0, reader.position
    for chunk, end in _inflate_member(reader):
        decompressed_bytes += len(chunk)
        if decompressed_bytes <= _WINDOW_BYTES:
            chunks.append(chunk)
    if decompressed_bytes > _WINDOW_BYTES:
        chunks = (chunk for chunk, _ in _inflate_member(reader))
    return (
        entry._replace(start=start, end=end)
        for entry in scan_archive(chunks, inflate=False)
    ), end


def _recover_verified_records(reader: ByteStreamReader) -> Iterator[ArchiveEntry]:
    """Yield the records of a corrupt gzip member that pass block digest verification.

    The last entry stays quarantined, so nothing is recovered from a single-record member.
    """

    def iter_readable_chunks() -> Iterator[bytes]:
        with suppress(_CorruptArchiveError):
            yield from (
                chunk for chunk, _ in _inflate_member(reader, _RECOVERY_CHUNK_BYTES)
            )

    for entry, _ in pairwise(scan_archive(iter_readable_chunks(), inflate=False)):
        if not entry.fault and _parse_block_digest(entry.fields):
            yield entry._replace(rescued=True)


def scan_archive(
    archive: bytes | Iterable[bytes], inflate: bool = True
) -> Iterator[ArchiveEntry]:
    """Yield an archive's records and gaps in order. Accepts bytes or an iterable of byte chunks."""
    reader = ByteStreamReader([archive] if isinstance(archive, bytes) else archive)
    gap = None
    while magic := reader.read(reader.position, len(_GZIP_MAGIC)):
        is_gzip = inflate and magic == _GZIP_MAGIC
        try:
            if is_gzip:
                entries, end = _read_gzip_member(reader)
            else:
                entries = [_read_record(reader)]
                end = entries[0].end
        except _CorruptArchiveError as error:
            gap = gap or ArchiveEntry(reader.position, reader.position, str(error))
            for entry in _recover_verified_records(reader) if is_gzip else ():
                yield entry._replace(start=gap.start, end=gap.start)
            reader.advance(reader.position + 1)
            reader.seek(_START_MARKER, _START_MARKER_BYTES)
            continue
        if gap:
            yield gap._replace(end=reader.position)
        yield from entries
        reader.advance(end)
        gap = None
    if gap:
        yield gap._replace(end=reader.position)


def read_warc(spark: SparkSession, *paths: str) -> DataFrame:
    """Read plain or gzipped WARC archives into a DataFrame with one row per record or gap.

    Each row has the ``archive`` path and a byte range from ``start`` to ``end``. A gap has a
    ``fault``. A record has its header ``fields`` with lower-case keys, its ``payload`` and, if the
    block is an HTTP message, the ``http_head``. A ``rescued`` record has an empty range at the start
    of its gap; its block is verified, but its header fields are not confirmed by any checksum.

    Files named ``*.gz`` or ``*.warc`` can be any size: each is streamed through one task, which
    buffers one compressed member or record at a time. Other files are read fully into memory. An
    empty file produces no rows, and a non-WARC file produces a single gap.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, chunks in iter_file_streams(batches):
            for entry in scan_archive(chunks):
                rows.append({"archive": path, **entry._asdict()})
                buffered_bytes += len(entry.payload or b"") + _TYPICAL_HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return read_raw_lines(spark, paths, SUFFIXES).mapInArrow(
        parse_archives, _ENTRY_SCHEMA
    )


def describe_pages(entries: DataFrame) -> DataFrame:
    """Replace each entry's raw content with page metadata columns, which are all null for gaps.

    Size and digest describe the full payload. They are computed for response records and read from
    the headers for revisit records, which have no payload.
    """
    fields = F.col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_size = F.regexp_extract("http_head", r"(?im)^content-length: *(\d+)", 1)
    declared_digest = F.regexp_substr(
        fields["warc-payload-digest"], F.lit("[0-9a-f]{64}$")
    )
    return entries.withColumns(
        {
            "page_id": fields["page-id"].try_cast("long"),
            "payload_bytes": F.when(
                is_revisit, declared_size.try_cast("long")
            ).otherwise(F.length("payload")),
            "payload_digest": F.when(is_revisit, declared_digest).otherwise(
                F.sha2("payload", 256)
            ),
            "record_type": fields["warc-type"],
            "refers_to": fields["refers-to-page-id"].try_cast("long"),
            "url": fields["warc-target-uri"],
        }
    ).drop("fields", "http_head", "payload")
