"""Write pages to WARC archives, deduplicating payloads with revisit records."""

import gzip
import hashlib
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.operators.keyed import bloom_left_join
from pagestrata.sources.files import list_names, rename
from pagestrata.workspace import scratch_folder, write_scratch_table_with_metrics

MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def _make_record_id(page_id: int | None, uri: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_SAFE_CHARS)


def encode_record(page: dict, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record if ``original`` is set."""
    payload = page["payload"]
    original = page["original"]
    uri = _encode_target_uri(page["url"])
    digest = hashlib.sha256(payload).hexdigest()
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        original_uri = _encode_target_uri(original["url"])
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original_uri, digest
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the writer's line separator restores.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero (16 MiB or more), an empty member is appended so that the data still ends in zero.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per (page_id, url, html) row to ``*.warc.gz`` files in a new directory.

    Each record is a separate gzip member. Among pages with identical payloads of at least
    ``MIN_REVISIT_BYTES``, the smallest page_id gets a response record and the rest revisit records.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Rows whose page_id is null or tied for smallest are responses.
    Other columns are ignored, and empty input produces an archive with no records.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    @F.arrow_udf("binary")
    def encode_members(rows: pa.Array) -> pa.Array:
        members = [
            _gzip_without_last_byte(encode_record(row.as_py(), timestamp))
            for row in rows
        ]
        return pa.array(members, pa.binary())

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = ensure_min_partitions(pages.select("page_id", "url", payload), "page_id")
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.filter(
            F.isnotnull("page_id") & (F.length("payload") >= MIN_REVISIT_BYTES)
        )
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("page_id", "url")).alias("first"),
        )
        .filter(F.col("copies") > 1)
    )
    original = F.when(F.col("page_id") > F.col("first.page_id"), F.col("first")).alias(
        "original"
    )
    with scratch_folder(spark) as scratch_dir:
        # Materialise the originals so Spark can split join partitions skewed by a common payload.
        originals, metrics = write_scratch_table_with_metrics(
            originals, scratch_dir, rows=F.count("*")
        )
        records = bloom_left_join(pages, originals, ["digest"], metrics["rows"])
        members = records.select(
            encode_members(F.struct("page_id", "url", "payload", original)).alias("m")
        )
        # The text writer copies bytes unchanged and commits each file once, even with task retries.
        writer = members.select(F.col("m").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_archive).text(
            output_dir, "none", lineSep="\0"
        )
    for name in list_names(spark, output_dir):
        if name.startswith("part-"):
            rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )
