"""WARC archives: write records, read them back, and assemble captures.

A capture is what one visit left: a response (or a revisit of an earlier
one), the request that it answers and metadata about it.  Request and
metadata name the response in ``WARC-Concurrent-To``; assembly joins them
through it into one nested row.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
#: Payloads under this many bytes are stored each time; longer ones once.
LEAST_SHARED = 100
#: Records of one archive file, so that a reading task holds a bounded file.
RECORDS_A_FILE = 3000
CHUNK = 1 << 20
BREAK = "\r\n"

RECORD = ("record_id string, type string, concurrent_to string, headers map<string,string>, http_length bigint, "
          "payload_bytes bigint, payload_digest string, payload binary")


def _quoted(value: Column) -> Column:
    """A header value on one line."""
    return F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")


def record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """The text of one record.  Headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), _quoted(value)) for name, value in headers.items()]
    return F.concat_ws(BREAK, F.lit(VERSION), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
                       *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit(""), block)


def mark_revisits(payloads: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Rows of ``digest, first_id`` for payloads of at least ``least`` bytes that several rows share.

    ``payloads`` has ``id, digest, size``.  The smallest id is the one that keeps its payload.
    """
    return (payloads.filter((F.col("size") >= least) & F.col("id").isNotNull())
            .groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
            .filter("n > 1").select("digest", "first_id"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write rows of one column, each the text of a record, as gzipped archive files."""
    (records.write.option("lineSep", BREAK + BREAK).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_A_FILE).text(folder))


def _inflated(content: bytes) -> Iterator[bytes]:
    """The content in chunks, unpacked if it is gzipped, in one member or many."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    rest = content
    while rest:
        unpack = zlib.decompressobj(31)
        while not unpack.eof and rest:
            yield unpack.decompress(rest, CHUNK)
            rest = unpack.unconsumed_tail
        if not unpack.eof:
            yield unpack.flush()
        rest = unpack.unused_data.lstrip(b"\0")


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, by its stated length.

    A record that the file's end cuts off is given as far as it goes; anything
    between records that is not a record is skipped.
    """
    held, chunks = b"", _inflated(content)
    start = re.compile(rb"WARC/\d\.\d\r\n")
    while True:
        head = start.search(held)
        end = held.find(b"\r\n\r\n", head.start()) if head else -1
        if end < 0:
            more = next(chunks, None)
            if more is None:
                return
            held = (held[head.start():] if head else held[-12:]) + more
            continue
        lines = held[head.end():end].decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        length = int(headers["content-length"]) if headers.get("content-length", "").isdigit() else 0
        parts, have = [held[end + 4:]], len(held) - end - 4
        while have < length and (more := next(chunks, None)) is not None:
            parts.append(more)
            have += len(more)
        body = b"".join(parts)
        yield headers, body[:length]
        held = body[length:]


def _http(kind: str, block: bytes) -> tuple[int | None, bytes]:
    """Stated length and payload of an HTTP message; other records' block is their payload."""
    if kind not in ("response", "revisit", "request") or b"\r\n\r\n" not in block:
        return None, block
    head, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return int(stated[1]) if stated else None, payload


def read_records(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """One row per record of the archives of a folder, with the digest of its payload.

    ``payload=False`` leaves the payloads themselves behind once they are digested.
    """
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for headers, block in parse_records(content.as_py()):
                    kind = headers.get("warc-type", "")
                    stated, body = _http(kind, block)
                    rows.append((headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), list(headers.items()),
                                 stated, len(body), hashlib.sha256(body).hexdigest(), body if payload else None))
                    held += len(body)
                    if held > 8 * CHUNK or len(rows) >= 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
            .mapInArrow(read, RECORD))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``capture_id, response, request, metadata``, each a nested record or null.

    Of several requests or metadata records that name one response, the one
    with the smallest record id is taken.  Those that name no response are left out.
    """
    fields = F.struct(*records.columns)
    main = records.filter(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("capture_id"), fields.alias("response"))
    beside = records.filter(F.col("concurrent_to").isNotNull())

    def nearest(kind: str) -> DataFrame:
        return (beside.filter(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("capture_id"))
                .agg(F.min_by(F.struct("record_id", "headers", "payload_bytes", "payload_digest", "payload"), "record_id").alias(kind)))

    return main.join(nearest("request"), "capture_id", "left").join(nearest("metadata"), "capture_id", "left")
