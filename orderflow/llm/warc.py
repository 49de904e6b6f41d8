"""Conversion of legacy ARC archives to WARC, and a WARC reader.

An ARC file opens with a version block whose last line names the fields of its
record headers: five in version 1, ten in version 2. Each record is a header
line, as many bytes as the line declares, and a newline.

Every ARC record becomes a WARC record with a name-based identifier, an ISO
timestamp, a type and a SHA-256 payload digest. Captures over HTTP are
``response`` records. If several have the same payload of at least
``MIN_REVISIT_BYTES``, the earliest stays a response and the others are
``revisit`` records that refer to it and carry the HTTP header only. Version
blocks become ``warcinfo`` and other captures ``resource`` records.

Archives come and go as rows: (path, content) as Spark's ``binaryFile`` source
reads them. WARC files are written by Spark, gzipped, as text whose line
separator is the end of a record; their payload may be any bytes.

An archive that ends within a record, or has a header without a length, raises
an error that names it. Archives without records give none. Payloads may be empty.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import ensure_checkpoint_dir

MIN_REVISIT_BYTES = 100
BATCH_BYTES = 4 << 20
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_SCHEMA = "record_id string, type string, url string, ip string, date string, content_type string, digest string, payload_bytes long"
WARC_SCHEMA = "record_id string, type string, url string, date string, refers_to string, digest string, payload_bytes long"


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw


def _take(stream: io.BufferedIOBase, n: int, path: str) -> bytes:
    block = stream.read(n)
    if len(block) < n:
        raise ValueError(f"{path} ends within a record")
    return block


def arc_records(path: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record; the version block comes first."""
    stream = _opened(content)
    fields: list[str] = []
    number = 0
    while line := stream.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "surrogateescape").rstrip("\r\n")
        if text.startswith("filedesc://"):
            values = text.split(" ")
            block = _take(stream, int(values[-1]), path)
            fields = block.decode("latin-1").splitlines()[1].split(" ")
            header = {"URL": values[0], "IP-address": values[1], "Archive-date": values[2], "Content-type": values[3]}
        else:
            # Old crawlers left spaces in addresses, so the fields are counted from the end.
            values = text.rsplit(" ", len(fields) - 1)
            if not fields or len(values) < len(fields) or not values[-1].isdigit():
                raise ValueError(f"{path} has no valid header at record {number}")
            header = dict(zip(fields, values, strict=True))
            block = _take(stream, int(values[-1]), path)
        yield header, block
        number += 1


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload."""
    end = block.find(b"\r\n\r\n")
    return (block[: end + 4], block[end + 4 :]) if block.startswith(b"HTTP/") and end >= 0 else (b"", block)


def _iso_date(digits: str) -> str:
    d = digits.ljust(14, "0")
    return f"{d[:-10]}-{d[-10:-8]}-{d[-8:-6]}T{d[-6:-4]}:{d[-4:-2]}:{d[-2:]}Z"


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size; column ``size_of`` holds each row's number of bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += (row[size_of] or 0) + 500
        if size > BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def read_arc(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """Records of ARC archives given as (path, content), with WARC identifiers, dates, types and digests.

    ``http_header`` and ``payload`` come along ``with_content`` only.
    """
    ddl = ARC_SCHEMA + ", http_header binary, payload binary" * with_content
    schema = _arrow(ddl)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                for number, (header, block) in enumerate(arc_records(path.as_py(), content.as_py())):
                    http, payload = _http_parts(block)
                    url = header["URL"].encode("utf-8", "surrogateescape").decode("utf-8", "replace")
                    kind = "response" if http else "warcinfo" if url.startswith("filedesc://") else "resource"
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path.as_py()}#{number}")
                    values = f"<urn:uuid:{name}>", kind, url, header["IP-address"], _iso_date(header["Archive-date"]), header["Content-type"]
                    digest = "sha256:" + hashlib.sha256(payload).hexdigest()
                    yield *values, digest, len(payload), *[http, payload] * with_content

    return archives.select("path", "content").mapInArrow(lambda b: _batches(rows(b), schema, 7), ddl)


def mark_revisits(archives: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """All records of the archives, with ``first``: the earlier capture that a revisit refers to."""
    earliest = (
        read_arc(archives, with_content=False)
        .filter((F.col("type") == "response") & (F.col("payload_bytes") >= min_bytes))
        .groupBy("digest")
        .agg(F.min(F.struct("date", "url", "record_id")).alias("first"), F.count(F.lit(1)).alias("captures"))
        .filter("captures > 1")
        .select(F.col("digest").alias("first_digest"), "first")
    )
    records = read_arc(archives)
    repeated = (F.col("digest") == F.col("first_digest")) & (F.col("type") == "response")
    first = F.when(F.col("first.record_id") != F.col("record_id"), F.col("first"))
    return records.join(earliest, repeated, "left").withColumn("first", first).drop("first_digest")


def _header(name: str, value) -> F.Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def warc_text(records: DataFrame) -> DataFrame:
    """One WARC record per row, without its end, from what ``mark_revisits`` returns."""
    is_revisit = F.col("first").isNotNull()
    block = F.when(is_revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    content_type = F.when(F.col("type") == "response", "application/http;msgtype=response").otherwise(F.col("content_type"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(is_revisit, "revisit").otherwise(F.col("type"))),
        _header("WARC-Record-ID", F.col("record_id")),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        _header("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        _header("WARC-Payload-Digest", F.col("digest")),
        _header("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.col("first.record_id")),
        _header("WARC-Refers-To-Target-URI", F.col("first.url")),
        _header("WARC-Refers-To-Date", F.col("first.date")),
        _header("Content-Type", content_type),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return records.select(F.concat(F.encode(head, "UTF-8"), block).cast("string").alias("value"))


def convert_archives(archives: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write the WARC equivalents of ARC archives as gzipped files into a new ``folder``."""
    text = warc_text(mark_revisits(archives, min_bytes))
    text.write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def warc_records(path: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each WARC record."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path} has no valid record where one should start")
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
        yield header, _take(stream, int(header["content-length"]), path)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in ``folder``; payloads of responses are checked against their digests.

    A revisit has the payload size of the record that it refers to.
    """
    schema = _arrow(WARC_SCHEMA)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                for header, block in warc_records(path.as_py(), content.as_py()):
                    kind, digest = header["warc-type"], header["warc-payload-digest"]
                    payload = _http_parts(block)[1]
                    if kind != "revisit" and digest != "sha256:" + hashlib.sha256(payload).hexdigest():
                        raise ValueError(f"{header['warc-record-id']} in {path} does not match its digest")
                    size = None if kind == "revisit" else len(payload)
                    names = "warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to"
                    yield *map(header.get, names), digest, size

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    ensure_checkpoint_dir(spark)
    records = files.select("path", "content").mapInArrow(lambda b: _batches(rows(b), schema, 6), WARC_SCHEMA).checkpoint()
    referred = records.filter(F.col("type") == "response").select(
        F.col("record_id").alias("refers_to"),
        F.col("url").alias("refers_to_url"),
        F.col("date").alias("refers_to_date"),
        F.col("payload_bytes").alias("first_bytes"),
    )
    return records.join(referred, "refers_to", "left").select(
        "record_id", "type", "url", "date", "refers_to", "refers_to_url", "refers_to_date", "digest",
        F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"),
    )
