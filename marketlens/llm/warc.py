"""Web archives of crawled pages, and captures assembled from their records.

A capture is a transaction of three WARC records: request, response (or
revisit, when an earlier page has the same payload) and metadata.  The latter
two kinds point at the response's record by ``WARC-Concurrent-To``, wherever in
the archives they lie; reading joins them to one nested row per capture.

Archives are gzip files that Spark's text source writes and reads, so they can
lie in any storage it reaches.  Records are found by their version line and
checked against ``Content-Length``, so a payload may contain anything.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_dir
from marketlens.sources.tables import read_table

VERSION_LINE = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: five hexadecimal digits make four base32 digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, begin, 5), 16, 32), 4, "0") for begin in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], body: Column) -> Column:
    """One record as text, without the two line ends that close it.  Null headers are left out."""
    lines = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id), *headers,
             ("Content-Length", F.octet_length(body).cast("string"))]
    return F.concat(F.lit(VERSION_LINE), *[
        F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in lines
    ], F.lit("\r\n"), body)


def _one_line(value: Column) -> Column:
    return F.translate(value, "\r\n", "  ")


def write_archives(pages: DataFrame, path: str, captured_at: str, least_revisit_bytes: int = 0,
                   id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write one capture per row of ``pages`` to a new folder of archives at ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the smallest id is written whole and the others as revisits without
    payload.  A null payload is empty, a null URL leaves its header out.  A row
    without an id is a revisit if any other page has its payload, else whole.
    Rows that repeat the smallest id are all written whole."""
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), payload.alias("payload"),
                        payload_digest(payload.cast("binary")).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    is_revisit = (F.octet_length("payload") >= least_revisit_bytes) & F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    captures = rows.join(first, "digest", "left").select(
        "page", "url", "payload", "digest", F.coalesce(is_revisit, F.lit(False)).alias("revisit"), "first",
        *[F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias(name) for name in ("response_id", "request_id", "metadata_id")])

    url = _one_line(F.col("url"))
    common = [("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", url)]
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    concurrent = ("WARC-Concurrent-To", F.col("response_id"))
    target = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:]+://[^/?#]*([^#]*)", 1)
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:]+://([^/?#]*)", 1)
    request = F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)),
                       F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(RECORD_END))
    fields = F.concat(
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page").cast("string"), F.lit("\r\n")), F.lit("")),
        F.when(F.col("revisit"), F.concat(F.lit("revisit-of: "), F.col("first").cast("string"), F.lit("\r\n"))).otherwise(""))
    kind = lambda name: ("Content-Type", F.lit(name))
    records = F.array(
        _record("request", F.col("request_id"), [*common, concurrent, kind("application/http; msgtype=request")], request),
        F.when(F.col("revisit"), _record(
            "revisit", F.col("response_id"),
            [*common, digest, ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             kind("application/http; msgtype=response")], http),
        ).otherwise(_record("response", F.col("response_id"), [*common, digest, kind("application/http; msgtype=response")],
                            F.concat(http, "payload"))),
        _record("metadata", F.col("metadata_id"), [*common, concurrent, kind("application/warc-fields")], fields))
    captures.select(F.explode(records).alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _whole_records(values):
    """Headers and body of each record.  A piece that ends before its
    ``Content-Length`` was cut at a version line inside the body: the next is its rest."""
    waiting = None
    for value in values:
        if waiting is not None:
            value = waiting + VERSION_LINE.encode() + value
            waiting = None
        head, gap, body = value.partition(RECORD_END.encode())
        if not gap:
            continue
        headers = _fields(head)
        length = int(headers.get("content-length", 0))
        if len(body) < length:
            waiting = value
        else:
            yield headers, body[:length]


def _parse(with_payload: bool):
    def run(batches):
        values = (value for batch in batches for value in batch.column(0).to_pylist())
        rows = []
        for headers, body in _whole_records(values):
            kind = headers.get("warc-type")
            own = headers.get("warc-record-id")
            payload, size, digest, fields = None, None, None, None
            if kind in ("response", "revisit"):
                http, _, payload = body.partition(RECORD_END.encode())
                if kind == "response":
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                else:
                    size = int(_fields(http).get("content-length", 0))
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    payload = None
            elif kind == "metadata":
                fields = list(_fields(body).items())
            rows.append((headers.get("warc-concurrent-to", own), kind, own, headers.get("warc-target-uri"), headers.get("warc-date"),
                         size, digest, payload if with_payload else None, fields, body.decode("utf-8", "replace") if kind == "request" else None))
            if len(rows) == 500:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return run


_TYPES = {"capture": pa.string(), "type": pa.string(), "record_id": pa.string(), "url": pa.string(), "date": pa.string(),
          "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
          "fields": pa.map_(pa.string(), pa.string()), "request": pa.string()}


def _batch(rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES.values())], list(_TYPES))


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per capture in the archives at ``path``: its ``response``, ``request`` and
    ``metadata`` records as structs, null where a record is missing.

    Size and digest of a response are taken from the payload that was read."""
    pieces = spark.read.option("lineSep", VERSION_LINE).text(path).select(F.col("value").cast("binary"))
    records = pieces.mapInArrow(_parse(with_payload), (
        "capture string, type string, record_id string, url string, date string, payload_bytes long, payload_digest string, "
        "payload binary, fields map<string,string>, request string"))
    one = lambda kinds, *columns: F.first(F.when(F.col("type").isin(*kinds), F.struct(*columns)), ignorenulls=True)
    response = ["type", "record_id", "url", "date", "payload_bytes", "payload_digest", *["payload"] * with_payload]
    return records.groupBy("capture").agg(
        one(("response", "revisit"), *response).alias("response"),
        one(("request",), "record_id", F.col("request").alias("head")).alias("request"),
        one(("metadata",), "record_id", "fields").alias("metadata"))


def archived_pages(spark, base_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the archives back and return each page's capture."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path, "2026-01-01T00:00:00Z")
    captures = read_captures(spark, path, with_payload=False)
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("metadata.fields")["revisit-of"].cast("long").alias("refers_to"),
        F.col("response.url").alias("url"))
