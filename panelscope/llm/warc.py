"""WARC archives: written from pages, read back and assembled into captures.

Each capture is a transaction of three records: the request, the response (or
a revisit, if another page had the same payload) and the crawler's metadata.
Request and metadata name the response as concurrent to them. Other crawlers
name their records in other directions, which is read as well. Archives are
written and listed by Spark, so they may lie in any store it reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed

#: Records in one archive file, at most; a file is read by one task at a time.
FILE_RECORDS = 5_000
_END = "\r\n"
#: Records that stand for a capture.
RESPONSES = ("response", "revisit")


def base32(hex_digits: Column) -> Column:
    """160 bits in hexadecimal as 32 upper-case base-32 letters."""
    digits = [F.lpad(F.conv(F.substring(hex_digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, record_id: Column, kind_of_block: str, block: Column, *more: Column) -> Column:
    """A record without the two line ends that close it; ``more`` headers may be NULL, which leaves them out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    headers = F.concat_ws(
        _END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
        *more, F.lit(f"Content-Type: {kind_of_block}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(headers, F.lit(_END * 2), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped archives to the new folder ``path``.

    Of pages whose payloads are equal and at least ``least_bytes`` long, that
    with the largest ``page_id`` is written whole and the others as revisits of
    it. NULL html is an empty payload. A row repeated whole is written once.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    # One page may have been fetched from several URLs, each fetch being a capture of its own.
    page = F.struct("page_id", F.hex(F.xxhash64("url")).alias("address"))
    keys = checkpointed(pages.select(
        page.alias("page"), F.sha1(html.cast("binary")).alias("sha"), F.octet_length(html).alias("bytes")))
    if not keys.groupBy("page", "sha").count().filter("count > 1").isEmpty():
        pages = pages.select("page_id", "url", html.alias("html")).dropDuplicates()
        keys = keys.distinct()
    first = keys.filter(F.col("bytes") >= least_bytes).groupBy("sha").agg(
        F.max("page").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Only copies need a second look at the corpus; their first pages are few beside all pages.
    copies = keys.join(first, "sha").filter("NOT page <=> first").select(
        F.col("page").alias("_page"), F.col("sha").alias("_sha"), "first")
    rows = pages.select("page_id", "url", page.alias("page"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha")).join(
        copies, F.col("page").eqNullSafe(F.col("_page")) & (F.col("sha") == F.col("_sha")), "left")

    named = lambda part, page="page": F.concat(
        F.lit(f"<urn:{part}:"), F.col("sha"), F.lit(":"), F.col(f"{page}.address"), F.lit(":"),
        F.coalesce(F.col(f"{page}.page_id").cast("string"), F.lit("none")), F.lit(">"))
    # A line end or space can't stand in a header.
    target = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"))
    when = F.lit(f"WARC-Date: {date}")
    response = named("response")
    again = F.col("_sha").isNotNull()
    together = F.concat(F.lit("WARC-Concurrent-To: "), response)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=UTF-8{_END}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_END * 2), F.when(again, "").otherwise(F.col("html")))
    records = F.array(
        _record("request", named("request"), "application/http; msgtype=request",
                F.lit(f"GET / HTTP/1.1{_END * 2}"), when, target, together),
        _record(F.when(again, "revisit").otherwise("response"), response, "application/http; msgtype=response", http,
                when, target, F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha"))),
                F.when(again, F.concat(F.lit("WARC-Refers-To: "), named("response", "first")))),
        _record("metadata", named("metadata"), "application/warc-fields",
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_END)),
                when, target, together))
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse(archive: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (names in lower case, each with all its values) and block of every record of an uncompressed archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        headers: dict[str, list[str]] = {}
        while line := archive.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.lower(), []).append(value.strip())
        size = int(headers["content-length"][0])
        block = archive.read(size)
        if len(block) < size:
            raise ValueError(f"the archive ends within {headers['warc-record-id'][0]}")
        yield headers, block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: ``type, id, concurrent_to, refers_to, uri, digest, http_length, fields, payload``.

    A response's ``digest`` and ``http_length`` are those of the payload that was
    read; if its headers name others, the archive is damaged and reading fails.
    Revisits have no payload, so theirs are as the headers say. ``concurrent_to``
    lists all records that a record names. Archives are unpacked record by record.
    """
    names = ["type", "id", "concurrent_to", "refers_to", "uri", "digest", "http_length", "fields", "payload"]
    kinds = [pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 3, pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    length = fields = payload = None
                    head = {name: values[0] for name, values in headers.items()}
                    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    if head["warc-type"] in RESPONSES:
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = next((int(x[15:]) for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")), None)
                        if head["warc-type"] == "response":
                            read = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                            if length not in (None, read[0]) or digest not in (None, read[1]):
                                raise ValueError(f"the payload of {head['warc-record-id']} is not what its headers say")
                            length, digest = read
                    elif head["warc-type"] == "metadata":
                        fields = block.decode("utf-8", "replace")
                    rows.append((head["warc-type"], head["warc-record-id"], headers.get("warc-concurrent-to", []),
                                 head.get("warc-refers-to"), head.get("warc-target-uri"),
                                 digest, length, fields, payload))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, "type string, id string, concurrent_to array<string>, refers_to string, uri string, "
                                 "digest string, http_length long, fields string, payload binary")


def _capture_of(records: DataFrame) -> DataFrame:
    """``id, capture``: for each record beside a response the response's id.

    Either may name the other, or both may be linked by one record between them,
    such as metadata that name the request only.
    """
    named = records.select("id", F.explode("concurrent_to").alias("other"))
    links = named.unionByName(named.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()
    responses = records.filter(F.col("type").isin(*RESPONSES)).select(F.col("id").alias("other"), F.col("id").alias("capture"))
    beside = links.join(responses, "other").select("id", "capture")
    further = links.join(beside.withColumnRenamed("id", "other"), "other").select("id", "capture")
    return beside.unionByName(further.join(beside.select("id"), "id", "left_anti")).distinct()


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``uri`` and the nested ``response``, ``request`` and ``metadata``.

    ``response`` holds its ``type``, ``id``, ``refers_to``, ``digest``,
    ``http_length`` and ``payload``, which may be dropped from ``records``
    before. ``metadata`` lists all metadata records of the capture. A capture
    without a request or metadata record has NULL there. ``records`` are gone
    through more than once, so materialize them if they come from archives.
    """
    is_request = F.col("type") == "request"
    parts = (
        records.filter(is_request | (F.col("type") == "metadata")).select("type", "id", "uri", "fields").join(_capture_of(records), "id")
        .groupBy("capture").agg(
            F.min(F.when(is_request, F.struct("id", "uri"))).alias("request"),
            F.sort_array(F.collect_list(F.when(~is_request, F.struct("id", "fields")))).alias("metadata"))
        .withColumn("metadata", F.when(F.size("metadata") > 0, F.col("metadata")))
    )
    response = [c for c in ("type", "id", "refers_to", "digest", "http_length", "payload") if c in records.columns]
    return records.filter(F.col("type").isin(*RESPONSES)).join(parts, F.col("id") == F.col("capture"), "left").select(
        "uri", F.struct(*response).alias("response"), "request", "metadata")
