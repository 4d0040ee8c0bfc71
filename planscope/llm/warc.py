"""Web archives: pages written as WARC records, and records assembled into captures.

A capture is what one request brought: the request, its response (or a revisit
record that refers to an earlier response with the same payload) and metadata.
The records name each other in ``WARC-Concurrent-To``; archives keep them in any order.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.session import shared_folder
from planscope.sources.tables import read_table

END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, uri: Column, url: Column, date: str, content_type: str, block: Column, *headers: Column) -> Column:
    """One record without its closing blank lines. A null header is left out."""
    lines = [
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), uri), F.concat(F.lit("WARC-Target-URI: "), url), F.lit(f"WARC-Date: {date}"), *headers,
        F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 1000) -> None:
    """Writes a request, a response or revisit, and a metadata record per page as gzipped WARC files into ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html``, and gives the same rows in
    the same order whenever it is read, as a table does. Of pages with equal
    payloads of at least ``least_bytes``, the one with the greatest id is the
    response that the others revisit. A null payload is empty; characters that a
    header can't hold are escaped in the URL.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.monotonically_increasing_id().alias("row"))
    large = F.octet_length("html") >= least_bytes
    first = rows.where(large).groupBy("digest").agg(F.count("*").alias("copies"), F.max(F.struct("page_id", "row")).alias("kept"))
    first = first.where("copies > 1").select("digest", F.col("kept.row").alias("kept"))
    told = rows.join(first, "digest", "left").withColumn("original", F.when(large & (F.col("kept") != F.col("row")), F.col("kept")))

    def uri(kind: str, row: str) -> Column:
        h = F.md5(F.concat(F.lit(f"{kind}:"), F.col(row).cast("string")).cast("binary"))
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))

    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("about:blank")), r"[\x00-\x20]", "%20")
    capture = uri("response", "row")
    together = F.concat(F.lit("WARC-Concurrent-To: "), capture)
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    head = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END)
    response = _record("response", capture, url, date, "application/http;msgtype=response", F.concat(head, F.col("html")), digest)
    revisit = _record("revisit", capture, url, date, "application/http;msgtype=response", head, digest, F.lit(f"WARC-Profile: {_PROFILE}"), F.concat(F.lit("WARC-Refers-To: "), uri("response", "original")))
    request = _record("request", uri("request", "row"), url, date, "application/http;msgtype=request", F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1" + END)), together)
    fields = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    metadata = _record("metadata", uri("metadata", "row"), url, date, "application/warc-fields", fields, together)
    records = told.select(F.explode(F.array(request, F.when(F.col("original").isNull(), response).otherwise(revisit), metadata)).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(folder)


def _parse(header: bytes, block: bytes) -> dict:
    lines = [line.partition(b":") for line in header.decode("utf-8", "replace").encode().split(b"\r\n")[1:]]
    named: dict[str, list[str]] = {}
    for name, _, value in lines:
        named.setdefault(name.strip().lower().decode(), []).append(value.strip().decode())
    one = lambda name: named.get(name, [None])[0]
    kind, payload = one("warc-type"), block
    if (one("content-type") or "").startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    given = (one("warc-payload-digest") or "").rpartition(":")[2].lower() or None
    whole = kind != "revisit"
    return {
        "record_id": one("warc-record-id"), "type": kind, "url": one("warc-target-uri"), "date": one("warc-date"),
        "concurrent_to": named.get("warc-concurrent-to", []), "refers_to": one("warc-refers-to"),
        "payload_bytes": len(payload) if whole else None, "payload_digest": hashlib.sha1(payload).hexdigest() if whole else given,
        "fields": payload.decode("utf-8", "replace") if kind in ("metadata", "request") else None, "payload": payload if kind == "response" else None,
    }


_FIELDS = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("date", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("fields", pa.string()), ("payload", pa.binary())])


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzipped WARC files in ``folder``.

    A gzipped file is read by one task from start to end, so records are put
    together again by their ``Content-Length`` however many blank lines a payload
    has; only one record at a time is in memory. ``payload_digest`` (SHA-1) and
    ``payload_bytes`` are those of the payload itself; a revisit record has no
    payload, so its length is null and its digest the one that it states.
    """
    names = [n for n in _FIELDS.names if payloads or n != "payload"]
    schema = pa.schema([_FIELDS.field(n) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, need, header, rows, held = [], 0, None, b"", [], 0
        for batch in batches:
            for part in batch.column("value"):
                part = part.as_py() + b"\r\n\r\n"
                if need is None:
                    header = part.strip()
                    if not header:
                        continue  # the end of a payload that closed with a line break
                    if not header.startswith(b"WARC/"):
                        raise ValueError(f"no WARC record begins with {header[:40]!r}")
                    lengths = [line.partition(b":")[2] for line in header.split(b"\r\n") if line.lower().startswith(b"content-length:")]
                    need, parts, size = int(lengths[0]), [], 0
                    continue
                parts.append(part)
                size += len(part)
                if size >= need + 4 or size >= need and b"".join(parts)[need:].strip() == b"":
                    rows.append(_parse(header, b"".join(parts)[:need]))
                    need, held = None, held + size
                    if held > 1 << 22 or len(rows) > 5000:
                        yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in rows], schema=schema)
                        rows, held = [], 0
        if need is not None:
            raise ValueError("an archive ends inside a record")
        if rows:
            yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in rows], schema=schema)

    kinds = "record_id string, type string, url string, date string, concurrent_to array<string>, refers_to string, payload_bytes long, payload_digest string, fields string" + ", payload binary" * payloads
    return spark.read.option("lineSep", END).text(folder).select(F.col("value").cast("binary").alias("value")).mapInArrow(parse, kinds)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``response`` (a response or revisit record), ``requests`` and ``metadata``.

    Records belong together if either names the other in ``concurrent_to``.
    Requests and metadata whose response isn't there form a capture without one,
    under the id that they name.
    """
    main = F.col("type").isin("response", "revisit")
    whole = F.struct(*(F.col(c) for c in records.columns if c not in ("concurrent_to", "payload")))
    responses = records.where(main).select(F.col("record_id").alias("capture_id"), F.struct(*(F.col(c) for c in records.columns if c != "concurrent_to")).alias("response"))
    others = records.where(~main).select("record_id", "concurrent_to", F.col("type").alias("kind"), whole.alias("record"))
    named = others.select(F.explode("concurrent_to").alias("capture_id"), "kind", "record")
    naming = records.where(main).select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("record_id"))
    members = named.unionByName(others.join(naming, "record_id").select("capture_id", "kind", "record"))
    grouped = members.groupBy("capture_id").agg(*(F.collect_set(F.when(F.col("kind") == kind, F.col("record"))).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))))
    return responses.join(grouped, "capture_id", "full_outer").select("capture_id", "response", "requests", "metadata")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` as archives into ``folder``, reads them back and returns what they say of each page.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the page whose
    response a revisit refers to. A revisit's payload is that response's.
    """
    write_archives(pages, folder)
    captures = assemble_captures(read_records(pages.sparkSession, folder, payloads=False)).where("response is not null")
    page = F.nullif(F.regexp_extract(F.col("metadata")[0]["fields"], "page-id: (.*)", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    told = captures.select("capture_id", page.alias("page_id"), "response.type", "response.refers_to", "response.payload_bytes", "response.payload_digest")
    first = told.where("type = 'response'")
    originals = first.select(F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("payload_bytes").alias("original_bytes"))
    revisits = told.where("type = 'revisit'").drop("payload_bytes").join(originals, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type")]
    return first.select(*columns, F.lit(None).cast(pages.schema["page_id"].dataType).alias("refers_to")).unionByName(
        revisits.withColumnRenamed("original_bytes", "payload_bytes").select(*columns, F.col("original").alias("refers_to")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page archived as WARC, and how it reads back."""
    return archive_pages(read_table(spark, data_dir, "pages"), shared_folder(spark, "archives"))
