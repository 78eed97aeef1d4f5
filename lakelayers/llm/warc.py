"""Web archives without repeated payloads.

Of records with the same payload one stays a response and the others become revisit records
that name it. Only digests, lengths and ids are grouped; a digest that many pages share is reduced to one row
before it is joined. Archives are WARC/1.1 text in gzip files: a record ends in two line breaks, which
is the separator that Spark's text source writes and reads, so files of any size are read as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def resolve_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` to ``page_id, url, html``.

    Of equal payloads of at least ``min_bytes`` the one with the largest ``page_id`` is the response. Rows that
    repeat that id, and all rows of a payload that has only null ids, are responses too. Null html is empty.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    heads = pages.select("page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"),
                         F.sha1(payload).alias("payload_digest"))
    first = (heads.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
             .agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return (heads.join(first, "payload_digest", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("_first"))).drop("_first"))


def _record(date: Column) -> Column:
    """One record's text, without the separator that ends it."""
    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(">"))

    is_revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    length = F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"), F.lit("\r\nWARC-Record-ID: "), urn("page_id"),
        F.lit("\r\nWARC-Date: "), F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(is_revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), urn("refers_to"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"), F.lit(END),
        http, F.when(is_revisit, "").otherwise(F.coalesce("html", F.lit(""))))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000) -> None:
    """Write a record for every page, with fresh headers, to gzip files in the new folder ``path``."""
    records = resolve_revisits(pages, min_bytes).select(_record(F.current_timestamp()).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read back each record's ids, type and full payload length and digest (a response's digest is computed anew)."""
    return spark.read.option("lineSep", END).text(path).mapInArrow(_parse, READ_SCHEMA)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records are headers and then a block of the length that they give, which may hold the separator itself."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    head: dict[str, str] | None = None
    block: list[bytes] = []
    missing = 0
    for batch in batches:
        rows = []
        for start in range(0, batch.num_rows, 256):
            for piece in batch.column(0).slice(start, 256).to_pylist():
                if head is not None:
                    part = piece.encode()
                    missing -= len(part) + (len(END) if block else 0)
                    block.append(part)
                    if missing > 0:
                        continue
                    rows.append(_row(head, END.encode().join(block)[:int(head["Content-Length"])]))
                    head = None
                    # A block that ends in a line break moves the separator forward: the next headers are in the same piece.
                    piece = part[len(part) + missing + len(END):].decode() if missing else ""
                if piece:
                    head = dict(line.split(": ", 1) for line in piece.split("\r\n")[1:])
                    block, missing = [], int(head["Content-Length"])
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if head is not None:
        raise ValueError(f"an archive ends inside record {head.get('WARC-Record-ID')}")


def _row(head: dict[str, str], block: bytes) -> dict:
    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number not in ("", "none") else None

    http, _, payload = block.partition(END.encode())
    is_revisit = head["WARC-Type"] == "revisit"
    length = int(http.decode().rpartition("Content-Length: ")[2]) if is_revisit else len(payload)
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:") if is_revisit else hashlib.sha1(payload).hexdigest()
    return {"page_id": page(head["WARC-Record-ID"]), "payload_bytes": length, "payload_digest": digest,
            "record_type": head["WARC-Type"], "refers_to": page(head.get("WARC-Refers-To"))}
