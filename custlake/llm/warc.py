"""Write web pages to WARC archives, storing each payload once, and read them back.

Payloads are matched by their SHA-1 digest. The page with the smallest id
keeps its payload in a ``response`` record; later captures of the same
payload become short ``revisit`` records that name it. Spark's text writer
produces the archives: a record is one row, and the line separator is the
blank lines that end a WARC record, so files are written, compressed,
committed and retried like any other Spark output, on any file system.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import common
from custlake.sources.storage import new_workspace

END_OF_RECORD = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_DATE = "2025-01-01T00:00:00Z"
#: A file's records are read by one task, so a file holds a bounded number.
RECORDS_PER_FILE = 4000
RECORD_SCHEMA = ("page_id long, url string, record_type string, payload_digest string, "
                 "payload_bytes long, refers_to long, html string")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes as 32 base-32 characters."""
    digest = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four base-32 digits.
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    A NULL ``html`` is an empty payload. Among pages with equal payloads of at
    least ``min_bytes``, the smallest ``page_id`` is a ``response`` (repeated
    rows of it too), the others are ``revisit`` records that refer to it.
    Pages without an id never stand for others: they are revisits where a page
    with an id has their payload, else responses.
    """
    added = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.drop(*added).withColumns(
        {"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": base32_sha1(payload)})
    firsts = hashed.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_copies")) \
        .where("_copies > 1").drop("_copies")
    marked = common.join_lookup(hashed, firsts, ["payload_digest"], ["page_id", "url"])
    revisit = F.coalesce(~F.col("_first").eqNullSafe(F.col("page_id")) & F.col("_first").isNotNull(),
                         F.lit(False))
    return marked.withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("_first")),
    }).drop("_first").select(*[c for c in pages.columns if c not in added], *added)


def _record_id(page_id: Column, digest: Column) -> Column:
    """A record id that follows from the page and its payload, so that reruns agree."""
    name = F.md5(F.concat_ws("|", page_id, digest))
    parts = [F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value; control characters are percent-encoded."""
    text = F.regexp_replace(value.cast("string"), "[\\x00-\\x1F\\x7F]", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), text, F.lit("\r\n")), F.lit(""))


def warc_records(resolved: DataFrame) -> DataFrame:
    """One text column ``value``: the page's WARC record without the blank lines that end it."""
    is_revisit = F.col("record_type") == "revisit"
    body = F.when(is_revisit, F.lit(HTTP_HEAD)).otherwise(
        F.concat(F.lit(HTTP_HEAD), F.coalesce("html", F.lit(""))))
    digest = F.col("payload_digest")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), digest)),
        _header("WARC-Date", F.lit(CAPTURE_DATE)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        _header("WARC-Profile", F.when(is_revisit, F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.when(is_revisit, _record_id(F.col("refers_to"), digest))),
        _header("Page-Id", F.col("page_id")),
        _header("Refers-To-Page-Id", F.col("refers_to")),
        _header("Payload-Length", F.col("payload_bytes")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return resolved.select(F.concat(head, body).alias("value"))


def write_archives(resolved: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write compressed archives of at most ``records_per_file`` records to a new folder."""
    warc_records(resolved).write.option("lineSep", END_OF_RECORD).option("compression", "gzip") \
        .option("maxRecordsPerFile", records_per_file).text(folder)


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and content of each record; contents are cut by their stated length."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for headers, block in _records(gzip.open(io.BytesIO(content))):
                number = lambda name: int(headers[name]) if name in headers else None
                payload = block.partition(b"\r\n\r\n")[2]
                rows.append((
                    number("Page-Id"), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                    headers["WARC-Payload-Digest"].removeprefix("sha1:"), number("Payload-Length"),
                    number("Refers-To-Page-Id"),
                    None if headers["WARC-Type"] == "revisit" else payload.decode("utf-8")))
                if len(rows) == 500:
                    yield pd.DataFrame(rows, columns=columns).astype(_NULLABLE)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype(_NULLABLE)


_NULLABLE = {"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder.

    ``html`` is NULL for revisits; their payload is that of the response whose
    ``page_id`` is ``refers_to``. For responses, digest and length are taken
    from the payload as read.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    read = files.mapInPandas(_parse_files, RECORD_SCHEMA)
    return read.withColumns({
        "payload_digest": F.when(F.col("html").isNotNull(), base32_sha1(F.col("html")))
        .otherwise(F.col("payload_digest")),
        "payload_bytes": F.coalesce(F.octet_length("html").cast("long"), "payload_bytes"),
    })


def archive_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new folder and list the records read back from it."""
    pages = common.pages(spark, tables_dir).select("page_id", "url", "html")
    folder = f"{new_workspace(spark, 'warc')}/archives"
    write_archives(resolve_revisits(pages), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
