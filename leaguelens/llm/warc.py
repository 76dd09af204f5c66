"""WARC archives of web pages, written by Spark and read back in bounded chunks."""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.storage import prepare

RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, chunk_no int, last boolean, "
    "data binary, payload_bytes long, payload_digest string"
)
#: Chunk rows sent to Spark at once.
ROWS_A_BATCH = 16


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base32, 40 bits at a time."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, letters)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per row of ``page_id, url, html`` to gzip files in ``folder``.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the smallest ``page_id`` is stored as ``response``; the others
    become ``revisit`` records without a payload that refer to it.  A NULL
    ``html`` counts as empty, a NULL ``url`` leaves its header out, and rows
    without ``page_id`` can only revisit others.  Rows that repeat the smallest
    ``page_id`` of their payload are all responses.  Other columns are ignored.

    Spark's own text writer makes the files, each row one record and the
    record end its line separator, so files of failed tasks never count.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", html.alias("html"),
        F.octet_length(html).cast("long").alias("bytes"), base32_sha1(html).alias("digest"),
    )
    firsts = (
        rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    rows = rows.join(firsts, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    urn = lambda value: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(value.cast("string"), F.lit("none")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.col("page_id"))),
        header("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("X-Payload-Length", F.col("bytes").cast("string")),
        F.when(
            revisit,
            F.concat(header("WARC-Refers-To", urn(F.col("first"))), header("WARC-Profile", F.lit(REVISIT_PROFILE))),
        ).otherwise(""),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", (F.when(revisit, 0).otherwise(F.col("bytes")) + len(HTTP_HEAD)).cast("string")),
        F.lit("\r\n" + HTTP_HEAD),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Read archives as a table of payload chunks of at most ``chunk_bytes`` bytes.

    One row per record and chunk number.  ``payload_bytes`` and
    ``payload_digest`` cover the payload up to and including the chunk, so the
    row marked ``last`` has those of the whole payload; no reader ever holds a
    whole one.  An empty payload has one empty chunk.  A revisit has one row
    without data, with the length and digest that its headers state.
    """
    prepare(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for row in _chunks(path, chunk_bytes):
                    rows.append(row)
                    if len(rows) == ROWS_A_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("chunk_no", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ])
    return files.mapInArrow(read, CHUNKS)


def _open(path: str) -> io.BufferedReader:
    """Stream a gzip file of any store that Arrow reaches."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:/", "file:///", 1)
    system, inner = FileSystem.from_uri(path)
    return io.BufferedReader(system.open_input_stream(inner, compression="gzip"), 1 << 18)


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    value = (urn or "").removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return int(value) if value.lstrip("-").isdigit() else None


def _chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of one archive file."""
    with _open(path) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = _headers(stream)
            left = int(head["content-length"])
            row = {
                "page_id": _page(head.get("warc-record-id")), "url": head.get("warc-target-uri"),
                "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")),
            }
            while (http := stream.readline()) and (left := left - len(http)) and http.strip():
                pass
            if row["record_type"] == "revisit":
                yield row | {
                    "chunk_no": 0, "last": True, "payload_bytes": int(head["x-payload-length"]),
                    "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                }
                continue
            digest, size, number = hashlib.sha1(), 0, 0
            while left or not number:
                data = stream.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"{path} ends within the record of page {row['page_id']}")
                left, size = left - len(data), size + len(data)
                digest.update(data)
                yield row | {
                    "chunk_no": number, "last": not left, "data": data, "payload_bytes": size,
                    "payload_digest": base64.b32encode(digest.digest()).decode(),
                }
                number += 1
