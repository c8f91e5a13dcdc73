"""Web archives in the WARC format: written with repeated payloads stored once, read back, and indexed."""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm.files import new_shared_folder, read_file, write_file
from blightcast.llm.losertree import merge_runs
from blightcast.session import cut_lineage

END = "\r\n"
FILE_BYTES, CHUNK = 1 << 25, 1 << 16
CAPTURES_PER_RANGE = 100_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured string, page_id long, record_type string, payload_digest string, "
           "payload_bytes long, refers_to long, file string, offset long, length long")
FIELDS = pa.schema([(f.split()[0], pa.int64() if f.split()[1] == "long" else pa.string()) for f in CAPTURE.split(", ")])


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, captured: Column, least: int = 0) -> DataFrame:
    """One WARC record per row of ``pages`` (page_id, url, html), as text without the blank lines that end it.

    Of rows whose payloads are equal and have at least ``least`` bytes, that with
    the smallest page_id holds the payload, and the others refer to it.  Rows that
    repeat this page_id too, and payloads that only rows without page_id have, are
    all stored.  A missing html is an empty payload, a missing url an empty address.
    """
    text = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                        text.alias("html"), payload_digest(text).alias("digest"), F.octet_length(text).alias("size"),
                        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    digests = cut_lineage(pages.select("page_id", payload_digest(text).alias("digest"), F.octet_length(text).alias("size"))
                          .where(F.col("size") >= least))
    repeated = (digests.groupBy("digest", "size").agg(F.min("page_id").alias("first_id"), F.count("*").alias("rows"))
                .where("rows > 1").select("digest", "first_id"))
    # payloads meet their first_id by page_id as well, so the copies of a frequent one are spread over all tasks
    firsts = digests.join(repeated, "digest").select(
        F.col("digest").alias("own_digest"), F.col("page_id").alias("own_id"), "first_id").distinct()
    joined = rows.join(firsts, (F.col("digest") == F.col("own_digest")) & F.col("page_id").eqNullSafe(F.col("own_id")), "left")
    again = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(END + END))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    name = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    return joined.select(F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"))), line("WARC-Date", F.coalesce("captured", F.lit(""))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(line("WARC-Refers-To", name(F.col("first_id"))), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block).alias("value"))


def write_archives(pages: DataFrame, folder: str, captured: Column, least: int = 0) -> DataFrame:
    """Write ``records`` into archive files, each record compressed by itself, and return the list of files.

    A file is closed once it has 32 MB.  Only listed files belong to the archive: a
    task that runs again writes new ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        close = lambda: pa.record_batch([pa.array([write_file(folder, b"".join(held))])], ["file"])
        for batch in batches:
            for value in batch.column(0):
                held.append(gzip.compress((value.as_py() + END + END).encode("utf-8"), 3, mtime=0))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    return cut_lineage(records(pages, captured, least).mapInArrow(write, "file string"))


def members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each record of a compressed archive."""
    at = 0
    while at < len(data):
        start, parts, inflate = at, [], zlib.decompressobj(wbits=31)
        while not inflate.eof:
            parts.append(inflate.decompress(data[at:at + CHUNK]))
            at = min(len(data), at + CHUNK) - len(inflate.unused_data)
        yield start, at - start, b"".join(parts)


def url_key(url: str) -> str:
    """An address as indexes sort it: host from its last part to its first without www, then path and query, in lower case."""
    try:
        parts = urlsplit(url.lower())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def captures(data: bytes, file: str) -> Iterator[dict]:
    """The records of one archive; digests and sizes of stored payloads are taken from the payloads themselves."""
    for offset, length, record in members(data):
        body = record.index(b"\r\n\r\n") + 4
        fields = dict(line.split(": ", 1) for line in record[:body - 4].decode("utf-8").split(END)[1:])
        end = body + int(fields["Content-Length"])
        start = record.index(b"\r\n\r\n", body) + 4
        stored = fields["WARC-Type"] == "response"
        size = int(re.search(rb"Content-Length: (\d+)", record[body:start])[1])
        number = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
        yield {"url_key": url_key(fields["WARC-Target-URI"]), "captured": fields["WARC-Date"],
               "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
               "payload_digest": b32encode(sha1(memoryview(record)[start:end]).digest()).decode() if stored
               else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               "payload_bytes": end - start if stored else size, "refers_to": number("WARC-Refers-To"),
               "file": file, "offset": offset, "length": length}


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured"], row["page_id"] is not None, row["page_id"] or 0, row["file"], row["offset"]


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The captures of the listed archives, those of each as a run sorted by address and time, with their ``place`` in it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                run = sorted(captures(read_file(folder, name), name), key=_order)
                table = pa.RecordBatch.from_pylist(run, schema=FIELDS)
                yield table.append_column("place", pa.array(range(len(run)), pa.int64()))

    return files.select("file").mapInArrow(read, f"{CAPTURE}, place long")


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures in one order: by address, then time, so that each address has its history in one stretch.

    Addresses are cut into ranges of about a hundred thousand captures, a frequent
    address into several.  Each range's share of every run arrives sorted and is merged.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                shares.setdefault(row["file"], []).append((_order(row), row))
        merged = merge_runs(shares.values())
        while some := [row for _, (_, row) in zip(range(10_000), merged)]:
            yield pa.RecordBatch.from_pylist(some, schema=FIELDS)

    ranges = runs.count() // CAPTURES_PER_RANGE + 1
    spread = runs.repartitionByRange(ranges, "url_key", "captured", "page_id", "file", "offset")
    return spread.sortWithinPartitions("file", "place").drop("place").mapInArrow(merge, CAPTURE)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all landed pages in the shared folder, read the archives back and index them.

    Pages land without a capture time; their numbers, which rise with it, stand in as seconds.
    """
    target = new_shared_folder(spark, "archives")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    files = write_archives(pages, target, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    index = merge_index(cut_lineage(read_archives(files, target)))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured", "file", "offset", "length")
