"""Web archives: writing pages as WARC records and putting them together again.

Pages are stored as HTTP responses with chunked transfer framing.  Blocks over
``SEGMENT`` bytes are split into a first segment and continuation records.
Reading groups the segments by the record they began with, orders them by
segment number, verifies the total length and removes the chunk framing.
Equal payloads are stored once; other pages refer to the first of them.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.store import new_folder, stored

SEGMENT = 64 * 1024
CHUNK = 16 * 1024
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("origin_id", pa.string()),
        ("segment", pa.int32()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)


def text_cuts(body: bytes, size: int) -> Iterator[bytes]:
    """Parts of UTF-8 text of at most ``size`` bytes (at least 4), never inside a character."""
    low = 0
    while low < len(body):
        high = min(low + size, len(body))
        while high < len(body) and body[high] & 0xC0 == 0x80:
            high -= 1
        yield body[low:high]
        low = high


def warc_records(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[str]:
    """The page's WARC records, each without the two line ends that close a record."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if refers_to is None:
        block += b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in text_cuts(payload, CHUNK)) + b"0\r\n\r\n"
    parts = list(text_cuts(block, SEGMENT))
    for number, part in enumerate(parts, 1):
        head = [
            "WARC/1.1",
            f"WARC-Type: {'continuation' if number > 1 else 'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}{f':{number}' if number > 1 else ''}>",
            "WARC-Date: 2024-01-01T00:00:00Z",
            f"Content-Length: {len(part)}",
        ]
        if number == 1:
            target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
            head += [f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
        if refers_to is not None:
            head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
        if len(parts) > 1:
            head.append(f"WARC-Segment-Number: {number}")
        if number > 1:
            head.append(f"WARC-Segment-Origin-ID: <urn:page:{page_id}>")
        if 1 < len(parts) == number:
            head.append(f"WARC-Segment-Total-Length: {len(block)}")
        yield "\r\n".join(head) + "\r\n\r\n" + part.decode()


def write_archives(pages: DataFrame, folder: str, least_shared: int = 100) -> str:
    """Write pages (page_id, url, html) as gzipped WARC files into ``folder``, which must not exist.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one
    with the smallest page_id is stored, the others become revisit records.  A null
    html is an empty payload, a null url ``about:blank``.  Page ids must be
    unique; pages without one are left out.  Other columns are ignored.
    """
    pages = pages.filter("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.filter(F.octet_length("html") >= least_shared).select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(shared, "digest").filter("page_id > refers_to").select("page_id", "refers_to")
    columns = pages.join(stored(revisits, "revisits"), "page_id", "left").select("page_id", "url", "html", F.sha2("html", 256).alias("digest"), "refers_to")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(low, 500).columns), strict=True)
                records = [r for i, url, html, digest, first in rows for r in warc_records(i, url, html.encode(), digest, first)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    # A text row ends with the separator, which here is what closes a WARC record.
    columns.mapInArrow(build, "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "zlib.compress.level", "BEST_SPEED"
    ).option("maxRecordsPerFile", 2000).text(folder)
    return folder


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one WARC file, gzipped or not, in the columns of ``RECORD``."""
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive))) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        head = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        block = file.read(int(head["content-length"]))
        number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
        yield (
            head.get("warc-record-id"),
            head.get("warc-type"),
            head.get("warc-refers-to"),
            head.get("warc-segment-origin-id") or head.get("warc-record-id"),
            number and int(number),
            total and int(total),
            block,
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every WARC record below ``folder``, one row each, segments still apart."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in parse_records(content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORD, strict=True)], schema=RECORD)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORD, strict=True)], schema=RECORD)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, "record_id string, record_type string, refers_to string, origin_id string, segment int, total_length long, block binary")


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP message without chunk framing; None where the framing is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:[^\r\n]*chunked", head):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].partition(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        n, at = int(size, 16), end + 2
        if not n:
            return b"".join(parts)
        if body[at + n : at + n + 2] != b"\r\n":
            return None
        parts.append(body[at : at + n])
        at += n + 2


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records with their payloads, from the rows of ``read_records``.

    Columns: record_id, record_type (of the first segment), refers_to, payload
    (binary).  The payload is null where a segment is missing or repeated, the
    total length differs or the chunk framing is broken; a revisit's is empty.
    Only segmented records are shuffled.
    """
    part = F.struct("segment", "record_type", "refers_to", "total_length", "block")
    whole = records.filter("segment is null").select("record_id", F.array(part).alias("parts"))
    split = records.filter("segment is not null").groupBy(F.col("origin_id").alias("record_id")).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = []
                for record_id, parts in zip(*(c.to_pylist() for c in batch.slice(low, 500).columns), strict=True):
                    block, numbers = b"".join(p["block"] for p in parts), [p["segment"] for p in parts]
                    good = numbers == [None] or numbers == list(range(1, len(parts) + 1)) and parts[-1]["total_length"] == len(block)
                    rows.append((record_id, parts[0]["record_type"], parts[0]["refers_to"], http_payload(block) if good and parts[0]["record_type"] != "revisit" else b"" if good else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return whole.unionByName(split).mapInArrow(join, "record_id string, record_type string, refers_to string, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder, read them back and describe every payload.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.  A
    revisit has the size and digest of the payload it refers to.
    """
    spark = pages.sparkSession
    records = reassemble(read_records(spark, write_archives(pages, new_folder(spark, "archives"))))
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    found = stored(
        records.select(
            number("record_id").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.when(F.col("record_type") == "revisit", number("refers_to")).alias("refers_to"),
        ),
        "payloads",
    )
    stands_for = found.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = found.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(stands_for, "refers_to", "left")
    return found.filter("record_type = 'response'").unionByName(again)
