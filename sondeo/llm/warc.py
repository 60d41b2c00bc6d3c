"""Archive web pages in WARC files, and read selected records back.

Each record is a gzip member of its own, so it can be read alone. While writing, tasks
index every record: file, offset, length, URL and digest. Readers start from
the index: selected records are sorted by place, neighbouring byte ranges are
joined to one read, and only those are fetched.

Pages with equal payloads are stored once: the page with the largest id has
the ``response``, the others are ``revisit`` records that refer to it. Equal
payloads are found by their SHA-1, as the format has it. File names are unique to an attempt; the
index lists only files of tasks that succeeded.

A null page is an empty payload. Rows with the same largest id and payload are
all responses. Pages without an id revisit one that has an id, or are responses if none does.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.texts import materialize, slices
from sondeo.session import read_table, work_dir
from sondeo.storage import create, read_range

INDEX = "page_id long, url string, digest string, type string, file string, offset long, length long"
RECORD = "page_id long, url string, type string, refers_to long, digest string, payload_bytes long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Selected ranges of a file this close together are read at once, up to the span of one read.
GAP = 64 << 10
SPAN = 8 << 20


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def name_of(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def id_of(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> tuple[bytes, str, str]:
    """A record as a gzip member, its type and its digest. ``response_id`` is the page that holds the payload."""
    digest = base32_sha1(payload)
    kind = "response" if page_id == response_id else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if kind == "response" else b"")
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": name_of(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "") or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": name_of(response_id) if kind == "revisit" else None,
        "WARC-Profile": PROFILE if kind == "revisit" else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n") + packer.flush(), kind, digest


def parse(member: bytes) -> tuple:
    """The fields of ``RECORD``. A response's digest and size are computed from its payload."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    common = id_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"]
    if fields["WARC-Type"] == "response":
        return *common, None, base32_sha1(payload), len(payload), payload
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return *common, id_of(fields["WARC-Refers-To"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, None


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page; the result is the index."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.unhex(F.sha1("html")))
    holders = pages.groupBy("sha").agg(F.max("page_id").alias("response_id"))
    placed = pages.join(holders.hint("shuffle_hash"), "sha").select("page_id", "url", "html", "response_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, offset, out = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in slices(batches, "html", 1 << 22):
            out = out or create(address)
            rows = []
            for page in batch.to_pylist():
                data, kind, digest = record(page["page_id"], page["url"], page["html"].encode(), page["response_id"], date)
                out.write(data)
                rows.append((page["page_id"], page["url"], digest, kind, address, offset, len(data)))
                offset += len(data)
            yield as_batch(rows, INDEX)
        if out:
            out.close()

    return materialize(placed.mapInArrow(write, INDEX), "warc-index")


def as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names)


def read_records(selected: DataFrame) -> DataFrame:
    """The records that rows of the index point to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True))
            first = 0
            while first < len(places):
                file, begin, length = places[first]
                end, last = begin + length, first + 1
                while last < len(places) and places[last][0] == file and places[last][1] - end <= GAP and places[last][1] - begin < SPAN:
                    end = max(end, places[last][1] + places[last][2])
                    last += 1
                data = read_range(file, begin, end - begin)
                yield as_batch([parse(data[o - begin : o - begin + n]) for _, o, n in places[first:last]], RECORD)
                first = last

    stretch = (F.col("offset") / SPAN).cast("long")
    near = selected.select("file", "offset", "length").repartition("file", stretch).sortWithinPartitions("file", "offset")
    return near.mapInArrow(read, RECORD)


def archive_report(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, and list what the archive says of each."""
    found = read_records(write_archive(read_table(spark, base, "pages"), work_dir(spark, "warc")))
    return found.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to", "url")
