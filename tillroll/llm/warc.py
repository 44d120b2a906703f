"""WARC archives of web pages with an index of byte ranges.

Every record is a gzip member of its own, so any record can be read without
the rest of its archive. Writing yields an index with one row per record;
reading takes any selection of index rows, sorts them by place and fetches
neighbouring records with one request. The archive folder must be one that
``pyarrow.fs`` can open and all executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.frames import read_table
from tillroll.sources.workspace import materialize, run_folder

INDEX = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "record_type": pa.string(),
    }
)
RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
#: Bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Unwanted bytes that are read rather than making another request, and the most that one request fetches.
GAP_BYTES, REQUEST_BYTES = 64 << 10, 8 << 20
#: Bytes of archives that one task reads.
TASK_BYTES = 32 << 20
PAGE = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _lines(*pairs: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in pairs if value is not None).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record; a revisit of page ``first`` if given, which has no payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=UTF-8"), ("Content-Length", len(payload)))
    block = http + b"\r\n" + (payload if first is None else b"")
    head = _lines(
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        # A header is one line, so blanks and control characters are escaped as in any URI.
        ("WARC-Target-URI", url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", None if first is None else REVISIT),
        ("WARC-Refers-To", None if first is None else f"<{PAGE}{first}>"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A record written by :func:`warc_record`; a wrong digest is an error."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of every row as a record below
    ``folder`` and return the index.

    Of pages with equal payloads of ``least_bytes`` or more, the smallest
    page_id has the response and the others revisit it. A null html is an
    empty payload. Rows that repeat the smallest page_id, and pages without an
    id, are responses. An archive left by a failed task isn't in the index.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        out, name = None, ""
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                digest = b32encode(bytes.fromhex(row["digest"])).decode()
                record = warc_record(row["page_id"], row["url"], row["payload"], digest, row["first"], date)
                member, offset = gzip.compress(record, 6, mtime=0), out.tell()
                out.write(member)
                kind = "response" if row["first"] is None else "revisit"
                place = {"archive": f"{folder}/{name}", "offset": offset, "length": len(member)}
                index.append(place | {"page_id": row["page_id"], "url": row["url"], "digest": digest, "record_type": kind})
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(index, schema=INDEX)
        if out:
            out.close()

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    hashed = hashed.withColumn("digest", F.sha1("payload"))
    firsts = hashed.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    first = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    rows = hashed.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", first.alias("first"))
    store, path = _store(folder)
    store.create_dir(path)
    return materialize(rows.mapInArrow(write, from_arrow_schema(INDEX)))


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows, with their payloads.

    A revisit has the digest and size of the payload it refers to, and an
    empty payload.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
        for archive, places in groupby(rows, key=lambda row: row[0]):
            store, path = _store(archive)
            with store.open_input_file(path) as source:
                for request in coalesced((offset, length) for _, offset, length in places):
                    start = request[0][0]
                    data = source.read_at(sum(request[-1]) - start, start)
                    records = [parse_record(gzip.decompress(data[o - start : o - start + n])) for o, n in request]
                    yield pa.RecordBatch.from_pylist(records, schema=RECORD)

    # Index rows are tiny, so the number of tasks follows from what they fetch.
    wanted = index.agg(F.sum("length")).first()[0] or 0
    places = index.select("archive", "offset", "length").repartitionByRange(1 + wanted // TASK_BYTES, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(fetch, from_arrow_schema(RECORD))


def coalesced(places: Iterator[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) pairs, grouped so that one request serves each group."""
    group: list[tuple[int, int]] = []
    for offset, length in places:
        if group and (offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > REQUEST_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read every record back and describe it."""
    index = write_archives(read_table(spark, root, "pages"), run_folder(spark, "warc"))
    return read_records(index).drop("payload", "url")
