"""Archives are valid WARC, and every record reads back as it was written."""

import gzip
import hashlib
import os
from base64 import b32encode

import pytest

from tillroll.llm.warc import coalesced, read_records, write_archives

PAGES = "page_id long, url string, html string, archive string"


def expected(rows, least):
    out = []
    for page, url, html, _ in rows:
        payload = (html or "").encode()
        same = [p for p, _, h, _ in rows if p is not None and (h or "") == (html or "")]
        revisit = page is not None and len(payload) >= least and page > min(same)
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page, len(payload), digest, "revisit" if revisit else "response", min(same) if revisit else None, b"" if revisit else payload))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, scratch, least):
    texts = ["<p>é\r\n\r\n", "<p>é\r\n\r\n", None, "", "x", "x", "WARC/1.1\r\n\r\n", "y" * 300_000]
    rows = [(i * 7 % 8, f"http://a/{i} b\n", t, "c") for i, t in enumerate(texts)]
    rows += [rows[0], (None, None, "<p>é\r\n\r\n", None), (-3, "http://ü", "y", None)]
    index = write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/warc", least)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    found = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in read_records(index).select(columns).collect()]
    assert sorted(found, key=str) == expected(rows, least)
    one = index.where("page_id = -3")
    assert [(r.url, r.payload) for r in read_records(one).collect()] == [("http://ü", b"y")]


def test_archive_is_a_sequence_of_records(spark, scratch):
    write_archives(spark.createDataFrame([(1, "http://a", "hi", None), (2, "http://b", "hi", None)], PAGES).coalesce(1), f"{scratch}/warc")
    data = b"".join(gzip.open(f"{scratch}/warc/{name}").read() for name in os.listdir(f"{scratch}/warc"))
    assert data.count(b"WARC/1.1\r\nWARC-Type: re") == 2
    assert data.endswith(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:x-page:1>" in data


def test_empty_table(spark, scratch):
    assert read_records(write_archives(spark.createDataFrame([], PAGES), f"{scratch}/warc")).count() == 0


def test_neighbours_share_a_request():
    far = 1 << 30
    assert list(coalesced(iter([(0, 10), (10, 5), (100, 5), (far, 1)]))) == [[(0, 10), (10, 5), (100, 5)], [(far, 1)]]
