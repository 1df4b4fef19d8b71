"""Web archives: exact round trip of payloads, in chunks."""

import gzip
from collections import defaultdict
from hashlib import sha256

import pytest

from fleetwise.llm import web_archive

LONG = "é\r\n\r\nWARC/1.1\r\n" * 200
PAGES = [
    (4, "http://a.org/x y\n", LONG), (2, None, LONG), (9, "http://b.org", LONG), (5, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""),
    (None, "u", LONG), (None, "u", "alone" * 100), (2, None, LONG),
]


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_round_trip(spark, scratch, monkeypatch, broadcast):
    monkeypatch.setattr(web_archive, "BROADCAST_ROWS", broadcast)
    pages = spark.createDataFrame([(*p, 1, "x") for p in PAGES], "page_id long, url string, html string, size int, digest string")
    archives = web_archive.write_archives(pages, f"{scratch}/archive", chunk_bytes=100)
    assert archives.groupBy().sum("records").first()[0] == len(PAGES)
    found = [tuple(r) for r in web_archive.archived_records(archives).collect()]
    wanted = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers = 2 if html == LONG and page_id != 2 else None
        wanted.append((page_id, len(payload), sha256(payload).hexdigest(), "revisit" if refers else "response", refers))
    assert sorted(map(repr, found)) == sorted(map(repr, wanted))
    payloads, last = defaultdict(bytes), {}
    for r in sorted(web_archive.read_chunks(archives, chunk_bytes=64).where("page_id IN (5, 8)").collect(), key=lambda r: r.chunk):
        payloads[r.page_id] += bytes(r.data)
        assert r.payload_digest == sha256(payloads[r.page_id]).hexdigest() and len(r.data) <= 64
        last[r.page_id] = r.last
    assert dict(payloads) == {5: b"short", 8: b""} and all(last.values())


def test_long_payload_in_chunks(spark, scratch):
    text = "".join(chr(65 + i % 50) for i in range(100_000))
    archives = web_archive.write_archives(spark.createDataFrame([(1, "u", text)], "page_id long, url string, html string"), f"{scratch}/a", chunk_bytes=999)
    chunks = sorted(web_archive.read_chunks(archives, chunk_bytes=7_000).collect(), key=lambda r: r.chunk)
    assert b"".join(bytes(c.data) for c in chunks).decode() == text
    assert [c.last for c in chunks] == [False] * 14 + [True]


def test_damage_is_found(spark, scratch):
    archives = web_archive.write_archives(spark.createDataFrame([(1, "u", "payload" * 50)], "page_id long, url string, html string"), f"{scratch}/a")
    path = archives.where("records > 0").first().path
    with gzip.open(path) as whole:
        content = whole.read()
    with gzip.open(path, "wb") as changed:
        changed.write(content.replace(b"payloadpayload", b"payloadPayload", 1))
    with pytest.raises(Exception, match="damaged"):
        web_archive.archived_records(archives).collect()


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.archived_records(web_archive.write_archives(pages, f"{scratch}/none")).count() == 0
