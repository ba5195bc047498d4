"""The page index of web archives against records unpacked one by one, and pages fetched by it."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from kestrel.plans import nightly
from kestrel.sources.archives import fetch_page, write_page_index
from kestrel.sources.tables import read_table


def record(kind: str, url: str | None, date: str, page: bytes = b"HTTP/1.1 200 OK\r\ncontent-type: Text/HTML; x=y\r\n\r\nhello") -> bytes:
    uri = f"WARC-Target-URI: {url}\r\n" if url else ""
    head = f"WARC/1.0\r\nwarc-type: {kind}\r\n{uri}WARC-Date: {date}\r\nContent-Length: {len(page)}\r\n\r\n"
    return gzip.compress(head.encode() + page + b"\r\n\r\n")


def test_odd_records(spark, tmp_out):
    # Made-up archives for the test.
    quoting = b"HTTP/1.1 404\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n"
    good = [record("response", "<http://a/>", "2024-01-01T00:00:00Z"), record("response", "http://a/", "2024-01-02T00:00:00Z", quoting)]
    bad = [record("response", None, "2024-01-01T00:00:00Z"), record("response", "http://b/", "yesterday")]
    first = b"".join([record("request", "http://a/", "2024-01-01T00:00:00Z"), *good, *bad])
    archives = spark.createDataFrame(
        [("x", first), ("cut", good[0] + good[1][:40] + good[0]), ("empty", b""), ("null", None), ("junk", b"no archive")], "path string, content binary")
    index = write_page_index(archives, tmp_out)
    start = len(first) - sum(map(len, good + bad))
    at = dt.datetime(2024, 1, 1)
    assert {(r.path, r.offset, r.length, r.url, r.status, r.mime) for r in index.collect()} == {
        ("x", start, len(good[0]), "http://a/", 200, "text/html"), ("x", start + len(good[0]), len(good[1]), "http://a/", 404, None),
        ("cut", 0, len(good[0]), "http://a/", 200, "text/html")}
    rejects = sorted((r.path, r.reason) for r in spark.read.parquet(f"{tmp_out}/rejects").collect())
    assert rejects == [("cut", "unreadable"), ("junk", "unreadable"), ("x", "bad_date"), ("x", "no_url")]
    assert fetch_page(index, archives, "http://a/", dt.datetime(2024, 1, 3)) == gzip.decompress(good[1])
    assert fetch_page(index, archives, "http://a/", at - dt.timedelta(1)) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_entry_yields_its_record(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    content = {r.path: r.content for r in read_table(spark, tables, "web_archives").collect()}
    rows = nightly.archive_index(spark, tables).collect()
    assert rows
    for r in rows:
        whole = gzip.decompress(bytes(content[r.path][r.offset:r.offset + r.length])).decode("utf-8", "replace")
        assert whole.startswith("WARC/1.0") and r.url in whole and r.captured.strftime("%Y-%m-%dT%H:%M:%SZ") in whole
