"""Round trips through archives, and faults in them."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
import zstandard

from kestrel.llm.warc import archive_pages, page_id_of, read_archives, records_of, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def archive_of(path: str) -> bytes:
    found = [open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.startswith("part-")]
    return max(found, key=len)


def test_round_trip_and_revisits(spark, tmp_out):
    big = "<p>é日本</p>" * 200
    rows = [(i, f"http://x.org/{i}", f"<html>{i}</html>" + "text " * (i % 50), "clash") for i in range(300)]
    rows += [(i, "http://x.org/big page", big, "x") for i in (400, 401, 402)] + [(500, None, None, "x"), (501, "", "", "x"), (402, "u", big, "x"), (None, "u", big, None)]
    rows += [(600, "http://long.org", "long " * 400000, "x")]
    path = os.path.join(tmp_out, "archive")
    archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    got = read_archives(spark, path).withColumn("page", page_id_of("record_id")).collect()
    assert len(got) == len(rows) and all(r.problem is None for r in got)
    html = {i: (h or "").encode() for i, _, h, _ in rows}
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page]), hashlib.sha1(html[r.page]).hexdigest())
        revisit = r.page in (400, 401, None)
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:402") if revisit else ("response", None))
        assert revisit or bytes(r.payload) == html[r.page]


def test_empty_table(spark, tmp_out):
    path = os.path.join(tmp_out, "archive")
    archive_pages(spark.createDataFrame([], SCHEMA), path)
    assert read_archives(spark, path).count() == 0


@pytest.fixture
def archive(spark, tmp_out) -> bytes:
    path = os.path.join(tmp_out, "archive")
    rows = [(f"urn:page:{i}", "u", f"page {i} " * 40, None) for i in range(200)]
    write_archives(spark.createDataFrame(rows, "record_id string, url string, payload string, refers_to string").coalesce(1), path)
    return archive_of(path)


def test_faults_are_reported(archive):
    sound = list(records_of(archive))
    assert len(sound) == 200 and not any(r.get("problem") for r in sound)
    assert "cut off" in list(records_of(archive[:-30]))[-1]["problem"]
    broken = bytearray(archive)
    broken[-20] ^= 0xFF
    assert any(r.get("problem") for r in records_of(bytes(broken)))
    wrong = [b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nWARC-Date: x\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n", b"HTTP/1.1 200\r\n\r\n", b"WARC/1.1\r\nWARC-Type: x\r\n\r\n", b""]
    frames = b"".join(zstandard.ZstdCompressor().compress(x) for x in wrong)
    assert all(r["problem"] for r in records_of(frames)) and len(list(records_of(frames))) == 4


@pytest.mark.parametrize("where", [0, 4, 9, 60, -1])
def test_records_behind_a_damaged_one_are_read(archive, where):
    """The damage is made up: one byte of the magic, header, block header, content or checksum of a record in the middle."""
    sound = list(records_of(archive))
    starts = [m.start() for m in re.finditer(rb"\x28\xB5\x2F\xFD", archive)]
    separator = 8
    broken = bytearray(archive)
    broken[starts[100] + where if where >= 0 else starts[101] - separator + where] ^= 0xFF
    got = list(records_of(bytes(broken)))
    assert [r for r in got if not r.get("problem")] == sound[:100] + sound[101:]
    assert len([r for r in got if r.get("problem")]) == 1


def test_compressed_dictionary_and_large_frames():
    words = [f"sample {i} of text {i * 7}".encode() * 9 for i in range(300)]
    trained = zstandard.train_dictionary(4096, words)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    block = b"HTTP/1.1 200 OK\r\n\r\n" + os.urandom(300000)
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Date: d\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    frame = zstandard.ZstdCompressor(dict_data=trained).compress(record)
    archive = (0x184D2A5D).to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed + frame * 2
    got = list(records_of(archive))
    assert [r["payload_bytes"] for r in got] == [300000, 300000] and not any(r.get("problem") for r in got)
