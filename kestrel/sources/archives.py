"""Web archives of gzip members: an index of their pages by URL and time, and single pages by it."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The headers of record and page are looked for in this many bytes of a record.
HEAD_BYTES = 128 * 1024
_CHUNK = 1024 * 1024

ENTRY = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("captured_text", pa.string()),
                   ("status", pa.int32()), ("mime", pa.string()), ("reason", pa.string())])
ENTRY_SQL = "path string, offset long, length long, url string, captured_text string, status int, mime string, reason string"
INDEX_COLUMNS = ["path", "offset", "length", "url", "captured", "status", "mime"]


def _headers(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; the first of a repeated field counts."""
    out: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            out.setdefault(name.strip().lower(), value.strip())
    return out


def members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """``(offset, length, head)`` of each gzip member, ``head`` being its first bytes unpacked.

    Raises ``zlib.error`` at a member that is damaged or cut off.
    """
    view, at = memoryview(content), 0
    while at < len(view):
        unzip, head, fed = zlib.decompressobj(wbits=31), b"", at
        while not unzip.eof:
            piece = unzip.unconsumed_tail or view[fed:fed + _CHUNK]
            if not len(piece):
                raise zlib.error("cut off")
            if not unzip.unconsumed_tail:
                fed += len(piece)
            data = unzip.decompress(piece, _CHUNK)
            head += data[:HEAD_BYTES - len(head)]
        end = fed - len(unzip.unused_data)
        yield at, end - at, head
        at = end


def read_entry(head: bytes) -> dict | None:
    """What the index keeps of a record, or the reason why it can't; None for records that aren't responses."""
    top, blank, body = head.partition(b"\r\n\r\n")
    version, *lines = top.split(b"\r\n")
    if not blank or not version.startswith(b"WARC/"):
        return {"reason": "no_record"}
    fields = _headers(lines)
    if fields.get("warc-type", "").lower() != "response":
        return None
    url = fields.get("warc-target-uri", "").removeprefix("<").removesuffix(">")
    if not url:
        return {"reason": "no_url"}
    first, *lines = body.partition(b"\r\n\r\n")[0].split(b"\r\n")
    status = re.match(rb"HTTP/\S+\s+(\d{3})(?:\s|$)", first)
    mime = _headers(lines).get("content-type", "").split(";")[0].strip().lower() if status else ""
    return {"url": url, "captured_text": fields.get("warc-date"), "status": int(status[1]) if status else None, "mime": mime or None}


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows, at = [], 0
            data = content.as_py() or b""
            try:
                for offset, length, head in members(data):
                    entry = read_entry(head)
                    if entry:
                        rows.append({"path": path.as_py(), "offset": offset, "length": length, **entry})
                    at = offset + length
            except zlib.error:
                rows.append({"path": path.as_py(), "offset": at, "length": len(data) - at, "reason": "unreadable"})
            yield pa.RecordBatch.from_pylist(rows, ENTRY)


def judged_entries(archives: DataFrame) -> DataFrame:
    """Every response of ``archives(path, content)``, and with a ``reason`` what can't be indexed.

    A member that is cut off or damaged ends its file: nothing after it can be trusted.
    """
    found = archives.select("path", "content").mapInArrow(_entries, ENTRY_SQL)
    whole = F.col("captured_text").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z$")
    captured = F.when(whole, F.try_to_timestamp("captured_text"))
    return found.withColumn("captured", captured).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("captured").isNull(), "bad_date"))).select(*INDEX_COLUMNS, "reason")


def write_page_index(archives: DataFrame, path: str) -> DataFrame:
    """Store the index by URL and time under ``path``, and beside it what was rejected; returns the index."""
    spark, judged = archives.sparkSession, f"{path}/judged"
    judged_entries(archives).write.mode("overwrite").parquet(judged)  # archives are unpacked once
    entries = spark.read.parquet(judged)
    entries.where("reason is not null").select("path", "offset", "length", "url", "reason").write.mode("overwrite").parquet(f"{path}/rejects")
    entries.where("reason is null").select(INDEX_COLUMNS).repartitionByRange("url", "captured").sortWithinPartitions(
        "url", "captured").write.mode("overwrite").parquet(f"{path}/pages")
    return spark.read.parquet(f"{path}/pages")


def fetch_page(index: DataFrame, archives: DataFrame, url: str, at) -> bytes | None:
    """The record of ``url`` last captured by the time ``at``; only its own bytes leave the archives table."""
    hit = index.where((F.col("url") == url) & (F.col("captured") <= F.lit(at))).orderBy(F.desc("captured"), "path", "offset").first()
    if hit is None:
        return None
    member = archives.where(F.col("path") == hit.path).select(F.substring("content", hit.offset + 1, hit.length).alias("member")).first()
    return zlib.decompress(member.member, wbits=31)
