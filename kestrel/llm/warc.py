"""Web archives: writing pages as Zstandard-compressed WARC records and reading such archives."""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, small_side, stored
from kestrel.session import shared_dir

# A skippable frame with this magic number at the start of an archive holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = 0xFD2FB528
_ANY_MAGIC = re.compile(rb"[\x50-\x5F]\x2A\x4D\x18|\x28\xB5\x2F\xFD")
# Spark's text writer ends each row with a separator. This one is a skippable frame without
# content, which every Zstandard reader passes over.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

DICTIONARY_BYTES = 64 * 1024
# The dictionary is trained on the payloads of at most this many pages.
SAMPLE_PAGES = 400
# Shorter payloads are always written out; a reference would save nothing.
MIN_REVISIT_BYTES = 1000
DATE = "2024-01-01T00:00:00Z"

RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
RECORD_DDL = ("record_id string, record_type string, refers_to string, url string, payload_digest string, "
              "payload_bytes long, payload binary, problem string")


def _record(record_id: str, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {DATE}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url:
        safe = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
        head.insert(3, f"WARC-Target-URI: {safe}")
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; empty if the samples are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages(record_id, url, payload, refers_to)`` under ``path``.

    Rows with ``refers_to`` become revisits, which leave out the payload. Each partition
    becomes one archive: the dictionary, then one frame for each record. Spark's own writer
    commits the files, so a lost task leaves no partial archive and any file system serves.
    """
    rows = pages.select("record_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to")
    samples = [bytes(r.payload) for r in rows.where("payload is not null").select("payload").limit(SAMPLE_PAGES).collect()]
    raw = _dictionary(samples)

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = [struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw] if raw else []
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(raw) if raw else None, write_checksum=True)
        if lead:
            yield pa.RecordBatch.from_arrays([pa.array(lead, pa.binary())], ["frame"])
        for batch in batches:
            out = []
            for page in batch.to_pylist():
                payload = page["payload"] or b""
                out.append(packer.compress(_record(page["record_id"], page["url"], hashlib.sha1(payload).hexdigest(), len(payload),
                                                   None if page["refers_to"] else payload, page["refers_to"])))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    # The text writer puts out the bytes of a string as they are.
    rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _frame_end(archive: memoryview, at: int) -> int | None:
    """Where the frame at ``at`` ends by its headers; None unless a frame or the archive's end follows."""
    if int.from_bytes(archive[at:at + 4], "little") in SKIPPABLE:
        end = at + 8 + int.from_bytes(archive[at + 4:at + 8], "little")
    elif _ANY_MAGIC.match(archive, at) and at + 4 < len(archive):
        flags = archive[at + 4]
        whole = flags >> 5 & 1  # a single segment has no window byte
        end = at + 5 + (1 - whole) + (0, 1, 2, 4)[flags & 3] + (whole, 2, 4, 8)[flags >> 6]
        last = False
        while not last:
            if end + 3 > len(archive):
                return None
            block = int.from_bytes(archive[end:end + 3], "little")
            last, kind = block & 1, block >> 1 & 3
            if kind == 3:
                return None
            end += 3 + (1 if kind == 1 else block >> 3)
        end += 4 * (flags >> 2 & 1)
    else:
        return None
    return end if end == len(archive) or end < len(archive) and _ANY_MAGIC.match(archive, end) else None


def _after_fault(archive: memoryview, at: int) -> int:
    """Where reading goes on after the faulty frame at ``at``: at its end, or at the next frame with sound headers."""
    end = _frame_end(archive, at)
    if end is not None:
        return end
    found = (m.start() for m in _ANY_MAGIC.finditer(archive, at + 1))
    return next((x for x in found if _frame_end(archive, x) is not None), len(archive))


def records_of(archive: bytes) -> Iterator[dict]:
    """The records of one archive; a damaged record has its fault in ``problem``.

    The dictionary comes from the leading skippable frame, where it may itself be
    compressed. Every other frame holds one record. A fault within a frame costs that
    record; where damage hides a frame's end, reading goes on at the next frame whose
    headers are sound, and what lies between is one fault.
    """
    at, view, dictionary = 0, memoryview(archive), None
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic in SKIPPABLE:
            end = _frame_end(view, at)
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC and 8 + size <= len(view):
                content = bytes(view[8:8 + size])
                try:
                    if content[:4] == ZSTD_MAGIC.to_bytes(4, "little"):
                        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                    dictionary = zstandard.ZstdCompressionDict(content)
                except zstandard.ZstdError as error:
                    yield {"problem": f"dictionary: {error}"}
            if end is None:
                fault = "cut off within a skippable frame" if at + 8 + size > len(view) else "no frame follows the skippable frame"
                yield {"problem": f"{fault} at byte {at}"}
            at = _after_fault(view, at) if end is None else end
            continue
        parts, begin = [], at
        try:
            frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
            while not frame.eof and at < len(view):
                piece = view[at:at + 65536]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
            problem = None if frame.eof else f"frame at byte {begin} is cut off"
        except zstandard.ZstdError as error:
            problem = f"frame at byte {begin}: {error}"
        if problem:
            yield {"problem": problem}
            at = _after_fault(view, begin)
        else:
            yield _parsed(b"".join(parts))


def _parsed(record: bytes) -> dict:
    """Fields of one record, after checking its headers, lengths and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    kind = fields.get("warc-type")
    out = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind, "url": fields.get("warc-target-uri"),
           "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    missing = [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in fields]
    if not first.startswith("WARC/1."):
        return out | {"problem": "no WARC version line"}
    if missing or not fields["content-length"].isdigit():
        return out | {"problem": f"missing or bad header: {', '.join(missing) or 'content-length'}"}
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        return out | {"problem": f"content-length {size} does not fit the record"}
    block = rest[:size]
    if kind not in ("response", "revisit"):
        return out | {"payload": block, "payload_bytes": size}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = [line.split(b":", 1)[1].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    length = int(stated[0]) if stated and stated[0].isdigit() else len(payload)
    if kind == "revisit":
        return out | {"payload_bytes": length}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if length != len(payload):
        return out | {"problem": f"HTTP length {length}, payload {len(payload)}"}
    digest = hashlib.sha1(payload).hexdigest()
    if out["payload_digest"] not in (None, digest):
        return out | {"problem": "payload does not fit its digest"}
    return out | {"payload_digest": digest}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ``.zst`` archives under ``path``, one row each.

    A row has the record's id, type, URL, the record it refers to, and its payload with
    length and digest. ``problem`` is null for sound records; faulty ones are returned with
    what could be read. Empty files have no records.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in records_of(content.as_buffer()):
                    rows.append(record)
                    held += len(record.get("payload") or b"") + 500
                    if held > 1 << 23:  # pass records on in batches of some 8 MB
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD_DDL)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive ``pages(page_id, url, html)``, writing each payload of some length only once.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, that with the
    largest ``page_id`` is the response and the others are revisits of it. Shorter payloads
    are always written. A null html is an empty payload; a null url gives a record without
    one. Rows that repeat the largest ``page_id`` are all responses, and pages without an id
    revisit a page that has one.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = stored(
        digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null").select("digest", "first"), "repeated-payloads")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    known = rows.join(small_side(repeated, 64), "digest", "left")
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    write_archives(known.select(record_id_of("page_id").alias("record_id"), "url", "payload",
                                F.when(revisits, record_id_of("first")).alias("refers_to")), path)


def record_id_of(page_id: str):
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))


def page_id_of(record_id: str):
    return F.nullif(F.substring_index(record_id, ":", -1), F.lit("")).cast("long")


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back and list their records."""
    path = shared_dir(spark, "web-archive")
    archive_pages(documents(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select(
        page_id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id_of("refers_to").alias("refers_to"), "problem")
