"""Near-duplicate documents by SimHash fingerprints that differ in at most a few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, free_name, small_side, stored, text_udf
from kestrel.llm.components import connected_components

SEED = 42
BITS = 64


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if over half of the shingle hashes have it.

    Words are separated by ASCII white space and A-Z is lower-cased. Shingles are
    ``shingle`` words joined by spaces, repeats included; a shorter text is one shingle,
    and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in spans), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the unpacked bits of very long texts
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def close_pairs(groups: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that lie in one group and differ in at most ``radius`` bits.

    The fingerprints of all groups stand side by side as lanes, and each of the 64 bit
    positions is one long bit string over the lanes (Python integers serve as the bit
    strings). To compare every lane with the one ``lag`` places further on, each bit
    string is XORed with itself shifted by ``lag``, and the result is added to all lanes'
    distances at once in carry-save counters, one bit string for each binary digit. Lanes
    whose counter passes the radius drop out, and a lag ends when no lane is left.
    """
    groups = sorted(groups, key=len, reverse=True)
    lanes = np.concatenate(groups) if groups else np.empty(0, np.int64)
    sizes = np.array([len(g) for g in groups], np.int64)
    table = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(table[:, b], bitorder="little").tobytes(), "little") for b in range(BITS)]
    left, right = [], []
    digits = radius.bit_length()
    place = np.concatenate([np.arange(n, 0, -1) for n in sizes]) if len(sizes) else sizes  # lanes left in the group
    for lag in range(1, int(sizes.max(initial=0))):
        reach = int(sizes[sizes > lag].sum())  # larger groups come first, so the rest can be cut off
        alive = int.from_bytes(np.packbits(place[:reach] > lag, bitorder="little").tobytes(), "little")
        mask = (1 << reach) - 1
        count = [0] * digits
        for plane in planes:
            carry = (plane ^ (plane >> lag)) & mask & alive
            for d in range(digits):
                count[d], carry = count[d] ^ carry, count[d] & carry
            alive &= ~carry  # overflow of the highest digit
            if not alive:
                break
        for value in range(radius + 1, 1 << digits):  # counts the digits can hold beyond the radius
            equal = alive
            for d in range(digits):
                equal &= count[d] if value >> d & 1 else ~count[d]
            alive &= ~equal
        if alive:
            raw = np.frombuffer(alive.to_bytes((reach + 7) // 8, "little"), np.uint8)
            at = np.flatnonzero(np.unpackbits(raw, bitorder="little"))
            left.append(lanes[at])
            right.append(lanes[at + lag])
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _block_keys(radius: int) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    The 64 bits are cut into ``4 * radius`` blocks. ``radius`` differing bits touch at most
    ``radius`` blocks, so the remaining ones agree for at least one choice of blocks to
    leave out. A key fixes all but about 16 bits, which bounds the distinct fingerprints
    that can share it to some 65,000, however many documents there are.
    """
    cuts = [round(i * BITS / (4 * radius)) for i in range(4 * radius + 1)]
    blocks = [sum(1 << b for b in range(i, j)) for i, j in zip(cuts, cuts[1:])]
    keys = []
    for number, out in enumerate(combinations(blocks, radius)):
        mask = ~sum(out) & (1 << BITS) - 1
        signed = mask - (1 << BITS) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("mask"), F.col("fp").bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between all distinct fingerprints ``fp`` that differ in 1 to ``radius`` bits."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            ends = column.offsets.to_numpy()
            flat = column.values.to_numpy(zero_copy_only=False)
            a, b = close_pairs([flat[i:j] for i, j in zip(ends, ends[1:])], radius)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    groups = (
        fingerprints.select("fp", F.explode(_block_keys(radius)).alias("key"))
        .groupBy("key.mask", "key.bits")
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
    )
    return groups.select("fps").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate group of each document: ``(doc_id, fp, component_id)``.

    Documents are linked if their SimHash fingerprints differ in at most ``radius`` bits;
    a group is all that links reach, named by its smallest ``doc_id``. Copies share one
    fingerprint and are compared once, so a group of copies of any size costs one row.

    Null texts count as empty; texts without words have fingerprint zero and are linked
    like any other. Repeated rows each give a row. A null ``doc_id`` never names a group
    unless no other row is in it. Only ``doc_id`` and ``text`` are read.
    """
    return _grouped(docs, shingle, radius).select("doc_id", "fp", "component_id")


def _fingerprint(shingle: int) -> Column:
    return text_udf(lambda text: simhash(text, shingle), pa.int64(), "long")("text")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``(doc_id, fp, root, component_id)``, where ``root`` tells groups apart even if they share an id."""
    rows = stored(docs.select("doc_id", _fingerprint(shingle).alias("fp")), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fp"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(named, "root").select("fp", "root", "component_id"), "fingerprint-groups")
    return rows.join(small_side(groups, 24), "fp").select("doc_id", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``.

    Different texts that share a ``doc_id`` are told apart by their fingerprints, and of rows
    that repeat both, one stays. Rows without a ``doc_id`` cannot be named in the decision and
    all stay.
    """
    found = _grouped(docs, shingle, radius)
    ids = stored(found.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.col("component_id")).alias("component_id"), F.count("*").alias("n")), "group-members")
    gone = stored(ids.where("doc_id <> component_id and n = 1").select("doc_id"), "dropped-copies")
    repeated = stored(ids.where("n > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(small_side(gone, 8), "doc_id", "left_anti")
    if not repeated.isEmpty():
        repeated, fp = small_side(repeated, 8), free_name(docs, "fp")
        first = found.where("doc_id = component_id").join(repeated, "doc_id", "left_semi").groupBy("root").agg(
            F.min(F.struct("doc_id", F.col("fp").alias(fp))).alias("first")).select("first.*")
        once = kept.join(repeated, "doc_id", "left_semi").withColumn(fp, _fingerprint(shingle)).join(
            first, ["doc_id", fp], "left_semi").dropDuplicates(["doc_id", fp]).drop(fp)
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(documents(spark, tables_dir), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
