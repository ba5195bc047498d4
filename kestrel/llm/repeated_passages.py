"""Removal of long passages that occur more than once, found by induced sorting of suffixes.

Every window of ``length`` bytes has an anchor: of the shorter runs of bytes in it, the first
with the smallest hash. Equal windows have equal anchors at equal places, so windows need only
be compared with those of the same anchor. Consecutive windows with one anchor form a stretch.
Equal stretches are counted by hash. Where different stretches share an anchor, the suffixes
that start at the anchors are sorted by Spark, and the order and common prefixes of the
suffixes before them are induced from that, one byte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from kestrel.llm.common import documents, free_name, stored

# Bytes whose windows are looked at in one go.
BLOCK = 1 << 17
# Suffixes whose order is induced in one go; more of one anchor are compared window by window.
MAX_GROUP = 20_000


@cache
def _hashing(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of an odd base and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    powers, inverses = (np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 2**64)))
    return np.random.default_rng(1).integers(0, 2**64, 256, np.uint64), powers, inverses


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values: the end of one row of ``width`` values and the start of the next."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(onward[:count], upto[width - 1:width - 1 + count])


def find_stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows in texts that lie one after another in ``data`` and stop at ``ends``.

    Returns where each stretch starts, its number of windows, the distance to its anchor, and the
    anchor's hash. Stretches are cut where a block ends.
    """
    gram = max(1, length // 4)
    table, powers, inverses = _hashing(BLOCK + length)
    found = []
    for begin in range(0, len(data) - length + 1, BLOCK):
        piece = data[begin:begin + BLOCK + length - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[piece] * powers[:len(piece)])))
        hashes = (sums[gram:] - sums[:-gram]) * inverses[:len(piece) - gram + 1]
        ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_sliding_min(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        for end in ends[np.searchsorted(ends, begin, "right"):np.searchsorted(ends, begin + len(piece), "left")]:
            anchors[max(0, end - begin - length + 1):end - begin] = -1  # these windows would reach into the next text
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        sizes = np.diff(starts, append=len(anchors))
        inside = anchors[starts] >= 0
        starts, sizes = starts[inside], sizes[inside]
        at = anchors[starts]
        found.append((starts + begin, sizes, at - starts, hashes[at].view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, version, key, hash, start, size, anchor)``: all stretches, with hashes of their anchor and their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or b"" for x in batch.column(2).to_pylist()]
            ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
            joined = b"".join(texts)
            starts, sizes, anchors, keys = find_stretches(np.frombuffer(joined, np.uint8), ends, length)
            view = memoryview(joined)
            stops = starts + sizes + length - 1
            hashes = [xxhash.xxh3_64_intdigest(view[i:j]) for i, j in zip(starts.tolist(), stops.tolist())]
            row = np.searchsorted(ends, starts, "right")
            first = np.concatenate((np.zeros(1, np.int64), ends))[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(keys),
                 pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(starts - first),
                 pa.array(sizes.astype(np.int32)), pa.array(anchors.astype(np.int32))],
                ["doc_id", "version", "key", "hash", "start", "size", "anchor"])

    schema = StructType([docs.schema["doc_id"]]).add("version", LongType()).add("key", LongType()).add("hash", LongType()).add(
        "start", LongType()).add("size", IntegerType()).add("anchor", IntegerType())
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary")).mapInArrow(run, schema)


def _range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for each pair, from minima over spans of 1, 2, 4, ... values."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), values.dtype)
    for i in range(level.max(initial=-1) + 1):
        here = np.flatnonzero(level == i)
        out[here] = np.minimum(values[first[here]], values[last[here] - (1 << i) + 1])
        values = np.minimum(values[:-(1 << i)], values[1 << i:]) if len(values) > 1 << i else values
    return out


def repeated_windows(keys: np.ndarray, before: list[bytes], onward: list[bytes], sizes: np.ndarray, length: int) -> np.ndarray:
    """Which windows of each stretch occur in another one of the same anchor, as a matrix of flags.

    Stretches come sorted by anchor and by ``onward``, their bytes from the anchor on; ``before``
    are the bytes up to it. The suffixes one byte further left are in the order of that byte and,
    where it is equal, of the suffixes behind it. Two neighbours then have one byte more in common
    than all that lay between the suffixes behind them.
    """
    back = np.array([len(x) for x in before])
    right = np.frombuffer(b"".join(x.ljust(length, b"\0") for x in onward), np.uint8).reshape(-1, length)
    left = np.frombuffer(b"".join(x[::-1].ljust(length, b"\0") for x in before), np.uint8).reshape(-1, length)
    differs = right[1:] != right[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    common = np.concatenate(([-length], np.where(keys[1:] == keys[:-1], common, -length))).astype(np.int32)
    order = np.arange(len(keys))
    found = np.zeros((len(keys), int(sizes.max())), bool)
    for step in range(int(back.max()) + 1):
        window = back[order] - step
        whole = np.flatnonzero(window < sizes[order])
        group = np.cumsum(common < length)[whole]
        again = whole[np.bincount(group)[group] > 1] if len(whole) else whole
        found[order[again], window[again]] = True
        more = np.flatnonzero(window > 0)
        if not len(more):
            break
        byte = left[order[more], step]
        sort = np.argsort(byte, kind="stable")
        byte, place = byte[sort], more[sort]
        same = np.flatnonzero(byte[1:] == byte[:-1]) + 1
        fresh = np.zeros(len(place), np.int32)
        fresh[same] = _range_min(common, place[same - 1] + 1, place[same]) + 1
        # Different anchors never have a window in common, however far the sorting goes.
        order, common = order[place], np.where(fresh <= 0, -length, fresh).astype(np.int32)
    return found


def _sorted_groups(bodies: DataFrame, length: int, max_group: int) -> DataFrame:
    """``(key, hash, first, last)``: runs of repeated windows in stretches of anchors that few stretches share."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        flags = repeated_windows(rows["key"].to_numpy(), rows["before"].to_pylist(), rows["onward"].to_pylist(), rows["size"].to_numpy(), length)
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        return pa.RecordBatch.from_arrays([rows["key"].combine_chunks().take(pa.array(row)), rows["hash"].combine_chunks().take(pa.array(row)),
                                           pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["key", "hash", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            waiting = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            keys = waiting["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last anchor may go on
            if whole and len(keys) >= max_group:
                yield solve(waiting.slice(0, whole))
                waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield solve(waiting)

    columns = bodies.select("key", "hash", "size", "before", "onward")
    return columns.repartition("key").sortWithinPartitions("key", "onward").mapInArrow(run, "key long, hash long, first int, last int")


def _single_windows(bodies: DataFrame, length: int) -> DataFrame:
    """The runs of ``_sorted_groups``, one window each, for anchors that too many different stretches share for one task."""
    windows = bodies.select("key", "hash", F.length("before").alias("anchor"), F.concat("before", "onward").alias("body"),
                            F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("first"))
    windows = windows.select("key", "hash", "first", (F.col("anchor") - F.col("first")).alias("back"),
                             F.xxhash64(F.substring("body", F.col("first") + 1, F.lit(length))).alias("window"))
    again = windows.groupBy("key", "back", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(again, ["key", "back", "window"], "left_semi").select("key", "hash", "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame, length: int = 400, max_group: int = MAX_GROUP) -> DataFrame:
    """``(doc_id, version, start, stop)``: bytes of ``docs`` covered by strings of ``length`` bytes that also start elsewhere.

    ``version`` hashes the text. Spans of a document may overlap. Every table joined here grows
    with the documents, so none is broadcast and the plan is the same at every size.
    """
    docs = docs.select("doc_id", "text")
    all_stretches = stored(_stretches(docs, length), "stretches")
    shared = stored(all_stretches.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-anchors")
    stretches = stored(all_stretches.join(shared.hint("merge"), "key", "left_semi"), "shared-stretches")
    place = F.struct("doc_id", "version", "start", "size", "anchor")
    different = stored(stretches.groupBy("key", "hash").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "different-stretches")

    groups = different.groupBy("key").agg(F.count("*").alias("group_size")).where("group_size > 1")
    wanted = stored(different.join(groups, "key").select("key", "hash", "group_size", "place.*"), "stretches-to-sort")
    version, id_ = F.xxhash64("text"), F.col("wanted_id")
    text = F.col("text").cast("binary")
    bodies = stored(
        docs.join(wanted.withColumnRenamed("doc_id", "wanted_id").hint("merge"), F.col("doc_id").eqNullSafe(id_) & (version == F.col("version")))
        .select("key", "hash", "group_size", "size", F.substring(text, (F.col("start") + 1).cast("int"), F.col("anchor")).alias("before"),
                F.substring(text, (F.col("start") + F.col("anchor") + 1).cast("int"), F.col("size") + length - 1 - F.col("anchor")).alias("onward")),
        "stretch-bytes")
    if bodies.count() > wanted.count():  # repeated rows
        bodies = stored(bodies.dropDuplicates(["key", "hash"]), "distinct-stretch-bytes")
    few = F.col("group_size") <= max_group
    found = _sorted_groups(bodies.where(few), length, max_group).union(_single_windows(bodies.where(~few), length))
    copied = different.where("copies > 1").select("key", "hash", F.lit(0).alias("first"), (F.col("place.size") - 1).alias("last"))
    repeats = stored(copied.union(found), "repeated-windows")
    return stretches.join(repeats.hint("merge"), ["key", "hash"]).select(
        "doc_id", "version", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("stop"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, the number of bytes cut, and that of the separate cuts; null without spans."""
    out = []
    for text, own in zip(texts, spans):
        if not own.is_valid:
            out.append(None)
            continue
        data = np.frombuffer(text.as_buffer(), np.uint8)
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, own.values.field(0).to_numpy(), 1)
        np.add.at(edges, own.values.field(1).to_numpy(), -1)
        cut = np.cumsum(edges[:-1]) > 0
        out.append({"kept": data[~cut].tobytes(), "n_removed": int(cut.sum()), "n_spans": int(np.count_nonzero(np.diff(cut, prepend=False) & cut))})
    return pa.array(out, pa.struct({"kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()}))


def cut_repeats(docs: DataFrame, length: int = 400, max_group: int = MAX_GROUP) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that no repeated string of ``length`` bytes covers.

    Also adds ``n_bytes``, ``n_removed`` and ``n_spans``, the number of separate cuts; a column
    of ``docs`` with one of these names is replaced. A string counts as repeated if it starts at
    another place too, in the same document or another; all copies go, the first included.
    Texts are judged as they came in, as UTF-8 bytes, so a cut may split a character. Null
    texts are empty. Every row keeps its place in the result: repeated rows are documents of
    their own and copies of each other.
    """
    spans = repeated_spans(docs, length, max_group).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    id_, version, own, cut = (free_name(docs, x) for x in ("spans_id", "spans_version", "own_spans", "cut"))
    spans = spans.toDF(id_, version, own)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    _cut.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    cut_udf = F.arrow_udf(_cut, "kept binary, n_removed long, n_spans long").asNondeterministic()
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(version)), "left")
    return joined.withColumn(cut, cut_udf(F.when(F.col(own).isNotNull(), text), F.col(own))).withColumns({
        "kept": F.coalesce(F.col(f"{cut}.kept"), text), "n_bytes": F.length(text).cast("long"),
        "n_removed": F.coalesce(F.col(f"{cut}.n_removed"), F.lit(0)), "n_spans": F.coalesce(F.col(f"{cut}.n_spans"), F.lit(0))}).drop(id_, version, own, cut)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    cut = cut_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
