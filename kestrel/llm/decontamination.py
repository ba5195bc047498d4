"""Search for benchmark items inside training documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import blocks_of, documents, free_name, text_udf

SHINGLE = 5
MIN_SIMILARITY = 0.8
# Fingerprints match at up to this many differing bits of 64. Item and window with a
# similarity of 0.8 differ in about 10 bits, with a deviation of 3.
MAX_DISTANCE = 23
# Benchmark text that is searched for in one pass over the documents.
ITEM_BYTES = 16 * 1024 * 1024

# Letters A-Z become small and ASCII punctuation becomes a space, so that neither hides a copy.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)

LEAK = pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("words", pa.int64()),
                  ("distance", pa.int64()), ("similarity", pa.float64())])


class ItemIndex:
    """Fingerprints and shingles of one block of benchmark items, sent to every task."""

    def __init__(self, items: list[tuple[int, str | None]], shingle: int, min_similarity: float, max_distance: int):
        self.shingle, self.min_similarity, self.max_distance = shingle, min_similarity, max_distance
        split = [((text or "").encode().translate(_PLAIN).split(), item_id) for item_id, text in items]
        split = sorted((x for x in split if x[0]), key=lambda x: (x[0], x[1] is None, x[1] or 0))
        self.ids = [item_id for _, item_id in split]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for words, _ in split for w in words}), 1)}
        self.bags, self.lengths, self.places = [], [len(words) for words, _ in split], defaultdict(list)
        for item, (words, _) in enumerate(split):
            keys = self.keys(self.numbers(words)).tolist()
            self.bags.append(Counter(keys))
            for at, key in enumerate(keys):
                self.places[key].append((at, self.lengths[item]))
        self.places = {key: sorted(set(found)) for key, found in self.places.items()}
        self.known = np.array(sorted(self.places), np.uint64)
        # A shingle weighs the more, the fewer items have it.
        having = Counter(key for bag in self.bags for key in bag)
        self.unseen = math.log(1 + len(split))
        self.weights = {key: math.log(1 + len(split) / n) for key, n in having.items()}
        self.prints = np.array([self.fingerprint(bag) for bag in self.bags], np.uint64)
        self.near = self._near_octets(max_distance // 8)
        # Items shorter than a shingle, by their length and the key of all their words.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, bag in enumerate(self.bags):
            if self.lengths[item] < shingle:
                self.short.setdefault(self.lengths[item], {}).setdefault(*bag, []).append(item)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers in the items' vocabulary; 0 for words that no item has."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))

    def keys(self, numbers: np.ndarray, starts: np.ndarray | None = None, size: int | None = None) -> np.ndarray:
        """One 64-bit key for each run of ``size`` words (a shingle by default), or for those at ``starts``; a short text has one key."""
        size = min(size or self.shingle, len(numbers))
        if starts is None:
            starts = np.arange(len(numbers) - size + 1)
        keys = np.full(len(starts), size, np.uint64)
        for i in range(size):
            keys = keys + numbers[starts + i] * _MIX[i % 5] + np.uint64(i)
            keys = (keys ^ (keys >> np.uint64(31))) * _MIX[2]
        return keys ^ (keys >> np.uint64(29))

    def fingerprint(self, bag: Counter) -> int:
        """Weighted SimHash: each bit follows the heavier side of the shingles' bits."""
        keys = np.fromiter(bag, np.uint64, len(bag))
        weights = np.array([n * self.weights.get(k, self.unseen) for k, n in bag.items()])
        bits = np.unpackbits(keys.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return int(np.packbits(2 * (weights @ bits) > weights.sum(), bitorder="little").view(np.uint64)[0])

    def _near_octets(self, flips: int) -> list[list[np.ndarray]]:
        """For each of the 8 octets and each value: the items whose octet differs in at most ``flips`` bits.

        Fingerprints within ``8 * flips + 7`` bits agree up to ``flips`` bits in at least one
        octet, so the union over the octets misses no item within the radius.
        """
        octets = self.prints.view(np.uint8).reshape(-1, 8)
        values = np.arange(256, dtype=np.uint8)[:, None]
        return [[np.flatnonzero(row) for row in np.bitwise_count(values ^ octets[:, b][None, :]) <= flips] for b in range(8)]

    def leaks(self, text: bytes) -> list[dict]:
        """The items that ``text`` contains: for each, the window most similar to it."""
        words = text.translate(_PLAIN).split()
        if not words or not self.ids:
            return []
        numbers = self.numbers(words)
        best = self._short_leaks(numbers)
        if len(words) >= self.shingle:
            self._long_leaks(numbers, best)
        return [{"item_id": self.ids[i], "first_word": start, "words": n, "distance": d, "similarity": s}
                for i, (s, start, n, d) in sorted(best.items())]

    def _known_runs(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """Starts of the runs of ``size`` words that all occur in items."""
        known = numbers > 0
        return np.flatnonzero(np.logical_and.reduce([known[i:len(numbers) - size + 1 + i] for i in range(size)]))

    def _short_leaks(self, numbers: np.ndarray) -> dict[int, tuple]:
        """Items shorter than a shingle whose words stand side by side in the text, each with its first place."""
        best: dict[int, tuple] = {}
        for size, items in self.short.items():
            if size > len(numbers):
                continue
            starts = self._known_runs(numbers, size)
            for start, key in zip(starts.tolist(), self.keys(numbers, starts, size).tolist()):
                for item in items.get(key, ()):
                    best.setdefault(item, (1.0, start, size, 0))
        return best

    def _long_leaks(self, numbers: np.ndarray, best: dict[int, tuple]) -> None:
        """Add to ``best`` the window most similar to each item that the text contains."""
        starts = self._known_runs(numbers, self.shingle)
        keys = self.keys(numbers, starts)
        nearest = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        hits = starts[self.known[nearest] == keys]
        if not len(hits):
            return
        keys = self.keys(numbers)
        # A window can only be similar to an item if it holds one of its shingles. Each such
        # shingle says where the window of the item's size has to start.
        windows = {(max(0, int(p) - at), length) for p in hits for at, length in self.places[int(keys[p])]}
        for start, length in sorted(windows):
            size = max(1, min(length, len(numbers) - start) - self.shingle + 1)
            bag = Counter(keys[start:start + size].tolist())
            if not bag:
                continue
            mark = np.uint64(self.fingerprint(bag))
            octets = np.array([mark]).view(np.uint8)
            candidates = np.unique(np.concatenate([self.near[b][octets[b]] for b in range(8)]))
            distances = np.bitwise_count(self.prints[candidates] ^ mark)
            for item, distance in zip(candidates.tolist(), distances.tolist()):
                if distance <= self.max_distance:
                    similarity = self.similarity(bag, self.bags[item])
                    if similarity >= self.min_similarity and similarity > best.get(item, (0,))[0]:
                        best[item] = (similarity, start, min(length, len(numbers) - start), distance)

    def similarity(self, a: Counter, b: Counter) -> float:
        """Weighted Jaccard similarity of two bags of shingles."""
        if not a.keys() & b.keys():
            return 0.0
        weight = lambda bag: sum(n * self.weights.get(k, self.unseen) for k, n in bag.items())
        both = weight(a & b)
        return both / (weight(a) + weight(b) - both)


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks", shingle: int = SHINGLE,
               min_similarity: float = MIN_SIMILARITY, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with the benchmark items each document contains, in an array column.

    For each item: its ``item_id``, the first word and the length of the window found, the
    bits in which the fingerprints differ, and the weighted similarity of the word shingles.
    Windows have the size of an item and are fingerprinted with SimHash; an index over the
    octets of the items' fingerprints finds all items within ``max_distance`` bits, and of
    these the ones with a similarity of at least ``min_similarity`` are kept.

    Case and ASCII punctuation are ignored. Items shorter than a shingle are found where all
    their words stand side by side. Null and empty texts contain nothing, null and
    empty items are contained in nothing, and repeated items are all reported. The benchmark
    is held in memory in blocks of ``ITEM_BYTES``, each searched for in the same scan.
    """
    kind = "array<struct<item_id:long,first_word:long,words:long,distance:long,similarity:double>>"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    found = []
    for rows in blocks_of(items, F.octet_length("text"), ITEM_BYTES):
        index = ItemIndex([(r.item_id, r.text) for r in rows], shingle, min_similarity, max_distance)
        found.append(text_udf(index.leaks, pa.list_(LEAK), kind)("text"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != column.lower()]
    return docs.select(*rest, (F.concat(*found) if len(found) > 1 else found[0]).alias(column))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaks = free_name(docs, "leaks")
    return with_leaks(docs, benchmark, leaks).where(F.size(leaks) == 0).drop(leaks).select(docs.columns)


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = with_leaks(docs, documents(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
