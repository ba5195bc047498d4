"""Groups of spelling variants: each word leads to a much commoner word one edit away."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, small_side, stored

# Lower-cases A-Z and blanks the rest of ASCII; other characters keep their UTF-8 bytes.
ASCII_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
# Letters a-z and U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")

# Words up to this length walk the trie; longer ones meet by checksums of their deletions.
MAX_DEPTH = 24

# Distinct words that a task counts before it passes them on.
COUNTER_WORDS = 200_000


def letter_runs(text: bytes) -> Counter:
    """The runs of letters in a text and how often each occurs."""
    found = Counter(text.translate(ASCII_LETTERS).split())
    for mixed in [w for w in found if not w.isascii()]:
        times = found.pop(mixed)
        for run in LETTERS.findall(mixed):
            found[run] += times
    return found


def word_counts(docs: DataFrame, typo_every: int = 97) -> DataFrame:
    """``(word, n)``: runs of letters in all texts, with only A-Z lower-cased.

    One in ``typo_every`` pairs of document and word loses a letter, chosen by a checksum of
    both, so that rare misspellings of every common word are present; 0 turns this off.
    Null texts hold no words, and a null id counts as an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode() for w in total]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found = letter_runs(text.as_buffer().to_pybytes()) if text.is_valid else Counter()
                start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word in [w for w in found if typo_every and crc32(w, start) % typo_every == 0]:
                    letters = word.decode()
                    at = crc32(word, start) % len(letters)
                    total[(letters[:at] + letters[at + 1:]).encode()] += found.pop(word)
                total.update(found)
                if len(total) > COUNTER_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _node(side: Column, prefix: Column) -> Column:
    return F.xxhash64(side, prefix)


def _letter(at: Column) -> Column:
    """The letter of ``chars`` after the first ``at``; empty at its end."""
    return F.substring("chars", at + 1, F.lit(1))


def _two_ways(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, with the depth from which edits are looked for in that direction.

    An edit lies in the second half of a word or, read backwards, of its mirror image. The
    first half is then a path without choices, which keeps the frontier small.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("chars"), half.alias("start")),
                   F.struct(F.lit(1).alias("side"), F.reverse("word").alias("chars"), (F.length("word") - half).alias("start")))
    return words.select("word", "n", F.inline(ways))


def _edges(ways: DataFrame) -> DataFrame:
    """Edges of the trie of all words: ``(depth, node, letter, child)``.

    An edge without a letter marks the end of a word and carries it with its count.
    """
    steps = ways.select("*", F.explode(F.sequence(F.col("start"), F.length("chars"))).alias("depth"))
    end = F.col("depth") == F.length("chars")
    return steps.select(
        "depth", _node(F.col("side"), F.left("chars", F.col("depth"))).alias("node"), _letter(F.col("depth")).alias("letter"),
        _node(F.col("side"), F.left("chars", F.col("depth") + 1)).alias("child"),
        F.when(end, F.col("word")).alias("near"), F.when(end, F.col("n")).alias("near_n")).distinct()


def trie_neighbours(words: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Pairs ``(word, n, near, near_n)`` of words of up to ``max_depth`` letters that are one edit apart, each once.

    A state is a word, the position reached in it, a node of the trie and the edits made. From
    level to level all states are joined with the edges of their nodes. An unedited state
    follows its own letter, or replaces it by a later one; or it skips a letter and stays at
    its node. Edited states follow their own letters only. One that reaches the end of a word
    together with its own is a neighbour. Longer words find shorter ones and smaller letters
    find greater ones, so no pair is found twice.
    """
    # Each word makes many states, so adaptive execution must not merge the words into few tasks.
    spread = words.where(F.length("word") <= max_depth).repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    ways = stored(_two_ways(spread), "trie-words")
    edges = stored(_edges(ways), "trie-edges")
    deepest = ways.agg(F.max(F.length("chars"))).first()[0] or 0
    first = ways.agg(F.min("start")).first()[0] or 0
    columns = ["chars", "side", "n", "at", "node", "edited"]
    frontier, found = None, []
    for depth in range(first, deepest + 1):
        states = ways.where(F.col("start") == depth).select(
            "chars", "side", "n", F.col("start").alias("at"), _node(F.col("side"), F.left("chars", F.col("start"))).alias("node"),
            F.lit(False).alias("edited"))
        if frontier is not None:
            states = states.union(frontier)
        # Of equal letters in a row only the last one in reading order is skipped.
        neighbour = F.when(F.col("side") == 0, _letter(F.col("at") + 1)).when(F.col("at") > 0, _letter(F.col("at") - 1)).otherwise("")
        whole = states.where(~F.col("edited") & (F.col("at") < F.length("chars")))
        skipped = whole.where(_letter(F.col("at")) != neighbour).withColumns({"at": F.col("at") + 1, "edited": F.lit(True)})
        level = small_side(edges.where(F.col("depth") == depth).drop("depth"), 100)
        # One join serves both ways on: an unedited state also takes later letters, as its edit.
        moved = whole.union(states.where("edited")).union(skipped).withColumn("own", _letter(F.col("at"))).join(level, "node").where(
            "letter = own or (not edited and letter > own)").select(
            "chars", "side", "n", (F.col("at") + 1).alias("at"), F.col("child").alias("node"),
            (F.col("edited") | (F.col("letter") != F.col("own"))).alias("edited"), "near", "near_n")
        moved = stored(moved, "trie-frontier")
        word = F.when(F.col("side") == 0, F.col("chars")).otherwise(F.reverse("chars"))
        found.append(moved.where("near is not null").select(word.alias("word"), "n", "near", "near_n"))
        frontier = moved.where("near is null").select(columns)
    if not found:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.where(F.levenshtein("word", "near") == 1)  # nodes are hashes


def _deletions(words: pa.Array) -> pa.Array:
    """For each word the checksums of itself and of what is left without each of its letters, in order."""
    out = []
    base = np.uint64(0x9E3779B97F4A7C15)
    inverse = np.uint64(pow(int(base), -1, 2**64))
    for word in words.to_pylist():
        letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
        mixed = (letters + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed * np.cumprod(np.full(len(letters), base)))))
        out.append(np.concatenate((sums[-1:], sums[:-1] + (sums[-1] - sums[1:]) * inverse)).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def long_neighbours(words: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The pairs of ``trie_neighbours`` in which a word is longer than ``max_depth``.

    Such words are few but may be very long, so a level for each letter won't do. Words one
    letter apart are equal once that letter is left out of one or both.
    """
    _deletions.__annotations__ = {"words": pa.Array, "return": pa.Array}
    sums = F.arrow_udf(_deletions, "array<long>")
    cut = stored(words.where(F.length("word") >= max_depth).select("word", "n", F.posexplode(sums("word")).alias("at", "sum")), "long-words")
    other = cut.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("at").alias("near_at"), "sum")
    replaced = cut.where("at > 0").join(other.where("near_at > 0"), "sum").where("at = near_at and word < near")
    inserted = cut.where("at > 0").join(other.where("near_at = 0"), "sum")
    pairs = replaced.union(inserted).select("word", "n", "near", "near_n").distinct()
    return pairs.where((F.greatest(F.length("word"), F.length("near")) > max_depth) & (F.levenshtein("word", "near", 1) == 1))


def spelling_variants(words: DataFrame, times: int = 2, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The form and the root of every word of ``words(word, n)``, in which each word stands once.

    Near words differ by one inserted, deleted or replaced letter. A word's form is the near
    word with the largest count ``n``, the smallest in code-point order among equals, if it is
    at least ``times`` as frequent. Following the forms to the last one gives the root, the
    word itself if it has no form. Returns ``(word, form, root, n, n_near, form_n)``.
    """
    pairs = stored(trie_neighbours(words, max_depth).union(long_neighbours(words, max_depth)), "near-words")
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    joined = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")

    # Counts grow with each form, so chains end; each pass doubles the steps a row has taken.
    roots = joined.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms and roots of all words of at least five letters that the documents hold three times or more."""
    counts = word_counts(documents(spark, tables_dir))
    return spelling_variants(stored(counts.where((F.length("word") >= 5) & (F.col("n") >= 3)), "words"))
