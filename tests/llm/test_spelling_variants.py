"""Near words, forms and roots against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from kestrel.llm.spelling_variants import spelling_variants, word_counts


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts: dict[str, int]) -> set[tuple]:
    neighbours = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {}
    for w, found in neighbours.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(neighbours[w]), counts.get(form[w])) for w, n in counts.items()}


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(250)}
    stem = "".join(rng.choices("abcd", k=9))
    words |= {stem, stem + "a", stem + "aa", "x" + stem + "a", stem[:6] + "ö" + stem[6:] + "b", stem[:5] + "z" + stem[6:] + "a", "q" * 3000, "q" * 3001}
    counts = {w: rng.choice([3, 4, 7, 20, 50, 200]) for w in words}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), max_depth=10)
    assert {tuple(r) for r in got.collect()} == brute(counts)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(spark):
    rng = random.Random(4)
    pool = ["Über", "ÜBER", "naïve", "word-list", "a1b", "Straße", "漢字x", "", "...", "plain"]
    rows = [(i, " ".join(rng.choices(pool, k=20)), "x", 1) for i in range(200)] + [(None, "null id", None, None), (7, None, None, None), (1, "", None, None)]
    expected: Counter = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            expected[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    got = word_counts(spark.createDataFrame(rows, "doc_id long, text string, word string, n long"))
    assert {r.word: r.n for r in got.where(F.col("word") != "").collect()} == {w: n for w, n in expected.items() if w}
