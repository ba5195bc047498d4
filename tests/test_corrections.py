"""Corrections of unknown words equal a comparison with every term."""

from __future__ import annotations

import os
import random

import pytest

from kestrel.operators.corrections import closest_terms
from kestrel.operators.search import Fuzzy
from kestrel.plans import search


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(word: str, terms: dict[str, int]):
    best = min(((edits(word, t), -df, t) for t, df in terms.items() if abs(len(t) - len(word)) <= 2), default=(3,))
    return (best[2], best[0], -best[1]) if best[0] <= 2 else None


def test_finds_the_closest_term_at_every_length(spark):
    rng = random.Random(5)
    say = lambda n: "".join(rng.choice("abé中😀") for _ in range(n))
    terms = {say(n): rng.randint(1, 4) for n in [*range(1, 30)] * 6}
    words = {say(rng.randint(1, 14)) for _ in range(60)} | {""}
    for term in list(terms):
        word = list(term)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "中"])
        words.add("".join(word))
    got = closest_terms(spark.createDataFrame([(w,) for w in [*words, None, "a"]], "word string"),
                        spark.createDataFrame([*terms.items(), (None, 1)], "term string, df long"))
    want = {w: best for w in words if (best := closest(w, terms))}
    assert {r.word: tuple(r)[1:] for r in got.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_words_of_text_files(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = search.term_corrections_job(spark, tables).collect()
    terms = {r.term: r.df for r in search._ix(spark, tables).vocabulary("content").collect()}
    assert rows and not {r.word for r in rows} & terms.keys() and len({r.word for r in rows}) == len(rows)
    for r in rows[::max(1, len(rows) // 40)]:
        assert ((r.correction, r.edits, r.df) if r.correction else None) == closest(r.word, terms)
    word = next(r for r in rows if r.correction)
    kept = Fuzzy("content", word.word, max_expansions=1).run(search._ix(spark, tables)).count()
    assert kept == word.df
