"""Cuts of repeated strings against a direct comparison of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kestrel.llm import repeated_passages
from kestrel.llm.repeated_passages import cut_repeats

SCHEMA = "doc_id long, text string, kept int, version string"


def brute(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for row, t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((row[0], bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans))
    return sorted(out, key=str)


def result(df) -> list[tuple]:
    return sorted(((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in df.collect()), key=str)


@pytest.mark.parametrize("max_group", [20_000, 3])
def test_equals_comparison_of_all_strings(spark, monkeypatch, max_group):
    rng = random.Random(6)
    words = ["a", "b", "ab", "é", "word", "漢"]
    passages = [" ".join(rng.choices(words, k=25)) for _ in range(6)]
    rows = []
    for doc_id in range(120):
        parts = [rng.choice(passages)[rng.randint(0, 15):] if rng.random() < 0.4 else "".join(rng.choices("xyzäuvw ", k=rng.randint(0, 50)))
                 for _ in range(rng.randint(0, 6))]
        rows.append((doc_id, "".join(parts), 1, "x"))
    rows += [(200, "na" * 60, 1, None), (201, "q" * 90, 1, None), (202, rows[5][1], 1, None), (None, rows[7][1] + "tail", 1, None), (203, "\0" * 45, None, None)]
    got = result(cut_repeats(spark.createDataFrame(rows, SCHEMA), length=40, max_group=max_group))
    assert got == brute(rows, 40)
    assert 20 < sum(r[3] > 0 for r in got) < 110


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, long, 1, None), (2, long[100_000:100_399] + "!", 1, None), (3, "?" + long[200_000:200_400], 1, None), (4, None, 1, None), (5, "", 1, None),
            (6, "x y" * 300, 1, None), (7, "same row " * 3 + long[:30], 1, None), (7, "same row " * 3 + long[:30], 1, None)]
    df = cut_repeats(spark.createDataFrame(rows, SCHEMA))
    assert df.columns == ["doc_id", "text", "kept", "version", "n_bytes", "n_removed", "n_spans"]
    assert [(r[0], r[3], r[4]) for r in result(df)] == [(1, 400, 1), (2, 0, 0), (3, 400, 1), (4, 0, 0), (5, 0, 0), (6, 900, 1), (7, 0, 0), (7, 0, 0)]
    twice = cut_repeats(spark.createDataFrame([(1, long[:500], 1, None), (1, long[:500], 1, None)], SCHEMA))
    assert [(r[1], r[3]) for r in result(twice)] == [(b"", 500)] * 2
    assert cut_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repeated_passages.repeated_spans(spark.createDataFrame([(1, "short", 1, None)], SCHEMA)).count() == 0
