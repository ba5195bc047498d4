"""Line removal against a direct comparison of all lines."""

from __future__ import annotations

import random

from kestrel.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, words int, dropped_lines string"


def distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute(rows: list[tuple], least: int) -> dict[int, str]:
    seen, out = [], {}
    for doc_id, text, *_ in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            copy = any(words == w or min(len(words), len(w)) >= least and distance(words, w) <= 1 for w in seen) if words else False
            if words:
                seen.append(words)
            if not copy:
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(11)
    pool = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 16))] for _ in range(25)]
    rows = []
    for doc_id in range(50):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(pool))
            change, at = rng.randrange(5), rng.randrange(len(words))
            if change == 0:
                words[at] = "new"
            elif change == 1:
                words.insert(at, "more")
            elif change == 2 and len(words) > 1:
                del words[at]
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join(lines), 1, "clash"))
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_words_for_edit=6)
    assert {r.doc_id: r.text for r in got.collect()} == brute(rows, 6)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(5000))
    rows = [(1, "same line\n\n\nown", 1, None), (2, "same  line\n\n", None, "x"), (None, "same line", 1, "x"), (3, None, 1, "x"), (4, "", 1, "x"),
            (5, long, 1, "x"), (6, long.replace("w2500 ", ""), 1, "x"), (1, "same line\n\n\nown", 1, None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), count_column="n")
    assert got.columns == ["doc_id", "text", "words", "dropped_lines", "n"]
    assert sorted(((r.doc_id, r.text, r.n) for r in got.collect()), key=str) == sorted(
        [(1, "same line\n\n\nown", 0), (1, "same line\n\n\nown", 0), (2, "\n", 1), (None, "same line", 0), (3, None, 0), (4, "", 0), (5, long, 0), (6, "", 1)], key=str)
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_of_lines_in_repeated_rows(spark):
    line = " ".join(f"w{i}" for i in range(12))
    near = [line.replace(f"w{i} ", "new ") for i in (3, 7)]
    rows = [(1, line, 1, "x"), (1, line, 1, "x"), (1, "another text", 1, "x"), (2, near[0], 1, "x"), (3, near[1], 1, "x"), (3, near[1], 1, "x")]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, "another text"), (1, line), (1, line), (2, ""), (3, ""), (3, "")]


def test_long_lines_with_several_edits(spark):
    rng = random.Random(5)
    pool = [[f"w{rng.randrange(60)}" for _ in range(rng.randint(8, 70))] for _ in range(12)]
    rows = []
    for doc_id in range(60):
        words = list(rng.choice(pool))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], [f"x{doc_id}"]])
        rows.append((doc_id, " ".join(words), 1, "x"))
    expected = brute(rows, 10)
    assert 10 < sum(not text for text in expected.values()) < 50
    assert {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == expected
