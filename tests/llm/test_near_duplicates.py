"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from kestrel.llm.components import connected_components
from kestrel.llm.near_duplicates import close_pairs, keep_one_per_group, near_duplicates, simhash

SCHEMA = "doc_id long, text string, fp string, component_id int"


def plain_simhash(text: str, k: int = 3) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(marks: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "Big"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 400))) for _ in range(60)]
    for text in list(texts[:30]):  # copies with a changed word
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts += [" ".join(parts), text]
    texts += ["", " \n", "one", "One", "one two"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    marks = {i: plain_simhash(t) for i, t, *_ in rows}
    assert all(simhash(t.encode(), 3) % 2**64 == marks[i] for i, t, *_ in rows)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_groups(marks, 2)
    assert len(got) == len(rows) and len({r.component_id for r in got}) < len(rows) - 30


def test_close_pairs_equal_brute_force():
    rng = np.random.default_rng(5)
    for radius in (1, 2, 3, 4):
        groups = []
        for size in (1, 2, 70, 9):
            flips = np.zeros(size, np.uint64)
            for _ in range(4):
                flips ^= np.uint64(1) << rng.integers(0, 64, size).astype(np.uint64)
            groups.append(np.unique(np.uint64(rng.integers(1 << 60)) ^ flips).view(np.int64))
        a, b = close_pairs(groups, radius)
        got = {frozenset(x) for x in zip(a.tolist(), b.tolist())}
        want = {frozenset((x, y)) for g in groups for x in g.tolist() for y in g.tolist()
                if x != y and ((x ^ y) % 2**64).bit_count() <= radius}
        assert got == want and len(a) == len(want)


def test_chains_and_empty_graphs(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (200, 200), (None, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert len({roots[i] for i in range(41)}) == 1 and len(set(roots.values())) == 3
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_stays_and_odd_rows_pass(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(7, text, "x", 1), (3, text, "x", 1), (3, text, "x", 1), (None, text, "x", 1), (4, None, "x", 1), (5, "", None, None), (9, "other words here", "x", 2)]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fp", "component_id"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 9, None]
    assert keep_one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    text, other, third = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(1, text), (5, text), (5, other), (7, other), (5, third), (5, third), (8, None), (8, third)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, text), (5, other), (5, third), (8, "")]
