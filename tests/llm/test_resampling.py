"""Drawn documents against a direct computation over all word runs."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

from kestrel.llm.resampling import resample

SCHEMA = "doc_id long, text string, part string, score string"


def features(text: str | None, longest: int) -> tuple[list[int], int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def brute(rows: list[tuple], target: list[tuple], percent: int, min_words: int, longest: int) -> set[tuple]:
    ours = [b for r in rows for b in features(r[1], longest)[0]]
    theirs = [b for r in target for b in features(r[1], longest)[0]]
    gain = [math.floor(1000 * math.log((theirs.count(b) + 1) * (len(ours) + 50) / ((ours.count(b) + 1) * (len(theirs) + 50)))) for b in range(50)]
    out, fit = [], []
    for doc_id, text, *_ in rows:
        found, n_words = features(text, longest)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"s:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append((doc_id, len(found), weight, score))
        if n_words >= min_words:
            fit.append((-score, doc_id))
    drawn = {doc_id: i for i, (_, doc_id) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1)}
    return {(*row, drawn.get(row[0])) for row in out}


def test_equals_direct_computation(spark):
    rng = random.Random(3)
    pool = ["Alpha", "beta", "GAMMA7", "Éa", "éa", "漢字", "x-y", "tab\tbed", "o'clock", " ", "ß"]
    rows = [(i, " ".join(rng.choices(pool, k=rng.randint(0, 30))), None, "x") for i in range(300)] + [(300, None, "x", None), (301, "", "x", None)]
    target = [(i, " ".join(rng.choices(pool[:4], k=12)), None, None) for i in range(20)]
    for longest in (1, 3):
        got = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(target, SCHEMA), percent=30, min_words=8,
                       longest=longest, buckets=50, seed="s")
        assert {tuple(r) for r in got.collect()} == brute(rows, target, 30, 8, longest)


def test_odd_rows(spark):
    long = "word " * 200_000
    rows = [(None, "no id " * 20, None, None), (1, long, None, None), (1, long, None, None), (2, "few words", None, None)]
    got = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA), percent=50).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.score is None, r.rank or 0) for r in got) == [
        (0, 40, True, 0), (1, 200_000, False, 0), (1, 200_000, False, 1), (2, 2, False, 0)]
    assert resample(spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows, SCHEMA)).count() == 0
