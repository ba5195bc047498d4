"""Source weights, quotas and whole passes."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

from kestrel.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, plan string, epoch int"


def corpus(sizes: dict[str | None, int]) -> list[tuple]:
    return [(1000 * k + i, "word " * (5 + i % 7), source, "x", 9) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]


def words_by_source(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[r.source] += len(r.text.split())
    return out


def test_every_document_is_used_and_repeats_are_bounded(spark):
    docs = corpus({"big": 600, "mid": 150, "small": 40})
    rows = mix_sources(spark.createDataFrame(docs, SCHEMA), target_entropy=1.0, max_repeats=3.0).collect()
    uses = Counter(r.doc_id for r in rows)
    assert set(uses) == {d[0] for d in docs} and max(uses.values()) <= 3
    assert all(uses[d[0]] == 1 for d in docs if d[2] == "big") and all(uses[d[0]] == 3 for d in docs if d[2] == "small")
    per_pass = defaultdict(set)
    for r in rows:
        assert r.doc_id not in per_pass[r.epoch]
        per_pass[r.epoch].add(r.doc_id)


def test_target_entropy_and_budget_are_met(spark):
    docs = spark.createDataFrame(corpus({"a": 900, "b": 90, None: 9}), SCHEMA)
    got = words_by_source(mix_sources(docs, target_entropy=0.8, max_repeats=None, budget_words=6000).collect())
    total = sum(got.values())
    entropy = -sum(n / total * log(n / total) for n in got.values()) / log(3)
    assert abs(total - 6000) <= 3 * 12 and abs(entropy - 0.8) < 0.01


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "", "a", "x", 1), (2, "word", "a", "x", 1), (2, "word", "a", "x", 1), (3, "w " * 50000, "b", "x", 1)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), max_repeats=1.0)
    assert got.columns == ["doc_id", "text", "source", "plan", "epoch", "mix_order"] and got.count() == 5
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, "", "a", "x", 1)], SCHEMA)).count() == 1
