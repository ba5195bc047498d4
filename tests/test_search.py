"""Search operators against brute-force Python over a small made-up corpus."""

from __future__ import annotations

import math
import re

import pytest

from kestrel.operators import search as S
from kestrel.plans import facets
from kestrel.plans import search as P

# made-up corpus for the tests
DOCS = [
    ("d1", "Spark Streaming", "spark spark streaming with kafka", "spark log", "A"),
    ("d2", "Kafka basics", "kafka topics and partitions, kafka consumers", "kafka", "B"),
    ("d3", "Search engines", "ranked search with bm25 and phrase search", "search", "A"),
    ("d4", "Mixed", "Spark sql and spark streaming and more spark", None, None),
    ("d5", "Café", "café naïve résumé spark-sql", "LOG Spark", "C"),
    ("d6", None, None, "", "B"),
]
SCHEMA = "id string, title string, content string, tag string, author string"


def toks(text):
    return re.findall(r"[^\W_]+", text.lower()) if text else []


@pytest.fixture(scope="module")
def ix(spark):
    corpus = spark.createDataFrame(DOCS, SCHEMA)
    return S.make_index(corpus, ["title", "content", "tag"])


def brute_bm25(field_idx, query):
    terms = sorted(set(toks(query)))
    fields = [toks(d[field_idx]) for d in DOCS]
    n, avgdl = len(DOCS), sum(len(f) for f in fields) / len(DOCS)
    out = {}
    for d, f in zip(DOCS, fields):
        s, hit = 0.0, False
        for t in terms:
            tf = f.count(t)
            if tf:
                hit = True
                df = sum(1 for g in fields if t in g)
                idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(f) / avgdl))
        if hit:
            out[d[0]] = s
    return out


def test_postings(ix):
    rows = {(r["field"], r["term"], r["id"]): (r["tf"], r["positions"], r["dl"], r["df"]) for r in ix.postings.collect()}
    assert rows[("content", "spark", "d4")] == (3, [0, 3, 7], 8, 3)
    assert rows[("tag", "log", "d5")] == (1, [0], 2, 2)
    assert ("content", "café", "d5") in rows


def test_match_equals_brute_force(ix):
    got = {r["id"]: r["score"] for r in S.Match("content", "Spark streaming KAFKA").run(ix).collect()}
    want = brute_bm25(2, "Spark streaming KAFKA")
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)
    ranked = [r["id"] for r in P.search_match(ix, "spark streaming kafka", k=2).collect()]
    assert ranked == sorted(want, key=lambda k: (-round(want[k], 6), k))[:2]


def test_score_breakdown_sums_to_score(ix):
    parts = P.search_score_breakdown(ix, "spark kafka").collect()
    total = {}
    for r in parts:
        total[r["id"]] = total.get(r["id"], 0) + r["part"]
    want = brute_bm25(2, "spark kafka")
    for k, v in total.items():
        assert v == pytest.approx(want[k])


def brute_phrase_prefix(text, field_idx, slop):
    q = toks(text)
    hits = set()
    for d in DOCS:
        f = toks(d[field_idx])
        pos = [[i for i, t in enumerate(f) if (t == w if j < len(q) - 1 else t.startswith(w))] for j, w in enumerate(q)]

        def chains(j, prev):
            if j == len(q):
                yield []
                return
            for p in pos[j]:
                if p > prev:
                    for rest in chains(j + 1, p):
                        yield [p] + rest

        for c in chains(0, -1):
            if c[-1] - c[0] - (len(q) - 1) <= slop:
                hits.add(d[0])
    return hits


@pytest.mark.parametrize("text,slop", [("spark stream", 0), ("spark str", 1), ("spark and", 2), ("kafka", 0)])
def test_phrase_prefix(ix, text, slop):
    got = {r["id"] for r in S.PhrasePrefix("content", text, slop).run(ix).collect()}
    assert got == brute_phrase_prefix(text, 2, slop)


def test_span_near_and_not(ix):
    spans = {(r["id"], r["start"], r["end"]) for r in S.SpanNear("content", ["spark", "streaming"], 1).spans(ix).collect()}
    assert spans == {("d1", 1, 3), ("d1", 0, 3), ("d4", 3, 5)}
    kept = {(r["id"], r["start"]) for r in S.span_not(ix, S.SpanNear("content", ["spark", "streaming"], 1), S.SpanTerm("content", "with")).collect()}
    assert kept == {("d1", 1), ("d1", 0), ("d4", 3)}
    kept2 = {(r["id"], r["start"]) for r in S.span_not(ix, S.SpanNear("content", ["spark", "streaming"], 1), S.SpanTerm("content", "spark")).collect()}
    assert kept2 == set()


def test_predicates(ix):
    def ids(q):
        return {r["id"] for r in q.run(ix).collect()}

    assert ids(S.Term("tag", "spark")) == {"d1", "d5"}
    assert ids(S.Term("tag", "Spark")) == set()
    assert ids(S.Term("author", "A")) == {"d1", "d3"}
    assert ids(S.Wildcard("content", "ka?k*")) == {"d1", "d2"}
    assert ids(S.Wildcard("content", "caf_")) == set()
    assert ids(S.Regexp("content", "stream(ing)?")) == {"d1", "d4"}
    assert ids(S.Prefix("content", "par")) == {"d2"}
    assert ids(S.Exists("tag")) == {"d1", "d2", "d3", "d5"}
    assert ids(S.Fuzzy("content", "sparc", 1)) == {"d1", "d4", "d5"}
    with pytest.raises(Exception):
        S.Regexp("content", "(unclosed").run(ix)


def test_bool_boosting_dismax(ix):
    q = S.Bool(must=[S.Match("content", "spark")], must_not=[S.Term("tag", "log")], should=[(S.Match("title", "mixed"), 2.0)])
    got = {r["id"]: r["score"] for r in q.run(ix).collect()}
    spark_scores = brute_bm25(2, "spark")
    assert set(got) == {"d4"}
    assert got["d4"] == pytest.approx(spark_scores["d4"] + 2.0 * brute_bm25(1, "mixed")["d4"])
    only_filter = {r["id"]: r["score"] for r in S.Bool(filter=[S.Term("author", "B")]).run(ix).collect()}
    assert only_filter == {"d2": 0.0, "d6": 0.0}
    boosted = {r["id"]: r["score"] for r in S.Boosting(S.Match("content", "spark"), S.Term("tag", "log"), 0.5).run(ix).collect()}
    assert boosted["d1"] == pytest.approx(0.5 * spark_scores["d1"])
    dm = {r["id"]: r["score"] for r in S.DisMax([S.Match("content", "kafka"), S.Match("title", "kafka")], tie=0.5).run(ix).collect()}
    c, t = brute_bm25(2, "kafka"), brute_bm25(1, "kafka")
    assert dm["d2"] == pytest.approx(max(c["d2"], t["d2"]) + 0.5 * min(c["d2"], t["d2"]))


def test_function_score_is_repeatable(ix):
    q = S.FunctionScore(S.Match("content", "spark"), seed=7)
    a = {r["id"]: r["score"] for r in q.run(ix).collect()}
    b = {r["id"]: r["score"] for r in q.run(ix).collect()}
    assert a == b and set(a) == set(brute_bm25(2, "spark"))


def test_highlight(ix):
    got = {r["id"]: r["highlighted"] for r in P.search_highlight(ix, "SPARK sql", k=10).collect()}
    assert got["d5"] == "café naïve résumé <em>spark</em>-<em>sql</em>"


def test_dictionary_terms(spark):
    corpus = spark.createDataFrame([("a", "东西南北东西"), ("b", None)], "id string, content string")
    words = spark.createDataFrame([("东西",), ("西南北",), ("北",)], "word string")
    got = {(r["id"], r["start"], r["word"]) for r in P.dictionary_terms(corpus, words).collect()}
    assert got == {("a", 0, "东西"), ("a", 4, "东西"), ("a", 1, "西南北"), ("a", 3, "北")}


def test_facets(spark):
    schema = "id string, author string, view string, price string, tag string, date timestamp, related array<struct<name_value:string,weight:long>>"
    import datetime as dt

    rows = [
        ("1", "A", "10", "150", "Spark sql", dt.datetime(2023, 1, 5), [("x", 1), ("y", None)]),
        ("2", "A", "n/a", "99", "spark", dt.datetime(2023, 1, 6), [("x", 4)]),
        ("3", None, "5", "free", None, None, []),
    ]
    corpus = spark.createDataFrame(rows, schema)
    terms = {r["tag"]: (r["docs"], r["views"]) for r in facets.agg_terms(corpus).collect()}
    assert terms == {"spark": (2, 10), "sql": (1, 10)}
    nested = {r["name_value"]: (r["elements"], r["weight_sum"]) for r in facets.agg_nested(corpus).collect()}
    assert nested == {"x": (2, 5), "y": (1, None)}
    fb = {r["author"]: (r["docs"], r["matching"], r["matching_views"]) for r in facets.agg_filter_bucket(corpus).collect()}
    assert fb == {"A": (2, 1, 10), None: (1, 0, 0)}
    hist = {(r["bucket"].month, r["tag"]): r["docs"] for r in facets.agg_date_histogram(corpus, "month", by_tag=True).collect()}
    assert hist == {(1, "spark"): 2, (1, "sql"): 1}


def test_stored_index_gives_same_scores(spark, ix, tmp_out):
    import os

    S.write_index(ix, os.path.join(tmp_out, "ix"))
    stored = S.load_index(spark, ix.corpus, os.path.join(tmp_out, "ix"))
    a = {r["id"]: r["score"] for r in S.Match("content", "spark kafka").run(ix).collect()}
    b = {r["id"]: r["score"] for r in S.Match("content", "spark kafka").run(stored).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
    plan = S.Match("content", "spark").run(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(term,spark)" in plan


def test_phrase_prefix_with_positions_beyond_the_array_length(spark):
    # made-up document where the prefix term only occurs before the first phrase term
    corpus = spark.createDataFrame([("x", " ".join(["w"] * 10 + ["babe", "babu", "ba", "zz"]))], "id string, content string")
    ix = S.make_index(corpus, ["content"])
    assert S.PhrasePrefix("content", "ba bab", 1).run(ix).count() == 0
    assert S.PhrasePrefix("content", "ba zz", 0).run(ix).count() == 1
    three = S.SpanNear("content", ["babe", "babu", "zz"], 1).spans(ix).collect()
    assert [(r["start"], r["end"]) for r in three] == [(10, 14)]


def test_many_row_searches_share_one_scan(spark, small_dir):
    corpus = P._corpus(spark, small_dir)
    ix = S.make_index(corpus, P.TEXT_FIELDS)
    queries = [
        ("term", S.Term("tag", "spark")), ("terms", S.Terms("author", [corpus.select("author").first().author])), ("range", S.Range("price", 100, 500)),
        ("exists", S.Exists("related")), ("present", S.Exists("tag")), ("prefix", S.Prefix("title", "ba")), ("first", S.Prefix("title", "ba", first=True)),
        ("wildcard", S.Wildcard("content", "ba?a*")), ("regexp", S.Regexp("content", "dor[a-z]*sa")), ("all", S.MatchAll()), ("tagged", S.MatchAll("Spark")),
        ("best", S.Match("content", P.EXAMPLE_TEXT)),
    ]
    got = P.multi_search(ix, queries)
    rows = {}
    for r in got.collect():
        rows.setdefault(r.query_id, set()).add((r.id, round(r.score, 6)))
    for name, query in queries:
        alone = S.top_k(query.run(ix), 10) if query.ranked else query.run(ix)
        assert rows.get(name, set()) == {(r.id, round(r.score, 6)) for r in alone.collect()}, name
    scans = lambda some: P.multi_search(ix, some)._jdf.queryExecution().optimizedPlan().toString().count("Relation")
    assert scans(queries[:6]) == scans(queries[:1]) == 1


def test_postings_of_a_common_term_are_dealt_over_tasks(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(S, "TASK_CHARS", 100)
    docs = spark.createDataFrame([(f"d{i:03}", "same") for i in range(200)], "id string, title string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        S.write_index(S.make_index(docs, ["title"]), tmp_out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(f"{tmp_out}/postings")
    assert {(r.tf, r.dl, r.df) for r in stored.collect()} == {(1, 1, 200)} and stored.count() == 200
    assert stored.groupBy("_metadata.file_path").count().agg({"count": "max"}).first()[0] < 100
