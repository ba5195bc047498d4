"""URL rules against a direct search over all rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kestrel.llm import url_filter
from kestrel.llm.url_filter import host_of, judge_urls, path_of

RULES = "host string, path string, verdict string"


def test_host_and_path(spark):
    urls = [("http://A.Example.org/x/y?q=1#f", "a.example.org", "/x/y"), ("https://h?x=://b/c", "h", ""), ("nothing", "", ""), (None, "", ""),
            ("ftp://ÉX.org:80#a/b", "Éx.org:80", ""), ("a://b://c/d", "b:", "//c/d"), ("", "", "")]
    df = spark.createDataFrame(urls, "url string, host string, path string")
    assert df.where((host_of(F.col("url")) != F.col("host")) | (path_of(F.col("url")) != F.col("path"))).count() == 0


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    host = lambda n: ".".join(rng.choice(["a", "b", "ab", "org", "com"]) for _ in range(n))
    path = lambda: "/" + "/".join(rng.choice(["x", "xy", "y"]) for _ in range(rng.randint(0, 4)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(rng.randint(1, 3)), path()) for _ in range(120))}.values())
    urls = [(i, host(rng.randint(1, 4)), path(), "clash") for i in range(1500)]

    def best(h: str, p: str):
        fits = [(len(rh + rp), v == "block", v) for rh, rp, v in rules if (h == rh or h.endswith("." + rh)) and p.startswith(rp)]
        return (max(fits)[0], max(fits)[2]) if fits else (None, "allow")

    df = spark.createDataFrame(urls, "page_id long, host string, path string, verdict string").repartition(3)
    want = {i: best(h, p) for i, h, p, _ in urls}
    for size in (1 << 24, 1000):  # one block of rules and several
        monkeypatch.setattr(url_filter, "RULE_BYTES", size)
        got = judge_urls(df, spark.createDataFrame(rules, RULES)).collect()
        assert {r.page_id: (r.rule and len(r.rule), r.verdict) for r in got} == want


def test_odd_rows(spark):
    urls = spark.createDataFrame([(1, None, None), (1, "", ""), (None, "x.org", "/" + "a" * 100000)], "page_id long, host string, path string")
    rules = spark.createDataFrame([("org", "/", "block"), ("org", "/", "allow"), (None, "/", "block"), ("org", None, "allow")], RULES)
    assert sorted((str(r.page_id), r.rule, r.verdict) for r in judge_urls(urls, rules).collect() if r.rule) == [("None", "org/", "block")]
    assert judge_urls(urls, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == 3
    assert judge_urls(urls.limit(0), rules).count() == 0
