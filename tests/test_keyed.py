"""Keyed-table operators against applying the changes one at a time, on random feeds."""

from __future__ import annotations

import random

import pytest

from kestrel.operators import keyed as K
from kestrel.plans import articles as A

FIELDS = ["a", "b"]


def apply_one_by_one(base: dict, changes: list):
    rows = {k: dict(v) for k, v in base.items()}
    for seq, op, key, a, b in sorted(changes):
        supplied = {f: v for f, v in (("a", a), ("b", b)) if v is not None}
        if op == "index":
            rows[key] = {"a": a, "b": b}
        elif op == "delete":
            rows.pop(key, None)
        elif op == "update":
            if key in rows:
                rows[key].update(supplied)
        elif op == "upsert":
            rows.setdefault(key, {"a": None, "b": None}).update(supplied)
    return {k: (v["a"], v["b"]) for k, v in rows.items()}


@pytest.mark.parametrize("seed", range(6))
def test_apply_changes_equals_sequential(spark, seed):
    rnd = random.Random(seed)
    keys = [f"k{i}" for i in range(6)]
    base = {k: {"a": rnd.choice(["x", "y", None]), "b": rnd.choice(["p", None])} for k in keys[:3]}
    changes = []
    for seq in range(40):
        op = rnd.choice(["index", "update", "upsert", "delete"])
        changes.append((seq, op, rnd.choice(keys), rnd.choice(["u", "v", None]), rnd.choice(["w", None])))
    base_df = spark.createDataFrame([(k, v["a"], v["b"]) for k, v in base.items()], "id string, a string, b string")
    ch_df = spark.createDataFrame(changes, "seq long, op string, id string, a string, b string")
    got = {r["id"]: (r["a"], r["b"]) for r in K.apply_changes(base_df, ch_df, "id", "seq", FIELDS).collect()}
    assert got == apply_one_by_one(base, changes)


def test_patch_and_upsert_versions(spark):
    base = spark.createDataFrame([("k1", "a", "b", 1)], "id string, a string, b string, version long")
    changes = spark.createDataFrame(
        [(1, "k1", "a2", None), (2, "k2", None, "b2"), (3, "k2", "a3", None)], "seq long, id string, a string, b string"
    )
    patched = {r["id"]: (r["a"], r["b"]) for r in K.patch(base, changes, "id", "seq", FIELDS).collect()}
    assert patched == {"k1": ("a2", "b")}
    inserted = {r["id"]: (r["a"], r["b"]) for r in K.patch(base, changes, "id", "seq", FIELDS, insert_missing=True).collect()}
    assert inserted == {"k1": ("a2", "b"), "k2": ("a3", "b2")}
    up = {r["id"]: (r["a"], r["b"], r["version"]) for r in K.upsert(base, changes, "id", "seq", FIELDS).collect()}
    assert up == {"k1": ("a2", None, 2), "k2": ("a3", None, 2)}


def test_article_base_picks_latest(spark):
    import datetime as dt

    d1, d2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)
    schema = "id string, author string, title string, content string, price string, view string, tag string, date timestamp, related array<struct<name_value:string,weight:long>>"
    rows = [
        ("x", "a", "t", "c1", None, "1", None, d1, None),
        ("x", "a", "t", "c2", None, "1", None, d2, None),
        ("x", "a", "t", "c3", None, "1", None, None, None),
        ("x", "a", "t", "c2", None, "1", None, d2, None),
        (None, "a", "t", "c9", None, "1", None, d1, None),
    ]
    base = A.article_base(spark.createDataFrame(rows, schema)).collect()
    assert [(r["id"], r["content"], r["version"]) for r in base] == [("x", "c2", 1)]
    loaded = A.article_bulk_load(spark.createDataFrame(rows, schema)).collect()
    assert len(loaded) == 4 and len({r["id"] for r in loaded if r["id"] != "x"}) == 1


def test_view_bump_and_evolve(spark):
    base = spark.createDataFrame(
        [("1", "spark sql", "7", "12.5"), ("2", "Spark", "3", "free"), ("3", "spark", "n/a", None)],
        "id string, tag string, view string, price string",
    ).selectExpr("*", "'t' as title", "cast(null as timestamp) as date")
    bumped = {r["id"]: r["view"] for r in A.article_view_bump(base).collect()}
    assert bumped == {"1": "8", "2": "3", "3": "n/a"}
    ev = {r["id"]: (r["view_count"], r["price_num"]) for r in A.article_table_evolve(base).collect()}
    assert ev == {"1": (7, 12.5), "2": (3, None), "3": (None, None)}
