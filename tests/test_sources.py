"""Readers and writers: mixed character sets, catalog tables, text sinks and JDBC."""

from __future__ import annotations

import datetime as dt
import os

import pytest


def _python_ingest(path, content):
    marks = {b"\xef\xbb": "utf-8", b"\xff\xfe": "utf-16le", b"\xfe\xff": "utf-16be", b"\\u": "ascii"}
    enc = marks.get(bytes(content[:2]), "gbk")
    codec = {"utf-8": "utf-8", "utf-16le": "utf-16-le", "utf-16be": "utf-16-be", "ascii": "ascii", "gbk": "gbk"}[enc]
    text = bytes(content).decode(codec, errors="replace").lstrip("\ufeff")
    rows = []
    for raw in text.split("\n"):
        line = raw[:-1] if raw.endswith("\r") else raw
        if line == "":
            continue
        f = line.split(",")
        if len(f) != 4:
            continue
        try:
            vals = [int(f[0]) if f[0] != "" else None, f[1] if f[1] != "" else None,
                    int(f[2]) if f[2] != "" else None, float(f[3]) if f[3] != "" else None]
        except ValueError:
            continue
        rows.append((path, enc, *vals))
    return rows


def test_snapshots_never_overwrite(spark, tmp_out):
    from kestrel.operators import keyed
    from kestrel.sources import snapshots

    root = os.path.join(tmp_out, "table")
    base = spark.createDataFrame([("k1", "a"), ("k2", "b")], "id string, v string")
    assert snapshots.write_snapshot(spark, base, root) == 1
    current = snapshots.read_snapshot(spark, root)
    changes = spark.createDataFrame([(1, "k2", "c"), (2, "k3", "d")], "seq long, id string, v string")
    assert snapshots.write_snapshot(spark, keyed.patch(current, changes, "id", "seq", ["v"], True), root) == 2
    assert sorted(tuple(r) for r in snapshots.read_snapshot(spark, root).collect()) == [("k1", "a"), ("k2", "c"), ("k3", "d")]
    assert sorted(tuple(r) for r in snapshots.read_snapshot(spark, root, 1).collect()) == [("k1", "a"), ("k2", "b")]


def test_export_files_hold_at_most_batch_records(spark, tmp_out):
    from kestrel.plans import search as P

    docs = spark.range(0, 25).selectExpr("cast(id as string) as id", "to_json(named_struct('n', id)) as json")
    path = os.path.join(tmp_out, "export")
    P.write_export(docs, path, batch=10)
    counts = []
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                counts.append(sum(1 for _ in fh))
    assert sum(counts) == 25 and max(counts) <= 10
