"""Held-out accuracy of the quality classifier, and rows it must not stumble over."""

from __future__ import annotations

import numpy as np
import os

from kestrel.llm.quality_classifier import drop_low_quality, quality_scores_job
from kestrel.llm.statistics import FEATURES, form_statistics


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}
    rows = quality_scores_job(spark, tables).collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [(labels[r.doc_id], r.score) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [s for y, s in held if y == 1], [s for y, s in held if y == 0]
    wins = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert wins > 0.9 and np.mean([(s >= 0.5) == y for y, s in held]) > 0.93 and np.mean([s >= 0.5 for s in good]) > 0.97


def test_statistics_are_finite():
    for text in (b"", b" \n", b"a", b"A" * 10**6, "é日 ".encode() * 1000, b"\xff\xfe", b"$$$ !!!\n" * 50):
        values = form_statistics(text)
        assert len(values) == len(FEATURES) and np.isfinite(values).all()


def test_odd_rows(spark):
    schema, labels = "doc_id long, text string, quality_score string, features int", "doc_id long, quality int, toxic int"
    good = [(i, f"Some plain words of prose number {i}, and more of them follow here.", "x", 1) for i in range(20)]
    bad = [(100 + i, "$$$ ### " * (i + 3), "x", 1) for i in range(20)]
    docs = spark.createDataFrame([*good, *bad, (None, None, None, None), (5, "", "x", 1)], schema)
    marks = spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(20), *range(100, 120)]] + [(None, 1, 0), (1, None, None), (2, 1, 0), (3, 0, 1)], labels)
    kept = drop_low_quality(docs, marks)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(5)) <= ids and not ids & set(range(100, 120))
    assert drop_low_quality(docs, marks.limit(0)).count() == docs.count() and drop_low_quality(docs.limit(0), marks).count() == 0
