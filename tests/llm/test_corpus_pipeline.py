"""The stages together, and each on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_accept_odd_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = [(1, "Some words that are plain prose, and more of them.", "en", "a", 50), (1, "Some words that are plain prose, and more of them.", "en", "a", 50),
            (2, None, None, None, None), (None, "", "en", "b", 0), (3, "word " * 40000, "en", "a", 200000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, tables)
            assert out.columns[:5] == docs.columns, name
            assert out.count() <= 2 * given.count()
        if name != "source mixing":
            assert out.columns == docs.columns


def test_pipeline_keeps_clean_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = corpus_pipeline.run(spark, tables)
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()
