"""An index refreshed by segments equals one built afresh, and a refresh writes only changed documents."""

from __future__ import annotations

import os

from conftest import rows_of

from kestrel.operators import index_segments
from kestrel.operators.search import build_postings, make_index
from kestrel.plans import nightly, search
from kestrel.sources.snapshots import read_snapshot

FIELDS = ["title", "content"]
SCHEMA = "id string, title string, content string, price string"


def test_refreshed_index_equals_a_new_one(spark, tmp_out):
    root = os.path.join(tmp_out, "index")
    versions = [
        [("a", "One", "red red fox", "1"), ("b", None, "blue fox", "1"), ("c", "", None, "1"), ("d", "Two", "", "1")],
        [("a", "One", "red fox", "2"), ("b", None, "blue fox", "9"), ("d", "", "Two", "1"), ("e", "red", "new new", "1")],  # c is deleted
        [("b", "fox", None, "1"), ("c", "back", "blue", "1")],
        [],
    ]
    index_segments.create(spark, root)
    before = spark.createDataFrame([], SCHEMA)
    for rows in versions:
        after = spark.createDataFrame(rows, SCHEMA)
        assert index_segments.add_segment(before, after, FIELDS, root)
        assert not index_segments.add_segment(after, after, FIELDS, root)
        assert rows_of(index_segments.read_postings(spark, root)) == rows_of(build_postings(after, FIELDS))
        fresh = make_index(after, FIELDS)
        stats = {r.field: (r.docs, r.avgdl) for r in index_segments.read_statistics(spark, root).collect()}
        assert stats == {f: fresh.field_stats(f) for f in FIELDS}
        before = after
    second = spark.read.parquet(f"{root}/postings/segment=2")
    assert {r.id for r in second.collect()} == {"a", "d", "e"}

    # Postings of a refresh that failed before its statistics were written don't count.
    second.write.parquet(f"{root}/postings/segment=5")
    assert index_segments.read_postings(spark, root).count() == 0
    after = spark.createDataFrame(versions[0], SCHEMA)
    index_segments.add_segment(before, after, FIELDS, root)
    assert rows_of(index_segments.read_postings(spark, root)) == rows_of(build_postings(after, FIELDS))


def test_refresh_job(spark, small_dir, tmp_out):
    first = rows_of(nightly.article_index_refresh(spark, small_dir, tmp_out))
    segments = os.listdir(f"{tmp_out}/index/touched")
    changed = spark.read.parquet(f"{tmp_out}/index/touched/segment=2").count()
    store = read_snapshot(spark, f"{tmp_out}/articles")
    assert first == rows_of(build_postings(store, search.TEXT_FIELDS)) and 0 < changed < store.count()
    assert rows_of(nightly.article_index_refresh(spark, small_dir, tmp_out)) == first
    assert os.listdir(f"{tmp_out}/index/touched") == segments
