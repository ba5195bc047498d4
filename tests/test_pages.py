"""Stored pages hold the whole list once, by number and by the key before them."""

from __future__ import annotations

import os

import pytest

from kestrel.operators import pages
from kestrel.plans import articles, nightly
from kestrel.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_join_up(spark, data_root, tmp_out, folder):
    tables = os.path.join(data_root, folder)
    got = sorted(map(tuple, nightly.article_listing(spark, tables, tmp_out).collect()))
    base = articles.article_base(read_table(spark, tables, "articles")).select("id", "title").collect()
    listed = sorted(base, key=lambda r: r.id, reverse=True)
    want = [(i // 20 + 1, i % 20 + 1, r.id, r.title, listed[i // 20 * 20 - 1].id if i >= 20 else None) for i, r in enumerate(listed)]
    assert got == want
    last, after = want[-1][0], want[-1][4]
    by_number = pages.page_numbered(spark, tmp_out, last).collect()
    assert by_number == pages.page_after(spark, tmp_out, after).collect() and [r.id for r in by_number] == [r[2] for r in want if r[0] == last]


def test_full_last_page_and_empty_list(spark, tmp_out):
    rows = spark.createDataFrame([(i,) for i in range(6)], "k long")
    pages.store_pages(rows, "k", tmp_out, 3)
    assert [r.k for r in pages.page_after(spark, tmp_out, 3).collect()] == [2, 1, 0]
    assert pages.page_after(spark, tmp_out, 0).count() == 0
    pages.store_pages(rows.limit(0), "k", tmp_out, 3)
    assert pages.page_after(spark, tmp_out, None).count() == 0
