"""Scheduled jobs store one copy of their result and keep what they reject; readers and streams see all input."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from kestrel.operators import search as S
from kestrel.functions.tokens import tokenize
from kestrel.plans import articles, counters, devices, nightly, weblog
from kestrel.sources.tables import read_table
from kestrel.streaming import io, jobs


@pytest.mark.parametrize("job,plain", [
    (nightly.clean_access_log, weblog.clean_job),
    (nightly.top_endpoints_per_region, weblog.top_endpoints_per_region_job),
    (nightly.article_apply_changes, articles.article_apply_changes_job),
], ids=["clean log", "report table", "article snapshot"])
def test_a_repeated_run_holds_one_copy(spark, small_dir, job, plain):
    from conftest import rows_of

    want = rows_of(plain(spark, small_dir))
    assert rows_of(job(spark, small_dir)) == want and rows_of(job(spark, small_dir)) == want


@pytest.mark.parametrize("job,parsed", [
    (nightly.clean_access_log, lambda spark, d: weblog.access_log_rejects_job(spark, d)),
    (nightly.format_access_log, lambda spark, d: weblog.format_rejects(read_table(spark, d, "access_lines"))),
    (nightly.app_log_clean, lambda spark, d: counters.app_log_rejects_job(spark, d)),
], ids=["clean log", "formatted log", "application log"])
def test_rows_and_rejects_from_one_pass(spark, small_dir, tmp_out, job, parsed):
    from conftest import rows_of

    once = rows_of(job(spark, small_dir, tmp_out))
    assert rows_of(job(spark, small_dir, tmp_out)) == once  # the same target holds one copy
    rejects = spark.read.parquet(f"{tmp_out}/part=rejects").withColumnRenamed("raw", "line")
    assert rows_of(rejects, ["line", "reason"]) == rows_of(parsed(spark, small_dir), ["line", "reason"])
    assert spark.read.json(f"{tmp_out}/_counts").first().asDict() == {"rows": sum(once.values()), "rejects": rejects.count()}


def _properties(spark, table: str) -> dict:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def test_tables_are_replaced_and_counts_kept(spark, data_root):
    from conftest import rows_of

    small_dir = os.path.join(data_root, "odd")  # has articles without an id
    for job, table in ((nightly.daily_play_type_counts, "play_types_again"), (nightly.dept_headcount, "headcount_again"), (nightly.article_bulk_load, "articles_again")):
        once = rows_of(job(spark, small_dir, table), spark.table(table).columns)
        if job is nightly.article_bulk_load:
            assert int(_properties(spark, table)["loaded_rows"]) == sum(once.values()) > int(_properties(spark, table)["loaded_generated_ids"]) > 0
        assert rows_of(job(spark, small_dir, table), spark.table(table).columns) == rows_of(spark.table(table)) == once
    _, odd = weblog.daily_play_type_counts(weblog.clean_job(spark, small_dir))
    assert int(_properties(spark, "play_types_again")["non_integer_play_types"]) == (odd.agg(F.sum("non_integer_play_types")).first()[0] or 0)
    assert _properties(spark, "articles_again")["loaded_rows"] == "0"


def test_generated_ids_tell_articles_apart(spark):
    schema = "id string, author string, title string, content string, price string, view string, tag string, date timestamp, related array<struct<name_value string, weight bigint>>"
    row = (None, "a", "t", "c", "1", "2", "x", None)
    loaded = articles.article_bulk_load(spark.createDataFrame([(*row, [("x", 1)]), (*row, [("x", 2)]), (*row, [("x", 2)])], schema))
    assert loaded.select("id").distinct().count() == loaded.count() == 2


def test_readers_see_replaced_files(spark, data_root, tmp_out):
    path = os.path.join(tmp_out, "access_lines.parquet")
    for size in ("sf0.001", "sf0.01"):
        shutil.copyfile(os.path.join(data_root, size, "access_lines.parquet"), path)
        spark.catalog.refreshByPath(path)
        counted = devices.os_counts(read_table(spark, tmp_out, "access_lines")).agg({"requests": "sum"}).first()[0]
        assert counted == spark.read.parquet(os.path.join(data_root, size, "access_lines.parquet")).count()


def test_old_files_are_read(spark, tmp_out):
    source = os.path.join(tmp_out, "in")
    os.makedirs(source)
    for name, days in (("new", 0), ("old", 30)):
        part = os.path.join(source, f"{name}.txt")
        with open(part, "w") as out:
            out.write(f"{name}\n")
        os.utime(part, (time.time() - days * 86400,) * 2)
        query = io.start(io.text_stream(spark, source), os.path.join(tmp_out, "out"), os.path.join(tmp_out, "checkpoint"), "append")
        io.run_to_end(query)
    assert {r.line for r in io.read_batches(spark, os.path.join(tmp_out, "out")).collect()} == {"new", "old"}


def test_an_expired_wait_is_an_error():
    class Slow:
        stopped = False

        def awaitTermination(self, _):
            return False

        def stop(self):
            self.stopped = True

    query = Slow()
    with pytest.raises(TimeoutError):
        io.run_to_end(query, 1)
    assert query.stopped


def test_empty_blacklist_lists_nobody(spark, tmp_out):
    source = os.path.join(tmp_out, "visits")
    spark.sql("select '20240101_corin' as line, timestamp '2024-01-01 00:00:00' as arrived_at").write.parquet(source)
    out = jobs.run_blacklist_filter(spark, source, os.path.join(tmp_out, "out"), os.path.join(tmp_out, "checkpoint"), blacklist=[])
    assert out.count() == 1


def test_query_clauses(spark):
    docs = [("1", "Babaka ba", "5"), ("2", "other", "free"), ("3", None, None)]
    ix = S.make_index(spark.createDataFrame(docs, "id string, content string, price string"), ["content"])
    ids = lambda q: sorted(r.id for r in q.run(ix).collect())
    assert ids(S.Bool(must_not=[S.Term("content", "ba")])) == []
    assert ids(S.Fuzzy("content", "BABAKA", edits=0)) == ["1"]
    assert ids(S.Exists("price")) == ["1", "2"] and ids(S.Exists("content")) == ["1", "2"]


def test_folding_keeps_hangul(spark):
    row = spark.createDataFrame([("Café 한국어",)], "t string").select(tokenize(F.col("t"), fold=True).alias("x")).first()
    assert row.x == ["cafe", "한국어"]
