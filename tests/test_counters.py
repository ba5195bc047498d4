"""Application-log counters: batch jobs against reference SQL, streaming equal to batch,
restart from a checkpoint, and idempotent delta merges."""

from __future__ import annotations

import os

import pytest
from conftest import duck_rows, rows_of
from pyspark.sql import functions as F

from kestrel.functions.applog import app_log_clean, app_log_rejects
from kestrel.plans import counters as C
from kestrel.streaming import io, jobs

CASES = [
    (C.app_log_clean_job, C.APP_LOG_CLEAN_SQL, ["day", "endpoint", "code", "status", "ip"]),
    (C.backfill_daily_counters_job, C.BACKFILL_DAILY_COUNTERS_SQL, None),
    (C.labelled_counters_job, C.LABELLED_COUNTERS_SQL, None),
    (C.app_log_rejects_job, C.APP_LOG_REJECTS_SQL, ["line", "reason"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, cols, folder):
    d = os.path.join(data_root, folder)
    got = job(spark, d)
    cols = cols or got.columns
    assert rows_of(got, cols) == duck_rows(sql, d, ["app_lines"], cols)


def _write_files(spark, root, chunks):
    """Write each chunk of (line, received_at) rows as its own file, oldest first."""
    import time

    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, "line string, received_at timestamp").coalesce(1).write.parquet(
            os.path.join(root, f"part{i:04d}")
        )
        time.sleep(0.05)
    return os.path.join(root, "part*")


def _line(day, name, status):
    # a made-up application-log line
    return f'{day} 10:00:00\t"POST /app/api/{name}?mid=1 HTTP/1.1"\t{status}\t1.2.3.4'


def test_counter_stream_equals_batch_and_survives_restart(spark, tmp_out):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 12, 0)
    chunk1 = [(_line("2024-01-01", "login.do", 200), t), (_line("2024-01-01", "payNotify.do", 200), t), ("junk", t)]
    chunk2 = [(_line("2024-01-02", "login.do", 500), t), (_line("2024-01-01", "login.do", 200), t)]  # a late row
    chunk3 = [(_line("2024-01-02", "getOrder.do", 200), t), (_line("2024-01-02", "load.do", 404), t)]
    src_root = os.path.join(tmp_out, "src")
    sink, ckpt = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "ckpt")
    src = _write_files(spark, src_root, [chunk1])
    jobs.run_counter(spark, "endpoint", src, sink, ckpt, files_per_trigger=1)
    # restart with more files: the checkpoint resumes after the first file
    for i, rows in enumerate([chunk2, chunk3]):
        spark.createDataFrame(rows, "line string, received_at timestamp").coalesce(1).write.parquet(
            os.path.join(src_root, f"part{i + 1:04d}")
        )
    rejects = os.path.join(tmp_out, "rejects")
    final = jobs.run_counter(spark, "endpoint", src, sink, ckpt, files_per_trigger=1, rejects_sink=rejects)
    got = {r["row_key"]: r["count"] for r in final.collect()}
    assert got == {"20240101_1": 2, "20240101_4": 1, "20240102_1": 1, "20240102_2": 1}
    everything = spark.read.parquet(src)
    batch = {r["row_key"]: r["count"] for r in C.endpoint_counters(app_log_clean(everything)).collect()}
    assert got == batch
    assert app_log_rejects(everything).count() == 1
    # the rejects query started with the second run, so it quarantines lines from all files
    assert [r["line"] for r in spark.read.parquet(rejects).collect()] == ["junk"]
    assert dict(jobs.scan_counter_day(spark, sink, 20240101).collect()) == {"20240101_1": 2, "20240101_4": 1}
    assert dict(jobs.scan_counter_day(spark, sink).collect()) == {"20240102_1": 1, "20240102_2": 1}


def test_increment_is_idempotent(spark):
    counters = spark.createDataFrame([("a", 5), ("b", 1)], "row_key string, count long")
    applied = spark.createDataFrame([(1,)], "batch_id long")
    deltas = spark.createDataFrame([("a", 2, 1), ("a", 3, 2), ("c", 4, 2)], "row_key string, delta long, batch_id long")
    once, applied2 = C.increment_counters(counters, applied, deltas)
    twice, _ = C.increment_counters(once, applied2, deltas)
    assert dict(twice.collect()) == {"a": 8, "b": 1, "c": 4}


def test_labels_and_day_scan(spark):
    ep = spark.createDataFrame([("20240101_1", 20240101, 1, 3), ("20240102_5", 20240102, 5, 1)], "row_key string, day int, code int, count long")
    both = spark.createDataFrame(
        [("endpoint", "20240101_1", 3), ("endpoint", "20240102_5", 1), ("status", "20240101_999", 2)],
        "kind string, row_key string, count long",
    )
    got = {(r["kind"], r["value"]): r["name"] for r in C.labelled_counters(both).collect()}
    assert got == {("endpoint", "1"): "login", ("endpoint", "5"): "commit order", ("status", "999"): "unknown"}
    assert [r["row_key"] for r in C.counter_day_scan(ep, "20240101").collect()] == ["20240101_1"]


@pytest.mark.parametrize("kind", ["errors", "endpoint"])
def test_small_log_files_share_a_batch(spark, tmp_out, kind):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 12, 0)
    src = _write_files(spark, os.path.join(tmp_out, "src"), [[(_line("2024-01-01", "login.do", 500), t)] for _ in range(4)])
    sink = os.path.join(tmp_out, "sink")
    rows = jobs.run_counter(spark, kind, src, sink, os.path.join(tmp_out, "checkpoint")).collect()
    assert [r["requests" if kind == "errors" else "count"] for r in rows] == [4]
    assert spark.read.parquet(sink).agg({"batch_id": "max"}).first()[0] == 0
