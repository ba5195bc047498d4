"""Streams read many small files in few batches, or side by side where each file is a batch."""

from __future__ import annotations

import os

import pytest

from kestrel.streaming import jobs


def _drop(spark, folder, number, lines):
    """One made-up text file that arrives as the ``number``-th."""
    path = os.path.join(folder, f"file={number}")
    rows = [(f"f{number}", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").selectExpr(
        "*", f"timestamp_seconds({1_700_000_000 + number}) AS arrived_at").coalesce(1).write.parquet(path)
    for part in os.listdir(path):
        os.utime(os.path.join(path, part), (1_700_000_000 + number,) * 2)


def _batches(sink):
    return sorted(int(x.split("=")[1]) for x in os.listdir(sink) if x.startswith("batch_id="))


@pytest.mark.parametrize("run", [jobs.run_running_word_count, jobs.run_sliding_word_count])
def test_small_files_share_a_batch(spark, tmp_out, run):
    source, sink = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "sink")
    for number in range(3):
        _drop(spark, source, number, ["a b", "a"])
    got = run(spark, os.path.join(source, "*"), sink, os.path.join(tmp_out, "checkpoint"))
    windows = 1 if run is jobs.run_running_word_count else 5
    assert got.where("word = 'a'").agg({"count": "sum"}).first()[0] == 6 * windows
    assert _batches(sink) == [0]


def _in_turn(spark, tmp_out, transform):
    for number in range(5):
        _drop(spark, os.path.join(tmp_out, f"in{number % 2}"), number, ["a b"] * (number + 1) + ["c d e f g h i j"])
    sink = os.path.join(tmp_out, "sink")
    return jobs.run_per_batch(spark, [os.path.join(tmp_out, f"in{i}", "*") for i in range(2)], sink, os.path.join(tmp_out, "checkpoint"), transform), sink


def test_word_counts_of_a_small_file_are_one_file(spark, tmp_out):
    got, sink = _in_turn(spark, tmp_out, jobs.per_batch_word_counts)
    assert {(r.batch_id, r.file_name, r["count"]) for r in got.where("word = 'a'").collect()} == {(i, f"f{i}", i + 1) for i in range(5)}
    assert [len([x for x in os.listdir(os.path.join(sink, f"batch_id={i}")) if x.startswith("part-")]) for i in _batches(sink)] == [1] * 5


def test_record_counts_keep_the_order_of_arrival(spark, tmp_out):
    got, _ = _in_turn(spark, tmp_out, jobs.per_batch_record_counts)
    assert sorted((r.batch_id, r.file_name, r.records) for r in got.collect()) == [(i, f"f{i}", i + 2) for i in range(5)]


def test_each_stream_has_its_own_view(spark, tmp_out):
    got, _ = _in_turn(spark, tmp_out, jobs.per_batch_sql("SELECT max(file_name) AS f, count(*) AS n FROM batch"))
    assert sorted((r.batch_id, r.f, r.n) for r in got.collect()) == [(i, f"f{i}", i + 2) for i in range(5)]
