"""Reports on rejects and client systems add up to the logs they come from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.functions.applog import app_log_rejects
from kestrel.plans import devices, monitoring, weblog
from kestrel.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_add_up(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    sums = {r.source: r.n for r in monitoring.rejects_by_day_job(spark, tables).groupBy("source").agg(F.sum("rejects").alias("n")).collect()}
    assert sums.get("access", 0) == weblog.access_log_rejects_job(spark, tables).count() > 0
    assert sums.get("app", 0) == app_log_rejects(read_table(spark, tables, "app_lines")).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_systems_add_up(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    trend = monitoring.device_os_trend_job(spark, tables)
    total = {r.os: r.n for r in trend.groupBy("os").agg(F.sum("requests").alias("n")).collect()}
    assert total == {r.os: r.requests for r in devices.os_counts_job(spark, tables).collect()}
    assert trend.where("date between 20231230 and 20240130").count() > 0


def test_cut_lines_keep_their_day(spark):
    # made-up lines, one cut after its time and two within it
    lines = ['1.2.3.4 - - [05/Jan/2024:23:30:00 +0800] "GET /x', "1.2.3.4 - - [05/Jan/2024:23:30:00 +08", "1.2.3.4 - - [05/Jan/2024:23:30:00 +0800", None]
    got = monitoring.device_os_trend(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {(r.date, r.requests) for r in got} == {(20240105, 1), (None, 3)}
