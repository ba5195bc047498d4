"""The incremental load gives the same log and reports in one launch, in several, and after a failure."""

from __future__ import annotations

import uuid

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from kestrel.plans import incremental, weblog
from kestrel.sources.tables import read_table


def test_launches_add_up(spark, small_dir, tmp_out, monkeypatch):
    lines, dim = read_table(spark, small_dir, "access_lines"), weblog.dimension_job(spark, small_dir)
    middle = lines.agg(F.date_trunc("day", F.percentile_approx("received_at", 0.5))).first()[0]
    early = lines.where(F.col("received_at") < F.lit(middle) - F.expr("interval 8 hours"))  # ends with a whole +08:00 day
    tables = f"log_{uuid.uuid4().hex[:8]}"
    first = incremental.load_arrivals(early, dim, tmp_out, tables)

    publish = weblog.publish_report
    monkeypatch.setattr(weblog, "publish_report", lambda *args: (_ for _ in ()).throw(RuntimeError("made-up failure")))
    with pytest.raises(RuntimeError):
        incremental.load_arrivals(lines, dim, tmp_out, tables)
    monkeypatch.setattr(weblog, "publish_report", publish)
    second = incremental.load_arrivals(lines, dim, tmp_out, tables)
    assert first and second and not set(first) & set(second)
    assert incremental.load_arrivals(lines, dim, tmp_out, tables) == []

    clean = weblog.clean_job(spark, small_dir)
    log = incremental.stored_log(spark, tmp_out)
    assert rows_of(log, clean.columns) == rows_of(clean)
    for report, columns in weblog.REPORT_COLUMNS.items():
        assert rows_of(spark.table(f"{tables}_{report}"), columns) == rows_of(weblog.build_report(clean, report), columns)
    assert rows_of(incremental.arrivals_by_date(log)) == rows_of(incremental.incremental_log_load(spark, small_dir))
    last = incremental.arrivals_by_date(log).groupBy("date").agg(F.max("total").alias("count"))
    assert rows_of(last) == rows_of(clean.groupBy("date").count())
