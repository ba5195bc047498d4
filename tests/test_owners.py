"""Active and returning owners, request peaks and response times against SQL or plain Python."""

from __future__ import annotations

import os

import pytest
from conftest import duck_rows, rows_of

from kestrel.plans import clients, incremental, nightly, owners, weblog
from kestrel.sources.tables import read_table

LOG = ["access_lines", "ip_ranges", "region_codes"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,tables", [
    (owners.owner_retention_job, owners.OWNER_RETENTION_SQL, LOG),
    (clients.client_request_peaks_job, clients.CLIENT_REQUEST_PEAKS_SQL, LOG),
    (clients.response_time_report_job, clients.RESPONSE_TIME_REPORT_SQL, ["app_traces"]),
], ids=["retention", "peaks", "response times"])
def test_matches_reference_sql(spark, data_root, folder, job, sql, tables):
    got = job(spark, os.path.join(data_root, folder))
    assert rows_of(got) == duck_rows(sql, os.path.join(data_root, folder), tables, got.columns)


def test_trend_is_near_the_exact_counts(spark, small_dir, tmp_out):
    got = {r.date: r for r in nightly.active_owners_trend(spark, small_dir, tmp_out).collect()}
    want = duck_rows(owners.ACTIVE_OWNERS_EXACT_SQL, small_dir, LOG, ["date", "requests", *owners.PERIODS])
    assert got.keys() == {row[0] for row in want}
    for date, requests, *exact in want:
        assert got[date].requests == requests
        assert all(abs(n - m) <= 0.05 * m + 1 for n, m in zip(got[date][2:], exact))


def test_periods_count_calendar_days_and_late_rows_renew_their_day(spark, tmp_out):
    rows = [(20240131, "a"), (20240131, "b"), (20240206, "a"), (20240207, "c"), (20240301, ""), (20240302, "d")]
    store = lambda rows: owners.store_owner_days(spark.createDataFrame(rows, "date int, owner string"), tmp_out)
    trend = lambda: {tuple(r) for r in owners.active_owners_trend(owners.owner_days(spark, tmp_out)).collect()}
    store(rows)
    assert trend() == {(20240131, 2, 2, 2, 2), (20240206, 1, 1, 2, 2), (20240207, 1, 1, 2, 3), (20240302, 1, 1, 1, 3)}
    store([(20240207, "c"), (20240207, "e")])
    assert (20240207, 2, 2, 3, 4) in trend() and (20240131, 2, 2, 2, 2) in trend()
    assert owners.owners_between(owners.owner_days(spark, tmp_out), 20240201, 20240229) == 3
    assert owners.owners_between(owners.owner_days(spark, tmp_out), 20250101, 20250102) == 0


def test_incremental_load_keeps_the_summaries(spark, small_dir, tmp_out):
    lines, dim = read_table(spark, small_dir, "access_lines"), weblog.dimension_job(spark, small_dir)
    incremental.load_arrivals(lines, dim, tmp_out, "owners_log")
    log = incremental.stored_log(spark, tmp_out).where("owner <> ''")
    assert rows_of(owners.owner_days(spark, f"{tmp_out}/owner-days"), ["date", "requests"]) == rows_of(
        log.groupBy("date").count().withColumnRenamed("count", "requests"), ["date", "requests"])


def test_a_peak_may_cross_the_hour(spark):
    at = ["09:59:30", "09:59:30", "10:00:29", "10:00:30", "12:00:00"]
    rows = [(f"2024-01-01 {t}", "1.2.3.4") for t in at] + [("2024-01-01 00:00:00", "unknown"), ("2024-01-01 00:00:00", None)]
    got = clients.client_request_peaks(spark.createDataFrame(rows, "time string, ip string")).collect()
    assert [tuple(r) for r in got] == [("1.2.3.4", 5, 3, "2024-01-01 09:59:30")]
