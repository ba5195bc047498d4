"""Web-log jobs: reference SQL on the test tables, and hand-built lines for each rule."""

from __future__ import annotations

import os

import pytest
from conftest import duck_rows, rows_of

from kestrel.plans import weblog as P

LOG_TABLES = ["access_lines", "ip_ranges", "region_codes"]
SQL_CASES = [
    (P.dimension_job, P.IP_RANGE_DIMENSION_SQL),
    (P.geo_enrich_job, P.GEO_ENRICH_SQL),
    (P.clean_job, P.CLEAN_ACCESS_LOG_SQL),
    (P.access_log_rejects_job, P.ACCESS_LOG_REJECTS_SQL),
    (P.format_access_log_job, P.FORMAT_ACCESS_LOG_SQL),
    (P.top_endpoints_per_region_job, P.TOP_ENDPOINTS_PER_REGION_SQL),
    (P.daily_endpoint_counts_job, P.DAILY_ENDPOINT_COUNTS_SQL),
    (P.daily_play_type_counts_job, P.DAILY_PLAY_TYPE_COUNTS_SQL),
    (P.attribute_ranking_job, P.ATTRIBUTE_RANKING_SQL),
    (P.share_of_total_job, P.SHARE_OF_TOTAL_SQL),
    (P.daily_traffic_job, P.DAILY_TRAFFIC_SQL),
    (P.five_minute_traffic_job, P.FIVE_MINUTE_TRAFFIC_SQL),
    (P.top_hits_per_region_job, P.TOP_HITS_PER_REGION_SQL),
    (P.report_for_day_job, P.REPORT_FOR_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    got = job(spark, d)
    assert rows_of(got) == duck_rows(sql, d, LOG_TABLES, got.columns)


def test_distinct_owners_within_bound(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = {(r["date"], r["region"]): (r["owners"], r["requests"]) for r in P.daily_distinct_owners_job(spark, d).collect()}
    exact = duck_rows(P.DAILY_DISTINCT_OWNERS_EXACT_SQL, d, LOG_TABLES, ["date", "region", "owners", "requests"])
    assert len(got) == sum(exact.values())
    for (date, region, owners, requests) in exact:
        approx, req = got[(date, region)]
        assert req == requests
        assert abs(approx - owners) <= 0.05 * owners + 1


# Made-up access lines exercising the parsing rules (addresses from documentation ranges).
UA = "Mozilla/5.0 (Windows NT 6.1) Chrome/66.0 Safari/537.36"
GOOD = (
    '198.51.100.5 - - [30/Dec/2023:23:59:59 +0800] "GET /site/api/room/enterGame.html?sesskey=100001-17-x&roomid=5&pType=10 HTTP/1.1" '
    f'200 123 "-" "{UA}" "10.0.0.7, 198.51.100.5"'
)
COOKIE = (
    '198.51.100.6 - - [31/Dec/2023:00:00:01 +0900] "GET /site/api/room/cookieJoin.html HTTP/1.1" '
    f'200 5 "http://x/?sesskey=777-1&pType=3" "{UA}" "unknown"'
)
NO_HTML = '198.51.100.7 - - [30/Dec/2023:10:00:00 +0800] "GET /site/api/room/enter?pType=1 HTTP/1.1" 200 5 "-" "a" "10.0.0.9"'
SHORT = '198.51.100.8 - - [30/Dec/2023:10:00:00 +0800] "GET /site/api/a.html HTTP/1.1" 200'
BAD_TIME = '198.51.100.9 - - [99/Dec/2023:10:00:00 +0800] "GET /site/api/a.html HTTP/1.1" 200 5 "-" "a" "10.0.0.9"'
UPPER = '198.51.100.9 - - [30/Dec/2023:10:00:00 +0800] "GET /SITE/api/a.html HTTP/1.1" 200 5 "-" "a" "10.0.0.9"'


@pytest.fixture
def toy(spark):
    lines = spark.createDataFrame([(x,) for x in [GOOD, GOOD, COOKIE, NO_HTML, SHORT, BAD_TIME, UPPER]], "line string")
    ranges = spark.createDataFrame(
        [("10.0.0.0", "10.0.0.255", 1), (" 198.51.100.0 ", "198.51.100.255", 2), ("10.0.1.0", "10.0.300.1", 3),
         ("10.0.2.0", "10.0.2.9", 4), ("10.0.2.5", "10.0.2.20", 5), ("10.0.0.0", "10.0.0.255", 1)],
        "ip_start string, ip_end string, code long",
    )
    regions = spark.createDataFrame(
        [(1, "North", 1), (2, " Old ", 2), (3, "New", 2), (4, "  ", 4)], "sheet_row long, province string, code long"
    )
    return lines, ranges, regions


def test_dimension_rules(toy):
    _, ranges, regions = toy
    dim, rejects = P.ip_range_dimension(ranges, regions)
    got = {(r["ip_start_num"], r["code"], r["region"]) for r in dim.collect()}
    assert got == {(167772160, 1, "North"), (3325256704, 2, "New")}
    assert sorted(r["reason"] for r in rejects.collect()) == ["invalid", "overlap", "overlap"]


def test_clean_rules(toy):
    lines, ranges, regions = toy
    dim, _ = P.ip_range_dimension(ranges, regions)
    rows = sorted(tuple(r) for r in P.clean_access_log(lines, dim).collect())
    assert rows == [
        (20231230, "cookieJoin.html", "未知", "777", "2023-12-30 23:00:01", "3"),
        (20231230, "enterGame.html", "North", "100001", "2023-12-30 23:59:59", "10"),
        (20231230, "enterGame.html", "North", "100001", "2023-12-30 23:59:59", "10"),
    ]
    reasons = sorted(r["reason"] for r in P.access_log_rejects(lines).collect())
    assert reasons == ["bad_time", "no_endpoint", "short"]


def test_unknown_client_gets_unknown_region(toy, spark):
    _, ranges, regions = toy
    dim, _ = P.ip_range_dimension(ranges, regions)
    line = GOOD.replace('"10.0.0.7, 198.51.100.5"', '"203.0.113.1"')
    got = P.geo_enrich(spark.createDataFrame([(line,), ("junk",)], "line string"), dim).collect()
    assert sorted(r["region"] for r in got) == ["未知", "未知"]


def test_top_endpoints_ties_break_by_endpoint(spark):
    rows = [(20240101, "b.html", "R", "", "t", "")] * 2 + [(20240101, "a.html", "R", "", "t", "")] * 2 + [
        (20240101, "c.html", "R", "", "t", ""),
        (20240101, "d.html", "R", "", "t", ""),
    ]
    clean = spark.createDataFrame(rows, "date int, endpoint string, region string, owner string, time string, play_type string")
    got = [(r["endpoint"], r["times"], r["times_rank"]) for r in P.top_endpoints_per_region(clean).orderBy("times_rank").collect()]
    assert got == [("a.html", 2, 1), ("b.html", 2, 2), ("c.html", 1, 3)]


def test_range_join_has_equi_key_and_no_python(spark, small_dir):
    plan = P.top_endpoints_per_region_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_for_day_reads_one_partition(spark, small_dir):
    clean = P.clean_job(spark, small_dir)
    days = P.publish_report(spark, clean, "endpoints", "report_serve_test")
    out = P.report_for_day(spark, "report_serve_test", "endpoints", days[0])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert out.count() == P.daily_endpoint_counts(clean, days[0]).count()
    assert P.report_for_day(spark, "report_serve_test", "endpoints", 19000101).count() == 0


def test_time_keys(spark):
    from pyspark.sql import functions as F

    from kestrel.functions.weblog import time_key

    df = spark.createDataFrame([("2024-01-02 03:47:59",)], "t string")
    got = df.select(*[time_key(F.col("t"), g).alias(g) for g in ("second", "day", "hour", "5min")]).first()
    assert tuple(got) == ("20240102034759", "20240102", "2024010203", "202401020345")


def test_format_rejects(toy):
    lines, _, _ = toy
    reasons = sorted(r["reason"] for r in P.format_rejects(lines).collect())
    assert reasons == ["bad_time", "short"]
    assert P.format_access_log(lines).count() + len(reasons) == lines.count()


def test_range_join_salted_path_equals_broadcast_and_naive(spark):
    from pyspark.sql import functions as F

    from kestrel.operators.range_join import range_left_join

    # made-up ranges and keys, one key very hot
    ranges = spark.createDataFrame(
        [(0, 99, "a"), (100, 70000, "b"), (70001, 70001, "c"), (200000, 300000, "d")], "s long, e long, label string"
    )
    keys = spark.range(0, 400).select((F.col("id") * 997 % 320000).alias("k")).unionByName(
        spark.range(0, 300).select(F.lit(150).cast("long").alias("k"))
    ).unionByName(spark.createDataFrame([(None,)], "k long"))
    def rows(df):
        return sorted(((r["k"] if r["k"] is not None else -1), r["label"] or "") for r in df.collect())

    naive = rows(keys.join(ranges, keys["k"].between(ranges["s"], ranges["e"]), "left"))
    fast = rows(range_left_join(keys, "k", ranges, "s", "e"))
    salted = rows(range_left_join(keys, "k", ranges, "s", "e", max_broadcast_rows=0, salt_buckets=4))
    assert fast == naive == salted


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from kestrel.plans import counters

    def snapshot():
        clean = sorted(tuple(r) for r in P.clean_job(spark, small_dir).collect())
        app = sorted(tuple(r)[:5] for r in counters.app_log_clean_job(spark, small_dir).collect())
        return clean, app

    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = snapshot()
        spark.conf.set(key, "America/Los_Angeles")
        assert snapshot() == utc
    finally:
        spark.conf.set(key, before)
