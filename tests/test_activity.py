"""Sessions, response sizes, networks, reporting lines and spending against SQL or plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from conftest import duck_rows, rows_of

from kestrel.operators.search import make_index
from kestrel.plans import activity, articles, nightly, search, spending, weblog
from kestrel.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(activity.owner_sessions_job, activity.OWNER_SESSIONS_SQL),
                                     (activity.unmapped_networks_job, activity.UNMAPPED_NETWORKS_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    got = job(spark, tables)
    assert rows_of(got) == duck_rows(sql, tables, ["access_lines", "ip_ranges", "region_codes"], got.columns)


def test_networks_of_odd_lines(spark):
    # made-up lines: repeated, null and empty ones, open quotes, and addresses that are none
    lines = ['10.1.0.9 - "a" "10.2.0.1, 10.9.0.1"', '10.1.0.9 - "a" "10.2.0.1, 10.9.0.1"', '10.1.0.9 - "10.2.0.2" "open', '10.3.0.1 - "open', "10.3.0.1",
             '10.3.0.2 - "a" " "', '10.3.0.3 ""', '10.1.0.9 "10.7.0.1"', '10.1.0.9 "10.8.0.1"', '10.1.0.9 "unknown"', '10.1.0.9 "10.2.0.256"', "", '"', None, None]
    dim = spark.createDataFrame([(10 << 24 | 7 << 16, 10 << 24 | 7 << 16 | 255, 1, "North"), (10 << 24 | 8 << 16, 10 << 24 | 8 << 16 | 255, 2, None)],
                                "ip_start_num long, ip_end_num long, code long, region string")
    got = activity.unmapped_networks(weblog.geo_enrich(spark.createDataFrame([(x,) for x in lines], "line string"), dim))
    assert rows_of(got) == Counter([("10.2", 3, 2), ("10.3", 4, 3), ("10.8", 1, 1)])


def test_networks_parse_no_line_in_a_filter(spark, small_dir):
    plan = activity.unmapped_networks_job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "split(line" in plan
    assert not [step for step in plan.splitlines() if "Filter " in step and "split(line" in step]


def test_a_session_ends_after_more_than_the_gap(spark):
    times = ["23:50:00", "23:20:00", "22:49:59", "23:50:00"]
    rows = [("o", f"2024-01-01 {t}", e) for t, e in zip(times, "abca")] + [("o", "2024-01-02 00:20:00", "c"), ("", "2024-01-01 00:00:00", "a")]
    got = activity.owner_sessions(spark.createDataFrame(rows, "owner string, time string, endpoint string")).collect()
    assert sorted(map(tuple, got)) == [("o", "2024-01-01 22:49:59", "2024-01-01 22:49:59", 0, 1, 1),
                                       ("o", "2024-01-01 23:20:00", "2024-01-02 00:20:00", 3600, 4, 3)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_response_sizes(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = defaultdict(lambda: [0, 0])
    good = weblog._prefixed(read_table(spark, tables, "access_lines"), weblog.API_PREFIX).where("reason is null")
    for r in good.select("endpoint", "line").collect():
        text = r.line.split(" ")[9]
        if text.lstrip("+").isdigit():
            size = int(text)
            cell = expected[r.endpoint, 1 << size.bit_length() - 1 if size else 0]
            cell[0] += 1
            cell[1] += size
    got = activity.response_size_buckets_job(spark, tables).collect()
    assert {(r.endpoint, r.bucket): [r.requests, r.bytes] for r in got} == dict(expected) and got


def _levels(links):
    """Breadth-first search down from each manager."""
    below = defaultdict(set)
    for employee, manager in links:
        if None not in (employee, manager) and employee != manager:
            below[manager].add(employee)
    for manager in list(below):
        seen, edge, level, direct = {manager}, {manager}, 0, 0
        while edge := {e for m in edge for e in below.get(m, ())} - seen:
            seen, level = seen | edge, level + 1
            direct = direct or len(edge)
        yield manager, direct, len(seen) - 1, level


def test_refreshed_index_describes_the_changed_articles(spark, small_dir):
    got = rows_of(nightly.article_index_refresh(spark, small_dir))
    assert got == rows_of(make_index(articles.article_apply_changes_job(spark, small_dir), search.TEXT_FIELDS).postings) and got


def test_spending_from_files(spark, tmp_out):
    # made-up customers and orders with separators, quotes and line breaks in their texts
    customers = spark.createDataFrame([(1, 'A "x", ü\nb'), (2, None), (3, "")], "c_custkey long, c_name string")
    orders = spark.createDataFrame(
        [(1, 1, "a,b\n\"c\"", 2.5, "2024-01-05 10:00:00"), (2, 1, "", None, None), (3, 9, None, 1.0, None), (4, None, "", 1.0, None), (5, 2, "", None, None)],
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate string",
    ).selectExpr("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "cast(o_orderdate as timestamp) o_orderdate", "'' as o_orderpriority")
    orders.write.csv(f"{tmp_out}/orders", header=True, escape='"')
    customers.write.json(f"{tmp_out}/customers")
    got = spending.customer_spending_from_files(spark, f"{tmp_out}/orders", f"{tmp_out}/customers").collect()
    assert {(r.custkey, r.name, r.orders, r.total, str(r.last_order)) for r in got} == {
        (1, 'A "x", ü\nb', 2, 2.5, "2024-01-05"), (2, None, 1, None, "None"), (3, "", 0, None, "None")}
    assert sorted(r.o_orderkey for r in spending.unclaimed_orders(customers, orders).collect()) == [3, 4]
