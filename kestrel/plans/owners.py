"""Reports on room owners over time: how many are active, and how many come back.

Active owners are counted from one stored summary a day. A summary is a HyperLogLog sketch of a
few kilobytes whatever the day's traffic, and sketches of several days can be merged, so any
period is answered without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans import weblog
from kestrel.sources.sinks import sink_parquet_by_day
from kestrel.sources.tables import read_table

# 2^14 registers: a count is off by 0.8 % as a rule, and by more than 5 % hardly ever.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "requests long, owners binary, date int"
PERIODS = {"day_owners": 1, "week_owners": 7, "month_owners": 30}


def _calendar_day(date: Column) -> Column:
    return F.to_date(date.cast("string"), "yyyyMMdd")


def store_owner_days(requests: DataFrame, path: str) -> None:
    """Summarise ``requests(date, owner)`` by day under ``path``; days that it has no rows for stay as they are.

    All rows of a day must be given at once, as they replace the day's summary. Rows without an
    owner are left out.
    """
    days = requests.where("owner <> ''").groupBy("date").agg(
        F.count("*").alias("requests"), F.hll_sketch_agg("owner", SKETCH_BITS).alias("owners"))
    sink_parquet_by_day(days, path)


def owner_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: ``requests, owners, date``."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def owners_between(summaries: DataFrame, first: int, last: int) -> int:
    """Distinct owners active from day ``first`` to day ``last``, both ``yyyyMMdd`` and included."""
    merged = summaries.where(F.col("date").between(first, last)).agg(F.hll_union_agg("owners").alias("owners"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("owners"), F.lit(0))).first()[0]


def active_owners_trend(summaries: DataFrame) -> DataFrame:
    """``date, requests, day_owners, week_owners, month_owners`` for every stored day.

    Periods end with the day and count calendar days. Each summary is handed to the days whose
    periods it belongs to, so the work grows with the number of days and not with the log.
    """
    longest = max(PERIODS.values())
    ages = summaries.select("date", "requests", "owners", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age"))
    ending = F.date_format(F.date_add(_calendar_day(F.col("date")), F.col("age")), "yyyyMMdd").cast("int")
    merged = ages.select(ending.alias("date"), "age", "requests", "owners").groupBy("date").agg(
        F.max(F.when(F.col("age") == 0, F.col("requests"))).alias("requests"),
        *[F.hll_union_agg(F.when(F.col("age") < days, F.col("owners"))).alias(name) for name, days in PERIODS.items()])
    return merged.where("requests is not null").select("date", "requests", *[F.hll_sketch_estimate(name).alias(name) for name in PERIODS])


def owner_retention(requests: DataFrame) -> DataFrame:
    """``first_date, days_later, owners, newcomers, share``: how many of a day's new owners return how much later.

    An owner's days are gathered as a set before the shuffle, so one with very many requests
    costs no more than one who comes every day. Rows without an owner are left out.
    """
    days = requests.where("owner <> ''").groupBy("owner").agg(F.collect_set("date").alias("dates"))
    visits = days.select(F.array_min("dates").alias("first_date"), F.explode("dates").alias("date"))
    later = F.date_diff(_calendar_day(F.col("date")), _calendar_day(F.col("first_date")))
    counts = visits.groupBy("first_date", later.alias("days_later")).agg(F.count("*").alias("owners"))
    newcomers = F.max(F.when(F.col("days_later") == 0, F.col("owners"))).over(Window.partitionBy("first_date"))
    return counts.withColumn("newcomers", newcomers).withColumn("share", F.col("owners") / F.col("newcomers"))


def owner_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_retention(weblog.owner_requests(read_table(spark, tables_dir, "access_lines")))


_OWNER_CTE = "WITH " + weblog._DIMENSION_CTE + "," + weblog._LINES_CTE + "," + weblog._CLEAN_CTE + r""",
visits AS (SELECT owner, date, strptime(date::VARCHAR, '%Y%m%d')::DATE AS day, count(*) AS n FROM clean WHERE owner <> '' GROUP BY ALL)"""

OWNER_RETENTION_SQL = _OWNER_CTE + r""",
placed AS (SELECT min(date) OVER (PARTITION BY owner) AS first_date, day - min(day) OVER (PARTITION BY owner) AS days_later FROM visits),
counts AS (SELECT first_date, days_later::INTEGER AS days_later, count(*) AS owners FROM placed GROUP BY ALL)
SELECT *, max(owners) FILTER (days_later = 0) OVER (PARTITION BY first_date) AS newcomers,
  owners / max(owners) FILTER (days_later = 0) OVER (PARTITION BY first_date) AS share
FROM counts"""

# Exact counts; the stored summaries may be off by a few percent.
ACTIVE_OWNERS_EXACT_SQL = _OWNER_CTE + r""",
days AS (SELECT date, day, sum(n)::BIGINT AS requests FROM visits GROUP BY ALL)
SELECT d.date, d.requests, count(DISTINCT CASE WHEN v.day = d.day THEN owner END) AS day_owners,
  count(DISTINCT CASE WHEN v.day > d.day - 7 THEN owner END) AS week_owners, count(DISTINCT owner) AS month_owners
FROM days d JOIN visits v ON v.day BETWEEN d.day - 29 AND d.day GROUP BY ALL"""
