"""Reports on single clients and endpoints: request peaks and response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import weblog as W
from kestrel.functions.ipaddr import ipv4_to_number
from kestrel.plans import weblog
from kestrel.sources.tables import read_table

PEAK_SECONDS = 60
PERCENTILES = (50, 95, 99)
_HOUR = 3600


def client_request_peaks(formatted: DataFrame, seconds: int = PEAK_SECONDS) -> DataFrame:
    """The most requests of each client within any ``seconds``: ``client, requests, peak, peak_at``.

    ``formatted`` holds ``time`` and ``ip``; rows without an IPv4 address are left out. Requests
    are first counted by second. A client's seconds are then searched hour by hour, each hour
    seeing the start of the next one too, so that a client with very many requests is spread
    over many tasks and no period is cut at the hour.
    """
    if not 1 <= seconds <= _HOUR:
        raise ValueError("seconds must lie between 1 and 3600")
    known = formatted.where(ipv4_to_number(F.col("ip")).isNotNull())
    counts = known.groupBy(F.col("ip").alias("client"), W.wall_seconds(F.col("time")).cast("long").alias("at")).agg(F.count("*").alias("n"))
    hour = F.floor(F.col("at") / _HOUR)
    hours = F.when(F.pmod("at", F.lit(_HOUR)) < seconds - 1, F.array(hour, hour - 1)).otherwise(F.array(hour))
    seen = counts.select("client", "at", "n", hour.alias("own"), F.explode(hours).alias("hour"))
    period = Window.partitionBy("client", "hour").orderBy("at").rangeBetween(0, seconds - 1)
    starts = seen.withColumn("in_period", F.sum("n").over(period)).where("own = hour")
    best = starts.groupBy("client").agg(F.sum("n").alias("requests"), F.max(F.struct("in_period", -F.col("at"))).alias("best"))
    return best.select("client", "requests", F.col("best.in_period").alias("peak"),
                       W.wall_text_from_seconds(-F.col("best.col2")).alias("peak_at"))


def response_time_report(traces: DataFrame) -> DataFrame:
    """Requests and exact response-time percentiles per ``(date, endpoint)``; copies of a trace count once.

    Equal times are counted together first, so an endpoint with very many requests has only as
    many rows to put in order as it has different times.
    """
    date = W.day_number(W.wall_time_text(F.col("started_at")))
    once = traces.dropDuplicates(["trace_id"]).select(date.alias("date"), "endpoint", F.when(F.col("millis") >= 0, F.col("millis")).alias("millis"))
    counts = once.groupBy("date", "endpoint", "millis").agg(F.count("*").alias("n"))
    group = Window.partitionBy("date", "endpoint")
    timed = F.when(F.col("millis").isNotNull(), F.col("n"))
    ranked = counts.withColumns({
        "upto": F.sum(timed).over(group.orderBy("millis").rowsBetween(Window.unboundedPreceding, 0)), "total": F.sum(timed).over(group)})
    reached = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("millis")))
    return ranked.groupBy("date", "endpoint").agg(
        F.sum("n").alias("requests"), F.coalesce(F.max("total"), F.lit(0)).alias("timed"),
        *[reached(p).alias(f"p{p}") for p in PERCENTILES], F.max("millis").alias("longest"))


def client_request_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_request_peaks(weblog.format_access_log_job(spark, tables_dir))


def response_time_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_time_report(read_table(spark, tables_dir, "app_traces"))


CLIENT_REQUEST_PEAKS_SQL = "WITH " + weblog._DIMENSION_CTE + "," + weblog._LINES_CTE + "," + weblog._FORMATTED_CTE + r""",
seconds AS (
  SELECT ip AS client, epoch(time::TIMESTAMP)::BIGINT AS sec, time, count(*) AS n FROM formatted
  WHERE regexp_full_match(ip, '((25[0-5]|2[0-4]\d|[01]?\d?\d)\.){3}(25[0-5]|2[0-4]\d|[01]?\d?\d)') GROUP BY ALL),
periods AS (SELECT *, sum(n) OVER (PARTITION BY client ORDER BY sec RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS peak FROM seconds)
SELECT client, sum(n)::BIGINT AS requests, max(peak)::BIGINT AS peak, arg_max(time, (peak, -sec)) AS peak_at FROM periods GROUP BY client"""

RESPONSE_TIME_REPORT_SQL = r"""
WITH once AS (SELECT DISTINCT ON (trace_id) * FROM app_traces),
times AS (
  SELECT strftime(started_at::TIMESTAMP + INTERVAL 8 HOUR, '%Y%m%d')::INTEGER AS date, endpoint, CASE WHEN millis >= 0 THEN millis END AS millis FROM once)
SELECT date, endpoint, count(*) AS requests, count(millis) AS timed, quantile_disc(millis, 0.5) AS p50,
  quantile_disc(millis, 0.95) AS p95, quantile_disc(millis, 0.99) AS p99, max(millis) AS longest
FROM times GROUP BY ALL"""
