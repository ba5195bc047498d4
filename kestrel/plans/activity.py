"""Reports on how the site is used: owners' sessions, response sizes, and networks without a region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import weblog as W
from kestrel.plans import weblog
from kestrel.sources.tables import read_table

SESSION_GAP_SECONDS = 30 * 60


def owner_sessions(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each owner in the clean log: ``owner, started, ended, seconds, requests, endpoints``.

    A request more than ``gap_seconds`` after the owner's previous one starts a new session.
    Requests are first counted in slots as long as the gap. No session can break within a
    slot, so only slots are put in order, and an owner with very many requests has no more
    of them than one who is always active.
    """
    at = W.wall_seconds(F.col("time"))
    counts = clean.where("owner <> ''").groupBy("owner", F.floor(at / gap_seconds).alias("slot"), "endpoint").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("requests"))
    slots = Window.partitionBy("owner").orderBy("slot")
    begin = F.min("first").over(slots.rangeBetween(Window.currentRow, Window.currentRow))
    before = F.max("last").over(slots.rangeBetween(Window.unboundedPreceding, -1))
    marked = counts.withColumns({"begin": begin, "before": before})
    opens = F.when(F.col("before").isNull() | (F.col("begin") - F.col("before") > gap_seconds), F.col("begin"))
    sessions = marked.withColumn("opens", opens).withColumn(
        "start", F.max("opens").over(slots.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        sessions.groupBy("owner", "start")
        .agg(F.max("last").alias("end"), F.sum("requests").alias("requests"), F.count_distinct("endpoint").alias("endpoints"))
        .select("owner", W.wall_text_from_seconds(F.col("start")).alias("started"), W.wall_text_from_seconds(F.col("end")).alias("ended"),
                (F.col("end") - F.col("start")).alias("seconds"), "requests", "endpoints")
    )


def response_size_buckets(lines: DataFrame, prefix: str = weblog.API_PREFIX) -> DataFrame:
    """Requests and bytes per endpoint and size of response: ``endpoint, bucket, requests, bytes``.

    A bucket is named by its lower bound: 0, or the greatest power of two not above the
    response's bytes. Lines without a size are left out.
    """
    good = weblog._prefixed(lines, prefix).where("reason is null").select(
        "endpoint", weblog._integer(W.token(F.col("line"), 9)).alias("size"))
    bucket = F.when(F.col("size") == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, length(bin(size)) - 1)")).cast("long")
    return good.where("size >= 0").groupBy("endpoint", bucket.alias("bucket")).agg(
        F.count("*").alias("requests"), F.sum("size").alias("bytes"))


def unmapped_networks(located: DataFrame) -> DataFrame:
    """Networks (first two octets) of addresses without a region: ``network, requests, addresses``."""
    # Lines without an address are left out by their count of 0. A filter on the address itself would
    # move down to the scan and take a copy of the whole parsing along for each use of the address.
    addresses = located.where(F.col("region") == weblog.UNKNOWN_REGION).groupBy("ip_num").agg(F.count("ip_num").alias("count")).where("count > 0")
    network = F.concat_ws(".", F.shiftright("ip_num", 24), F.shiftright("ip_num", 16).bitwiseAND(F.lit(255)))
    return addresses.groupBy(network.alias("network")).agg(F.sum("count").alias("requests"), F.count("*").alias("addresses"))


def owner_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_sessions(weblog.clean_job(spark, tables_dir))


def response_size_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_size_buckets(read_table(spark, tables_dir, "access_lines"))


def unmapped_networks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmapped_networks(weblog.geo_enrich_job(spark, tables_dir))


OWNER_SESSIONS_SQL = f"""
WITH log AS (SELECT owner, endpoint, time, CAST(time AS TIMESTAMP) AS moment FROM ({weblog.CLEAN_ACCESS_LOG_SQL}) WHERE owner <> ''),
marked AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY owner ORDER BY moment) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM log),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY owner ORDER BY moment) AS session FROM marked)
SELECT owner, min(time) AS started, max(time) AS ended, date_diff('second', min(moment), max(moment)) AS seconds, count(*) AS requests,
  count(DISTINCT endpoint) AS endpoints
FROM numbered GROUP BY owner, session"""

UNMAPPED_NETWORKS_SQL = f"""
SELECT CAST(ip_num // 16777216 AS VARCHAR) || '.' || CAST(ip_num // 65536 % 256 AS VARCHAR) AS network, count(*) AS requests,
  count(DISTINCT ip_num) AS addresses
FROM ({weblog.GEO_ENRICH_SQL}) WHERE ip_num IS NOT NULL AND region = '{weblog.UNKNOWN_REGION}' GROUP BY ALL"""
