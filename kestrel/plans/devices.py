"""Device reports: classify user agents once per distinct agent, then join back.

Agents are few compared with requests, so every job first counts requests per agent
(a map-side combined aggregate), classifies the distinct agents, and only then groups by
the labels. The regular expressions therefore run once per agent, not once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import weblog as W
from kestrel.functions.devices import UNKNOWN, os_label, with_device_columns
from kestrel.operators.sizing import broadcast_if_small
from kestrel.plans import weblog as P
from kestrel.sources.tables import read_table

DEVICE_COLUMNS = ["os", "browser", "browser_version", "engine", "engine_version", "platform", "mobile"]


def device_dimension(lines: DataFrame) -> DataFrame:
    """One row per distinct user agent with its request count and device attributes."""
    agents = (
        lines.select(W.user_agent(F.col("line")).alias("user_agent"))
        .filter(F.col("user_agent").isNotNull())
        .groupBy("user_agent")
        .agg(F.count("*").alias("requests"))
    )
    return with_device_columns(agents, "user_agent")


def os_counts(lines: DataFrame) -> DataFrame:
    """Requests per operating system over every line; lines without an agent are Unknown."""
    per_agent = lines.groupBy(W.user_agent(F.col("line")).alias("user_agent")).agg(F.count("*").alias("n"))
    return (
        per_agent.select(os_label(F.col("user_agent")).alias("os"), "n")
        .groupBy("os")
        .agg(F.sum("n").alias("requests"))
    )


def region_device_daily(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Requests per ``(date, region, os, mobile)`` for clean rows.

    One scan of the log: clean rows are counted per (date, region, agent), the distinct
    agents of that small table are classified once, joined back (broadcast when provably
    small), and summed by label. Rows without an agent are Unknown and not mobile.
    """
    clean = P.clean_access_log(lines, dim, keep=["user_agent"])
    per_agent = (
        clean.groupBy("date", "region", "user_agent").agg(F.count("*").alias("n"))
    )
    agents = with_device_columns(per_agent.select("user_agent").distinct(), "user_agent").select(
        "user_agent", "os", "mobile"
    )
    small, _ = broadcast_if_small(agents, 5_000_000)
    joined = per_agent.join(small, per_agent["user_agent"].eqNullSafe(small["user_agent"]), "left")
    return (
        joined.select(
            "date", "region",
            F.coalesce("os", F.lit(UNKNOWN)).alias("os"),
            F.coalesce("mobile", F.lit(False)).alias("mobile"),
            "n",
        )
        .groupBy("date", "region", "os", "mobile")
        .agg(F.sum("n").alias("requests"))
    )


def device_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_dimension(read_table(spark, tables_dir, "access_lines"))


def os_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return os_counts(read_table(spark, tables_dir, "access_lines"))


def region_device_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_device_daily(read_table(spark, tables_dir, "access_lines"), P.dimension_job(spark, tables_dir))


# ----- reference SQL (DuckDB dialect) for the tests -------------------------------------------

_OS = r"""CASE
  WHEN a LIKE '%windows phone%' OR a LIKE '%windows ce%' OR a LIKE '%windows mobile%' THEN 'Windows Phone'
  WHEN a LIKE '%windows nt 6.0%' THEN 'Windows Vista' WHEN a LIKE '%windows nt 6.%' THEN 'Windows 7'
  WHEN a LIKE '%windows nt 5.2%' THEN 'Windows 2003' WHEN a LIKE '%windows nt 5.1%' THEN 'Windows XP'
  WHEN a LIKE '%windows nt 5.0%' THEN 'Windows 2000' WHEN a LIKE '%windows%' THEN 'Windows'
  WHEN regexp_matches(a, 'os x [0-9]+[._][0-9]+') THEN 'OS X ' || replace(regexp_extract(a, 'os x ([0-9]+[._][0-9]+)', 1), '_', '.')
  WHEN a LIKE '%linux%' THEN 'Linux' WHEN a LIKE '%wii%' THEN 'Wii' WHEN a LIKE '%playstation 3%' THEN 'Playstation 3'
  WHEN a LIKE '%playstation portable%' THEN 'Playstation Portable'
  WHEN a LIKE '%(ipad%' AND regexp_matches(a, 'os [0-9]+[._][0-9]+')
    THEN 'iPad OS ' || replace(regexp_extract(a, 'os ([0-9]+[._][0-9]+)', 1), '_', '.')
  WHEN a LIKE '%(iphone%' AND regexp_matches(a, 'os [0-9]+[._][0-9]+')
    THEN 'iPhone OS ' || replace(regexp_extract(a, 'os ([0-9]+[._][0-9]+)', 1), '_', '.')
  WHEN a LIKE '%darwin/%' THEN 'Darwin' WHEN a LIKE '%symbian%' THEN 'Symbian OS' WHEN a LIKE '%blackberry%' THEN 'BlackBerry OS'
  ELSE 'Unknown' END"""

_MOBILE = """CASE
  WHEN a LIKE '%windows phone%' OR a LIKE '%windows ce%' OR a LIKE '%windows mobile%' THEN true
  WHEN a LIKE '%windows%' OR a LIKE '%macintosh%' OR a LIKE '%darwin%' THEN false
  WHEN a LIKE '%android%' OR a LIKE '%blackberry%' THEN true WHEN a LIKE '%linux%' OR a LIKE '%wii%' THEN false
  WHEN a LIKE '%playstation%' THEN a LIKE '%playstation portable%'
  ELSE coalesce(a LIKE '%ipad%' OR a LIKE '%ipod%' OR a LIKE '%iphone%' OR a LIKE '%symbian%', false) END"""

OS_COUNTS_SQL = f"""
WITH agents AS (SELECT lower(string_split(line, '"')[6]) AS a FROM access_lines)
SELECT {_OS} AS os, count(*) AS requests FROM agents GROUP BY ALL
"""

REGION_DEVICE_DAILY_SQL = f"""
WITH {P._DIMENSION_CTE}, {P._LINES_CTE}, {P._CLEAN_CTE},
agents AS (SELECT date, region, lower(string_split(line, '"')[6]) AS a FROM clean)
SELECT date, region, {_OS} AS os, {_MOBILE} AS mobile, count(*) AS requests FROM agents GROUP BY ALL
"""
