"""Reports on the logs themselves: rejected lines by day and reason, and client upgrades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import weblog as W
from kestrel.functions.applog import app_log_rejects
from kestrel.functions.devices import os_label
from kestrel.plans import weblog
from kestrel.sources.tables import read_table

LOG_OFFSET_HOURS = 8  # the logs' wall time is +08:00


def _arrival_day(received_at: Column) -> Column:
    """``yyyyMMdd`` of an instant in the logs' wall time, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor((F.unix_seconds(received_at) + LOG_OFFSET_HOURS * 3600) / 86400).cast("int"))
    return F.date_format(day, "yyyyMMdd").cast("int")


def rejects_by_day(access_lines: DataFrame, app_lines: DataFrame) -> DataFrame:
    """Rejected lines of both logs per ``(day, source, reason)``, by the day they arrived."""
    access = weblog._prefixed(access_lines, weblog.API_PREFIX).filter(F.col("reason").isNotNull()).select(
        "received_at", F.lit("access").alias("source"), "reason")
    app = app_log_rejects(app_lines).select("received_at", F.lit("app").alias("source"), "reason")
    return access.union(app).groupBy(_arrival_day(F.col("received_at")).alias("day"), "source", "reason").agg(F.count("*").alias("rejects"))


def device_os_trend(lines: DataFrame) -> DataFrame:
    """Requests per ``(date, os)`` over all lines; lines without a readable time have a null date.

    A time that is cut off before its closing bracket is not readable. Agents are labelled
    once each, after lines are counted per day and agent.
    """
    parts = W.tokens(F.col("line"))
    whole = F.get(parts, 3).startswith("[") & F.get(parts, 4).endswith("]")
    parsed = W.with_parsed_fields(lines.select("line")).select(
        F.when(whole, W.day_number(F.col("time"))).alias("date"), W.user_agent(F.col("line")).alias("agent"))
    counted = parsed.groupBy("date", "agent").agg(F.count("*").alias("n"))
    return counted.groupBy("date", os_label(F.col("agent")).alias("os")).agg(F.sum("n").alias("requests"))


def rejects_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_by_day(read_table(spark, tables_dir, "access_lines"), read_table(spark, tables_dir, "app_lines"))


def device_os_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_os_trend(read_table(spark, tables_dir, "access_lines"))
