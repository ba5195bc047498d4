"""Nightly incremental load of the access log: new arrivals join the stored clean log, and the days they touch are reported anew."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans import owners, weblog
from kestrel.plans.monitoring import _arrival_day
from kestrel.session import shared_dir
from kestrel.sources.tables import read_table

# Lines without an arrival time stand under this day, which every launch loads again.
NO_ARRIVAL = 0
LOG_SCHEMA = "endpoint string, region string, owner string, time string, play_type string, date int, arrival_day int"


def _replace_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Write ``df``, replacing the parts it has rows for and no others."""
    df.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def stored_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def load_arrivals(lines: DataFrame, dim: DataFrame, root: str, tables: str) -> list[int]:
    """Load the arrival days of ``lines(line, received_at)`` that ``root`` does not have yet; returns them.

    The clean log is stored by date and arrival day, rejected lines by arrival day with the
    reason. The reports of all dates with new rows are replaced in the catalog tables
    ``<tables>_<report>``, as are their summaries of active owners; other dates stay as they are. A day is entered as loaded only after
    all this, and its parts are always written as wholes, so a launch that failed is simply
    repeated.
    """
    spark = lines.sparkSession
    loads = f"{root}/loads"
    spark.createDataFrame([], "arrival_day int").write.mode("append").parquet(loads)  # makes the folder on the first launch
    loaded = {r.arrival_day for r in spark.read.schema("arrival_day int").parquet(loads).distinct().collect()}
    arrived = lines.withColumn("arrival_day", F.coalesce(_arrival_day(F.col("received_at")), F.lit(NO_ARRIVAL)))
    days = sorted({r.arrival_day for r in arrived.select("arrival_day").distinct().collect()} - loaded)
    if not days:
        return []
    new = arrived.where(F.col("arrival_day").isin(days))
    rejects = weblog._prefixed(new, weblog.API_PREFIX).where("reason is not null").select("line", "reason", "arrival_day")
    _replace_parts(rejects, f"{root}/rejects", "arrival_day")
    _replace_parts(weblog.clean_access_log(new, dim, keep=["arrival_day"]), f"{root}/log", "date", "arrival_day")
    log = stored_log(spark, root)
    touched = sorted(r.date for r in log.where(F.col("arrival_day").isin(days)).select("date").distinct().collect())
    for report in weblog.REPORT_COLUMNS if touched else ():
        weblog.publish_report(spark, log, report, f"{tables}_{report}", touched)
    if touched:
        owners.store_owner_days(log.where(F.col("date").isin(touched)), f"{root}/owner-days")
    done = [(day,) for day in days if day != NO_ARRIVAL]
    spark.createDataFrame(done, "arrival_day int").coalesce(1).write.mode("append").parquet(loads)
    return days


def arrivals_by_date(log: DataFrame) -> DataFrame:
    """Rows that each arrival day added to each date, and the date's total up to then."""
    added = log.groupBy("arrival_day", "date").agg(F.count("*").alias("added"))
    return added.withColumn("total", F.sum("added").over(Window.partitionBy("date").orderBy("arrival_day")))


def incremental_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first launch over all lines, into a new folder and new report tables."""
    root = shared_dir(spark, "incremental-log")
    load_arrivals(read_table(spark, tables_dir, "access_lines"), weblog.dimension_job(spark, tables_dir), root, f"log_{uuid.uuid4().hex[:10]}")
    return arrivals_by_date(stored_log(spark, root))
