"""Daily request counters over the application log, in batch.

The keyed counter table holds one absolute total per ``row_key`` (``yyyyMMdd_<code>``,
``yyyyMMdd_<status>``, ``yyyyMMdd_login``, ``yyyyMMdd_payment``). The streaming jobs in
``kestrel.streaming.counters`` maintain it continuously; the functions here compute the
same totals from the stored log (a backfill after a stop), read one day of it, relabel
it for the dashboard, and merge batches of deltas idempotently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.applog import app_log_clean
from kestrel.operators.sizing import broadcast_if_small
from kestrel.sources.tables import read_table

COUNTED_CODE_LIMIT = 6  # endpoint codes below this are counted

# Display names of the dashboard, by (kind, value).
DEFAULT_LABELS = {
    ("endpoint", "1"): "login",
    ("endpoint", "2"): "load data",
    ("endpoint", "3"): "get user",
    ("endpoint", "4"): "payment callback",
    ("endpoint", "5"): "commit order",
    ("endpoint", "6"): "activity list",
    ("endpoint", "7"): "user address",
    ("endpoint", "8"): "award list",
    ("status", "200"): "OK",
    ("status", "307"): "temporary redirect",
    ("status", "403"): "forbidden",
    ("status", "404"): "not found",
    ("status", "500"): "server error",
}
UNKNOWN_LABEL = "unknown"


def row_key(day: Column, suffix: Column) -> Column:
    return F.concat_ws("_", day.cast("string"), suffix.cast("string"))


def endpoint_counter_rows(clean: DataFrame) -> DataFrame:
    """One row per counted request: ``row_key, day, code``."""
    rows = clean.filter(F.col("code") < COUNTED_CODE_LIMIT)
    return rows.select(row_key(F.col("day"), F.col("code")).alias("row_key"), "day", "code")


def status_counter_rows(clean: DataFrame) -> DataFrame:
    rows = clean.filter((F.col("code") < COUNTED_CODE_LIMIT) & F.col("status").isNotNull())
    return rows.select(row_key(F.col("day"), F.col("status")).alias("row_key"), "day", "status")


def named_counter_rows(clean: DataFrame, endpoint: str, name: str, status: int | None = None) -> DataFrame:
    """Requests of one endpoint (optionally one status), keyed ``yyyyMMdd_<name>``."""
    cond = F.col("endpoint") == endpoint
    if status is not None:
        cond = cond & (F.col("status") == status)
    return clean.filter(cond).select(row_key(F.col("day"), F.lit(name)).alias("row_key"), "day", F.lit(name).alias("name"))


def endpoint_counters(clean: DataFrame) -> DataFrame:
    return endpoint_counter_rows(clean).groupBy("row_key", "day", "code").agg(F.count("*").alias("count"))



def backfill_daily_counters(clean: DataFrame, days: list[int] | None = None) -> DataFrame:
    """Endpoint and status counters recomputed from the stored log, for ``days`` (all if None).

    Each counted request yields its endpoint key and (when it has a status) its status key,
    so both counter kinds come from one scan and one aggregation.
    """
    if days is not None:
        clean = clean.filter(F.col("day").isin(days))
    counted = clean.filter(F.col("code") < COUNTED_CODE_LIMIT)
    keys = F.array(
        F.struct(F.lit("endpoint").alias("kind"), row_key(F.col("day"), F.col("code")).alias("row_key")),
        F.when(
            F.col("status").isNotNull(),
            F.struct(F.lit("status").alias("kind"), row_key(F.col("day"), F.col("status")).alias("row_key")),
        ),
    )
    return (
        counted.select(F.inline(F.filter(keys, lambda k: k.isNotNull())))
        .groupBy("kind", "row_key")
        .agg(F.count("*").alias("count"))
    )


def labelled_counters(counters: DataFrame, labels: dict[tuple[str, str], str] | None = None) -> DataFrame:
    """Counter rows ``(kind, row_key, count)`` with their day, value and display name."""
    labels = DEFAULT_LABELS if labels is None else labels
    spark = counters.sparkSession
    label_df = spark.createDataFrame([(k, v, n) for (k, v), n in labels.items()], "kind string, value string, name string")
    small, _ = broadcast_if_small(label_df, 1_000_000)
    rows = counters.select(
        "kind",
        F.substring_index("row_key", "_", 1).cast("int").alias("day"),
        F.substring_index("row_key", "_", -1).alias("value"),
        "count",
    )
    return rows.join(small, ["kind", "value"], "left").select(
        "kind", "day", "value", F.coalesce("name", F.lit(UNKNOWN_LABEL)).alias("name"), "count"
    )


def counter_day_scan(counters: DataFrame, day: str) -> DataFrame:
    """Every counter of one day (row keys starting with ``day + '_'``)."""
    return counters.filter(F.col("row_key").startswith(f"{day}_")).select("row_key", "count")


def increment_counters(
    counters: DataFrame, applied_batches: DataFrame, deltas: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge ``deltas (row_key, delta, batch_id)`` into ``counters (row_key, count)``.

    Deltas of batches listed in ``applied_batches (batch_id)`` are skipped, so replaying a
    batch changes nothing. Returns the new counter snapshot and the new applied-batch list;
    the caller writes both as new snapshots.
    """
    fresh = deltas.join(applied_batches.select("batch_id").distinct(), "batch_id", "left_anti")
    summed = fresh.groupBy("row_key").agg(F.sum("delta").alias("delta"))
    merged = counters.select("row_key", "count").join(summed, "row_key", "full_outer").select(
        "row_key", (F.coalesce("count", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("long").alias("count")
    )
    applied = applied_batches.select("batch_id").unionByName(fresh.select("batch_id")).distinct()
    return merged, applied


# ----- jobs over a folder of raw tables -----------------------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_log_clean(read_table(spark, tables_dir, "app_lines"))


def app_log_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def backfill_daily_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_daily_counters(_clean(spark, tables_dir))


def labelled_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_counters(backfill_daily_counters(_clean(spark, tables_dir)))


def publish_to_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean log rows as keyed messages (key: region) ready for a message-queue topic."""
    from kestrel.plans.weblog import clean_job
    from kestrel.streaming.jobs import queue_messages

    return queue_messages(clean_job(spark, tables_dir), "region", topic="clean_access_log")


# ----- reference SQL (DuckDB dialect) for the tests -------------------------------------------

APP_CLEAN_CTE = r"""
fields AS (SELECT line, received_at, string_split(line, chr(9)) AS f FROM app_lines),
parsed AS (
  SELECT *, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts,
    split_part(split_part(string_split(replace(f[2], '"', ''), ' ')[2], '/', 4), '?', 1) AS endpoint
  FROM fields WHERE len(f) = 4),
clean AS (
  SELECT CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS day, endpoint,
    CAST(CASE endpoint WHEN 'login.do' THEN 1 WHEN 'load.do' THEN 2 WHEN 'getUser.do' THEN 3 WHEN 'payNotify.do' THEN 4
      WHEN 'commitOrder.do' THEN 5 WHEN 'getActiList.do' THEN 6 WHEN 'getAddress.do' THEN 7 WHEN 'getAwardList.do' THEN 8
      ELSE 9 END AS INTEGER) AS code,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS status,
    trim(f[4]) AS ip, received_at
  FROM parsed WHERE ts IS NOT NULL)"""

APP_LOG_CLEAN_SQL = "WITH " + APP_CLEAN_CTE + "\nSELECT day, endpoint, code, status, ip, received_at FROM clean"

BACKFILL_DAILY_COUNTERS_SQL = (
    "WITH " + APP_CLEAN_CTE
    + r"""
SELECT 'endpoint' AS kind, CAST(day AS VARCHAR) || '_' || CAST(code AS VARCHAR) AS row_key, count(*) AS count
FROM clean WHERE code < 6 GROUP BY ALL
UNION ALL
SELECT 'status', CAST(day AS VARCHAR) || '_' || CAST(status AS VARCHAR), count(*)
FROM clean WHERE code < 6 AND status IS NOT NULL GROUP BY ALL"""
)

def app_log_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined application-log lines with the reason each failed to parse."""
    from kestrel.functions.applog import app_log_rejects

    return app_log_rejects(read_table(spark, tables_dir, "app_lines"))

_LABEL_VALUES = ", ".join(f"('{k}', '{v}', '{n}')" for (k, v), n in DEFAULT_LABELS.items())

LABELLED_COUNTERS_SQL = (
    "WITH " + APP_CLEAN_CTE
    + f""",
counters AS (
  SELECT 'endpoint' AS kind, day, CAST(code AS VARCHAR) AS value, count(*) AS count FROM clean WHERE code < 6 GROUP BY ALL
  UNION ALL
  SELECT 'status', day, CAST(status AS VARCHAR), count(*) FROM clean WHERE code < 6 AND status IS NOT NULL GROUP BY ALL),
labels(kind, value, name) AS (VALUES {_LABEL_VALUES})
SELECT c.kind, c.day, c.value, coalesce(l.name, 'unknown') AS name, c.count
FROM counters c LEFT JOIN labels l ON c.kind = l.kind AND c.value = l.value"""
)

APP_LOG_REJECTS_SQL = """
SELECT line, received_at, CASE WHEN len(f) <> 4 THEN 'field_count' ELSE 'bad_time' END AS reason
FROM (SELECT line, received_at, string_split(line, chr(9)) AS f FROM app_lines)
WHERE len(f) <> 4 OR try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NULL
"""
