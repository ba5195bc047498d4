"""Column expressions for application-log lines.

A line is ``yyyy-MM-dd HH:mm:ss<TAB>"METHOD /app/api/NAME.do?mid=N HTTP/1.1"<TAB>STATUS<TAB>ADDRESS``.
The same expressions serve the batch backfill and the streaming counters, so both count
exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Endpoint name -> numeric code used by the counters; any other name is OTHER_CODE.
ENDPOINT_CODES = {
    "login.do": 1,
    "load.do": 2,
    "getUser.do": 3,
    "payNotify.do": 4,
    "commitOrder.do": 5,
    "getActiList.do": 6,
    "getAddress.do": 7,
    "getAwardList.do": 8,
}
OTHER_CODE = 9


def endpoint_code(name: Column) -> Column:
    mapping = F.create_map(*[x for k, v in ENDPOINT_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, name), F.lit(OTHER_CODE)).cast("int")


def parse_app_lines(lines: DataFrame) -> DataFrame:
    """All lines with the parsed fields and ``reason`` (null for a good line).

    A good line splits on tab into exactly four fields, the first a valid time.
    """
    fields = F.split(F.col("line"), "\t", -1)
    ts = F.try_to_timestamp(F.get(fields, 0), F.lit(APP_TIME_FORMAT))
    request = F.regexp_replace(F.get(fields, 1), '"', "")
    path = F.get(F.split(request, " ", -1), 1)
    name = F.substring_index(F.get(F.split(path, "/", -1), 3), "?", 1)
    return lines.select(
        "*",
        F.date_format(ts, "yyyyMMdd").cast("int").alias("day"),
        name.alias("endpoint"),
        endpoint_code(name).alias("code"),
        F.when(F.get(fields, 2).rlike(r"^[+-]?[0-9]+$"), F.get(fields, 2).try_cast("int")).alias("status"),
        F.trim(F.get(fields, 3)).alias("ip"),
        F.when(F.size(fields) != 4, "field_count").when(ts.isNull(), "bad_time").alias("reason"),
    )


def app_log_clean(lines: DataFrame) -> DataFrame:
    """Good application-log rows: ``day, endpoint, code, status, ip, received_at``."""
    return parse_app_lines(lines).filter(F.col("reason").isNull()).select(
        "day", "endpoint", "code", "status", "ip", "received_at"
    )


def app_log_rejects(lines: DataFrame) -> DataFrame:
    return parse_app_lines(lines).filter(F.col("reason").isNotNull()).select("line", "received_at", "reason")
