"""Nightly web-log jobs: clean the nginx access log, locate clients, publish daily reports.

Data flow::

    access_lines --parse--> prefixed lines --rejects--> access_log_rejects
                                   |
                                   +--range join (ip_range_dimension)--> clean log (day-partitioned)
                                                                          |
              daily_endpoint_counts, top_endpoints_per_region, daily_play_type_counts, ...

Every job is a function of DataFrames; the ``*_job`` wrappers at the bottom read the raw
tables from a folder and are what the command line and the registry call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import weblog as W
from kestrel.functions.ipaddr import ipv4_to_number
from kestrel.operators.range_join import explode_buckets, range_left_join, BUCKET_COL
from kestrel.operators.sizing import broadcast_if_small
from kestrel.operators.topn import top_n_per_group, dense_rank_by_count
from kestrel.session import shared_dir
from kestrel.sources.tables import read_table

API_PREFIX = "/site/api/"
UNKNOWN_REGION = "未知"  # label the reports use for an address outside every known range
COOKIE_JOIN_PATH = "/site/api/room/cookieJoin.html"
CLEAN_COLUMNS = ["date", "endpoint", "region", "owner", "time", "play_type"]


# ---------------------------------------------------------------------------------------
# IP range dimension and geo lookup
# ---------------------------------------------------------------------------------------

def ip_range_dimension(ranges: DataFrame, regions: DataFrame, bucket_bits: int = 16) -> tuple[DataFrame, DataFrame]:
    """Validated, non-overlapping ``(ip_start_num, ip_end_num, code, region)`` ranges.

    Returns ``(dimension, rejects)``; rejects carry ``ip_start, ip_end, code, reason`` with
    reason ``invalid`` (bad bounds) or ``overlap`` (shares an address with another distinct
    range). Overlaps are found per address bucket: two ranges overlap only if they share a
    bucket, and inside one bucket a sort by start finds every overlap with a running max.
    """
    parsed = ranges.select(
        "ip_start", "ip_end", "code",
        ipv4_to_number(F.trim("ip_start")).alias("ip_start_num"),
        ipv4_to_number(F.trim("ip_end")).alias("ip_end_num"),
    )
    valid_cond = F.col("ip_start_num").isNotNull() & F.col("ip_end_num").isNotNull() & (
        F.col("ip_start_num") <= F.col("ip_end_num")
    )
    invalid = parsed.filter(~F.coalesce(valid_cond, F.lit(False))).select(
        "ip_start", "ip_end", "code", F.lit("invalid").alias("reason")
    )
    distinct_ranges = parsed.filter(valid_cond).select("ip_start_num", "ip_end_num", "code").distinct()

    w = Window.partitionBy(BUCKET_COL).orderBy("ip_start_num", "ip_end_num", "code")
    flagged = (
        explode_buckets(distinct_ranges, "ip_start_num", "ip_end_num", bucket_bits)
        .withColumn("_prev_end", F.max("ip_end_num").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_next_start", F.lead("ip_start_num").over(w))
        .withColumn(
            "_overlap",
            F.coalesce(F.col("_prev_end") >= F.col("ip_start_num"), F.lit(False))
            | F.coalesce(F.col("_next_start") <= F.col("ip_end_num"), F.lit(False)),
        )
        .groupBy("ip_start_num", "ip_end_num", "code")
        .agg(F.max("_overlap").alias("overlap"))
    )
    overlapping = flagged.filter("overlap").select(
        F.col("ip_start_num").cast("string").alias("ip_start"),
        F.col("ip_end_num").cast("string").alias("ip_end"),
        "code",
        F.lit("overlap").alias("reason"),
    )
    dim = (
        flagged.filter(~F.col("overlap"))
        .join(region_labels(regions), "code", "left")
        .select("ip_start_num", "ip_end_num", "code", "region")
    )
    return dim, invalid.unionByName(overlapping)


def region_labels(regions: DataFrame) -> DataFrame:
    """``code -> region``: the trimmed province of the latest sheet row of each code, null if blank."""
    latest = regions.groupBy("code").agg(F.max_by("province", "sheet_row").alias("province"))
    trimmed = F.trim("province")
    return latest.select("code", F.when(trimmed != "", trimmed).alias("region"))


def locate(df: DataFrame, ip_num_col: str, dim: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Add ``region`` by range lookup of ``ip_num_col``; unknown addresses get the unknown label."""
    renamed = dim.select(
        F.col("ip_start_num").alias("_dim_start"),
        F.col("ip_end_num").alias("_dim_end"),
        F.col("region").alias("_dim_region"),
    )
    joined = range_left_join(df, ip_num_col, renamed, "_dim_start", "_dim_end", bucket_bits)
    return joined.withColumn("region", F.coalesce(F.col("_dim_region"), F.lit(UNKNOWN_REGION))).drop(
        "_dim_start", "_dim_end", "_dim_region"
    )


def geo_enrich(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Every access line with its client address, numeric address and region."""
    base = lines.select(
        "line",
        W.client_ip(F.col("line")).alias("client_ip"),
    ).withColumn("ip_num", ipv4_to_number(F.col("client_ip")))
    return locate(base, "ip_num", dim).select("line", "client_ip", "ip_num", "region")


# ---------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------

def _prefixed(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose URI starts with the API prefix, with the parsed fields and a reject reason."""
    parsed = W.with_parsed_fields(lines)
    prefixed = parsed.filter(F.col("uri").startswith(prefix))
    path = W.uri_path(F.col("uri"))
    return prefixed.withColumn("path", path).withColumn("endpoint", W.endpoint(path)).withColumn(
        "reason",
        F.when(F.col("n_tokens") < W.MIN_TOKENS, "short")
        .when(F.col("instant").isNull(), "bad_time")
        .when(F.col("endpoint").isNull(), "no_endpoint"),
    )


def access_log_rejects(lines: DataFrame, prefix: str = API_PREFIX) -> DataFrame:
    """Prefixed lines the cleaning job cannot parse, with the first failing reason."""
    return _prefixed(lines, prefix).filter(F.col("reason").isNotNull()).select("line", "reason")


def _unlocated_rows(prefixed: DataFrame, referer_path: str, keep: list[str]) -> DataFrame:
    ref = F.col("referer")
    params_src = F.when((F.col("path") == referer_path) & ref.contains("pType="), ref).otherwise(F.col("uri"))
    return prefixed.select(
        W.day_number(F.col("time")).alias("date"),
        "endpoint",
        W.owner_param(params_src).alias("owner"),
        "time",
        W.play_type_param(params_src).alias("play_type"),
        ipv4_to_number(F.col("client_ip")).alias("ip_num"),
        *keep,
    )


def _clean_rows(prefixed: DataFrame, dim: DataFrame, referer_path: str, keep: list[str]) -> DataFrame:
    return locate(_unlocated_rows(prefixed, referer_path, keep), "ip_num", dim).select(*CLEAN_COLUMNS, *keep)


def owner_requests(lines: DataFrame, prefix: str = API_PREFIX, referer_path: str = COOKIE_JOIN_PATH) -> DataFrame:
    """``(date, owner)`` of every clean row that names a room owner, without looking up regions."""
    good = _prefixed(lines, prefix).filter(F.col("reason").isNull())
    return _unlocated_rows(good, referer_path, []).filter(F.col("owner") != "").select("date", "owner")


def clean_access_log(
    lines: DataFrame,
    dim: DataFrame,
    prefix: str = API_PREFIX,
    referer_path: str = COOKIE_JOIN_PATH,
    keep: list[str] | None = None,
) -> DataFrame:
    """Clean request log ``(date, endpoint, region, owner, time, play_type)``.

    Lines are filtered and parsed before the range join so rejected and out-of-prefix
    lines never reach it. ``keep`` names extra input columns to carry through.
    """
    return _clean_rows(_prefixed(lines, prefix).filter(F.col("reason").isNull()), dim, referer_path, keep or [])


def judged_access_log(lines: DataFrame, dim: DataFrame, prefix: str = API_PREFIX, referer_path: str = COOKIE_JOIN_PATH) -> DataFrame:
    """The rows of ``clean_access_log`` and ``access_log_rejects`` in one: ``reason`` is null for a clean row.

    For jobs that store both, so that they read and parse the log once.
    """
    return _clean_rows(_prefixed(lines, prefix), dim, referer_path, ["line", "reason"])


def _integer(text):
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def judged_format(lines: DataFrame) -> DataFrame:
    """Every line with ``time, uri, bytes, ip`` and a ``reason`` if the formatter cannot use it.

    These are lines of fewer than 12 space tokens or with an unparsable time.
    """
    reason = F.when(F.col("n_tokens") < W.MIN_TOKENS, "short").when(F.col("time").isNull(), "bad_time")
    parsed = W.with_parsed_fields(lines.select("line"))
    return parsed.select("time", "uri", _integer(W.token(F.col("line"), 9)).alias("bytes"), F.col("client_ip").alias("ip"),
                         F.col("line").alias("raw"), reason.alias("reason"))


def format_rejects(lines: DataFrame) -> DataFrame:
    """Lines the formatter cannot use, with the reason."""
    return judged_format(lines).filter(F.col("reason").isNotNull()).select(F.col("raw").alias("line"), "reason")


def format_access_log(lines: DataFrame) -> DataFrame:
    """First-stage format: ``time, uri, bytes, ip`` and their tab-joined ``line``."""
    return with_joined_line(judged_format(lines).filter(F.col("reason").isNull()))


def with_joined_line(rows: DataFrame) -> DataFrame:
    columns = ["time", "uri", "bytes", "ip"]
    joined = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    return rows.select(*columns, joined.alias("line"))


# ---------------------------------------------------------------------------------------
# Reports over the clean log
# ---------------------------------------------------------------------------------------

def _for_days(df: DataFrame, day: int | list[int] | None) -> DataFrame:
    if day is None:
        return df
    days = [day] if isinstance(day, int) else list(day)
    return df.filter(F.col("date").isin(days))


def daily_endpoint_counts(clean: DataFrame, day: int | list[int] | None = None) -> DataFrame:
    """Requests per ``(date, endpoint)`` for non-empty endpoints."""
    return (
        _for_days(clean, day)
        .filter(F.col("endpoint") != "")
        .groupBy("date", "endpoint")
        .agg(F.count("*").alias("times"))
    )


def top_endpoints_per_region(clean: DataFrame, day: int | list[int] | None = None, n: int = 3) -> DataFrame:
    """The ``n`` busiest endpoints of each region per day, ties broken by endpoint."""
    counts = (
        _for_days(clean, day)
        .filter(F.col("endpoint") != "")
        .groupBy("date", "region", "endpoint")
        .agg(F.count("*").alias("times"))
    )
    return top_n_per_group(
        counts, ["date", "region"], [F.desc("times"), F.asc("endpoint")], n, "times_rank"
    ).select("date", "region", "endpoint", "times", "times_rank")


def is_odd_play_type() -> Column:
    """Whether a row's play type is given but no integer in decimal digits."""
    text = F.col("play_type")
    return (text != "") & (~text.rlike(r"^[0-9]+$") | text.try_cast("int").isNull())


def daily_play_type_counts(clean: DataFrame, day: int | list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Requests per ``(date, play_type)`` with the type as an integer.

    Returns ``(report, rejected)``; ``rejected`` counts the non-integer play types per day.
    """
    rows = _for_days(clean, day).filter(F.col("play_type") != "")
    is_int = ~is_odd_play_type()
    report = (
        rows.filter(is_int)
        .select("date", F.col("play_type").try_cast("int").alias("play_type"))
        .groupBy("date", "play_type")
        .agg(F.count("*").alias("count_play_type"))
    )
    rejected = rows.filter(~is_int).groupBy("date").agg(
        F.count("*").alias("non_integer_play_types")
    )
    return report, rejected


def attribute_ranking(clean: DataFrame, attributes: tuple[str, ...] = ("owner", "play_type")) -> DataFrame:
    """Dense ranking of owner and play-type values by request count over all days.

    Each row contributes one ``(attribute, value)`` pair per attribute, so one scan and
    one aggregation serve every attribute.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    counts = (
        clean.select(F.inline(pairs))
        .filter(F.col("value") != "")
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("times"))
    )
    return dense_rank_by_count(counts, "attribute", "times", "rank").select("attribute", "value", "times", "rank")


def daily_traffic(formatted: DataFrame) -> DataFrame:
    """Bytes and requests per ``(date, resource)``; resource is the path before ``?``."""
    return (
        formatted.select(
            W.day_number(F.col("time")).alias("date"),
            W.uri_path(F.col("uri")).alias("resource"),
            "bytes",
        )
        .groupBy("date", "resource")
        .agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"), F.count("*").alias("requests"))
    )


def share_of_total(endpoint_counts: DataFrame) -> DataFrame:
    """Each endpoint's percentage of its day's requests, as behind the pie charts."""
    day_total = F.sum("times").over(Window.partitionBy("date"))
    return endpoint_counts.select(
        "date", "endpoint", "times", (F.lit(100.0) * F.col("times") / day_total).alias("share")
    )


def five_minute_traffic(formatted: DataFrame, grains: tuple[str, ...] = ("hour", "5min")) -> DataFrame:
    """Requests and bytes per hour and per five-minute slot of reporting wall time.

    Every row yields one ``(grain, slot)`` pair per grain, aggregated in a single pass.
    """
    hour = F.regexp_replace(F.substring("time", 1, 13), "[- ]", "")
    minute = F.substring("time", 15, 2).cast("int")
    slots = []
    for grain in grains:
        if grain == "hour":
            slot = hour
        elif grain == "5min":
            slot = F.concat(hour, F.lpad(((minute / 5).cast("int") * 5).cast("string"), 2, "0"))
        else:
            raise ValueError(f"unknown grain {grain!r}; use 'hour' or '5min'")
        slots.append(F.struct(F.lit(grain).alias("grain"), slot.alias("slot")))
    return (
        formatted.select(F.inline(F.array(*slots)), "bytes")
        .groupBy("grain", "slot")
        .agg(F.count("*").alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
    )


def top_hits_per_region(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most recent clean rows of each region, as whole rows."""
    order = [F.desc("time"), F.asc("endpoint"), F.asc("owner"), F.asc("play_type")]
    return top_n_per_group(clean, ["region"], order, n, "hit").select(
        "region", "hit", "time", "endpoint", "owner", "play_type"
    )


def daily_distinct_owners(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty owners and exact requests per ``(date, region)``.

    HyperLogLog sketches merge map-side, so a hot owner or region never gathers its rows
    in one task; ``rsd`` bounds the relative standard error.
    """
    return clean.groupBy("date", "region").agg(
        F.approx_count_distinct(F.when(F.col("owner") != "", F.col("owner")), rsd).alias("owners"),
        F.count("*").alias("requests"),
    )


def report_rows_as_json(report: DataFrame, day: int) -> DataFrame:
    """One day of a published report as JSON objects (null fields omitted)."""
    day_rows = report.filter(F.col("date") == F.lit(day))
    return day_rows.select(F.col("date").cast("int").alias("date"), F.to_json(F.struct(*report.columns)).alias("json"))


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------------------

def dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address ranges, stored first: size checks and joins then read a small file instead of building them again."""
    path = shared_dir(spark, "address-ranges")
    dim, _ = ip_range_dimension(read_table(spark, tables_dir, "ip_ranges"), read_table(spark, tables_dir, "region_codes"))
    dim.coalesce(1).write.parquet(path)
    return spark.read.schema(dim.schema).parquet(path)


def clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_access_log(read_table(spark, tables_dir, "access_lines"), dimension_job(spark, tables_dir))


def geo_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_enrich(read_table(spark, tables_dir, "access_lines"), dimension_job(spark, tables_dir))


def access_log_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log_rejects(read_table(spark, tables_dir, "access_lines"))


def format_access_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_access_log(read_table(spark, tables_dir, "access_lines"))


def top_endpoints_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_endpoints_per_region(clean_job(spark, tables_dir))


def daily_endpoint_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_endpoint_counts(clean_job(spark, tables_dir))


def daily_play_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    report, _ = daily_play_type_counts(clean_job(spark, tables_dir))
    return report


def attribute_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_ranking(clean_job(spark, tables_dir))


def daily_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_traffic(format_access_log_job(spark, tables_dir))


def share_of_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_of_total(daily_endpoint_counts_job(spark, tables_dir))


def five_minute_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return five_minute_traffic(format_access_log_job(spark, tables_dir))


def top_hits_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_hits_per_region(clean_job(spark, tables_dir))


def daily_distinct_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_distinct_owners(clean_job(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Publishing and serving the daily reports
# ---------------------------------------------------------------------------------------

REPORT_COLUMNS = {
    "endpoints": ["date", "endpoint", "times"],
    "regions": ["date", "region", "endpoint", "times", "times_rank"],
    "play_types": ["date", "play_type", "count_play_type"],
}


def build_report(clean: DataFrame, report: str, day: int | list[int] | None = None) -> DataFrame:
    if report == "endpoints":
        return daily_endpoint_counts(clean, day)
    if report == "regions":
        return top_endpoints_per_region(clean, day)
    if report == "play_types":
        return daily_play_type_counts(clean, day)[0]
    raise ValueError(f"unknown report {report!r}; use one of {sorted(REPORT_COLUMNS)}")


def publish_report(spark: SparkSession, clean: DataFrame, report: str, table: str, days: list[int] | None = None) -> list[int]:
    """Replace the given days of a published report.

    By default these are all days with rows now and all that the report has had so far, so
    a day that has left the log is cleared. The report is computed once, into the shared
    folder, and published from there.
    """
    from kestrel.sources.sinks import publish_days

    path = shared_dir(spark, f"report-{report}")
    build_report(clean, report, days).write.parquet(path)
    rows = spark.read.parquet(path)
    if days is None:
        present = rows.select("date")
        if spark.catalog.tableExists(table):
            present = present.union(spark.table(table).select("date"))
        days = sorted(r[0] for r in present.distinct().collect())
    publish_days(spark, rows, table, days)
    return days


def report_for_day(spark: SparkSession, table: str, report: str, day: int) -> DataFrame:
    """One day of a published report as JSON rows; the day filter prunes to one partition."""
    rows = spark.table(table).filter(F.col("date") == F.lit(int(day)))
    return rows.select(F.col("date").cast("int").alias("date"), F.to_json(F.struct(*REPORT_COLUMNS[report])).alias("json"))


def report_for_day_job(spark: SparkSession, tables_dir: str, report: str = "regions", day: int | None = None) -> DataFrame:
    """Publish a report from the raw log and serve one day of it (default: the latest day)."""
    import uuid

    table = f"report_{report}_{uuid.uuid4().hex[:10]}"
    days = publish_report(spark, clean_job(spark, tables_dir), report, table)
    if day is None:
        day = max(days) if days else 0
    return report_for_day(spark, table, report, day)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tests: an independent statement of each result
# ---------------------------------------------------------------------------------------

_DIMENSION_CTE = r"""
ranges AS (
  SELECT ip_start, ip_end, code, trim(ip_start) AS s_txt, trim(ip_end) AS e_txt FROM ip_ranges
), parsed AS (
  SELECT code,
    CASE WHEN regexp_full_match(s_txt, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
          AND list_max(list_transform(string_split(s_txt, '.'), lambda x: CAST(x AS BIGINT))) <= 255
         THEN list_reduce(list_transform(string_split(s_txt, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS s,
    CASE WHEN regexp_full_match(e_txt, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
          AND list_max(list_transform(string_split(e_txt, '.'), lambda x: CAST(x AS BIGINT))) <= 255
         THEN list_reduce(list_transform(string_split(e_txt, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS e
  FROM ranges
), valid AS (
  SELECT DISTINCT s, e, code FROM parsed WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
), kept AS (
  SELECT v.* FROM valid v
  WHERE NOT EXISTS (
    SELECT 1 FROM valid w
    WHERE (w.s <> v.s OR w.e <> v.e OR w.code IS DISTINCT FROM v.code) AND w.s <= v.e AND v.s <= w.e)
), labels AS (
  SELECT code, CASE WHEN trim(arg_max(province, sheet_row)) <> '' THEN trim(arg_max(province, sheet_row)) END AS region
  FROM region_codes GROUP BY code
), dim AS (
  SELECT k.s AS ip_start_num, k.e AS ip_end_num, k.code, l.region FROM kept k LEFT JOIN labels l ON k.code = l.code
)"""

_LINES_CTE = r"""
toks AS (
  SELECT line, string_split(line, ' ') AS t, string_split(line, '"') AS q FROM access_lines
), fields AS (
  SELECT line, t, len(t) AS n_tokens, t[7] AS uri,
    try_strptime(replace(replace(concat_ws(' ', t[4], t[5]), '[', ''), ']', ''), '%d/%b/%Y:%H:%M:%S %z') AS ts,
    CASE WHEN len(q) % 2 = 1 THEN len(q) - 1 ELSE len(q) - 2 END AS fwd_idx, q,
    replace(t[11], '"', '') AS referer
  FROM toks
), fields2 AS (
  SELECT *, CASE WHEN fwd_idx >= 2 THEN q[fwd_idx] END AS fwd,
    strftime(timezone('UTC', ts) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS time
  FROM fields
), located AS (
  SELECT *, CASE WHEN fwd IS NULL OR trim(fwd) = '' THEN t[1] ELSE trim(split_part(fwd, ',', 1)) END AS client_ip
  FROM fields2
), numbered AS (
  SELECT *,
    CASE WHEN regexp_full_match(client_ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
          AND list_max(list_transform(string_split(client_ip, '.'), lambda x: CAST(x AS BIGINT))) <= 255
         THEN list_reduce(list_transform(string_split(client_ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS ip_num
  FROM located
), geo AS (
  SELECT n.*, coalesce(d.region, '未知') AS region
  FROM numbered n LEFT JOIN dim d ON n.ip_num BETWEEN d.ip_start_num AND d.ip_end_num
)"""

_CLEAN_CTE = r"""
prefixed AS (
  SELECT *, split_part(uri, '?', 1) AS path, regexp_extract(split_part(uri, '?', 1), '^(.*\.html)', 1) AS upto
  FROM geo WHERE starts_with(uri, '/site/api/')
), flagged AS (
  SELECT *, CASE WHEN n_tokens < 12 THEN 'short' WHEN ts IS NULL THEN 'bad_time' WHEN upto = '' THEN 'no_endpoint' END AS reason
  FROM prefixed
), clean AS (
  SELECT CAST(replace(substr(time, 1, 10), '-', '') AS INTEGER) AS date,
    regexp_extract(upto, '([^/]*)$', 1) AS endpoint, region,
    regexp_extract(CASE WHEN path = '/site/api/room/cookieJoin.html' AND contains(referer, 'pType=') THEN referer ELSE uri END,
                   'sesskey=([^-&]*)', 1) AS owner,
    time,
    regexp_extract(CASE WHEN path = '/site/api/room/cookieJoin.html' AND contains(referer, 'pType=') THEN referer ELSE uri END,
                   'pType=([^&]*)', 1) AS play_type,
    line
  FROM flagged WHERE reason IS NULL
)"""

IP_RANGE_DIMENSION_SQL = "WITH " + _DIMENSION_CTE + "\nSELECT * FROM dim"

GEO_ENRICH_SQL = "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "\nSELECT line, client_ip, ip_num, region FROM geo"

CLEAN_ACCESS_LOG_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + "\nSELECT date, endpoint, region, owner, time, play_type FROM clean"
)

ACCESS_LOG_REJECTS_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE + "\nSELECT line, reason FROM flagged WHERE reason IS NOT NULL"
)

TOP_ENDPOINTS_PER_REGION_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + r""",
counts AS (SELECT date, region, endpoint, count(*) AS times FROM clean WHERE endpoint <> '' GROUP BY ALL)
SELECT date, region, endpoint, times, times_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, region ORDER BY times DESC, endpoint ASC) AS INTEGER) AS times_rank
  FROM counts) WHERE times_rank <= 3"""
)

DAILY_ENDPOINT_COUNTS_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + "\nSELECT date, endpoint, count(*) AS times FROM clean WHERE endpoint <> '' GROUP BY date, endpoint"
)

DAILY_PLAY_TYPE_COUNTS_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + r"""
SELECT date, CAST(play_type AS INTEGER) AS play_type, count(*) AS count_play_type
FROM clean WHERE regexp_full_match(play_type, '[0-9]+') AND TRY_CAST(play_type AS INTEGER) IS NOT NULL
GROUP BY date, CAST(play_type AS INTEGER)"""
)

ATTRIBUTE_RANKING_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + r""",
counts AS (
  SELECT 'owner' AS attribute, owner AS value, count(*) AS times FROM clean WHERE owner <> '' GROUP BY owner
  UNION ALL
  SELECT 'play_type', play_type, count(*) FROM clean WHERE play_type <> '' GROUP BY play_type)
SELECT attribute, value, times, CAST(dense_rank() OVER (PARTITION BY attribute ORDER BY times DESC) AS INTEGER) AS rank
FROM counts"""
)

SHARE_OF_TOTAL_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + r""",
counts AS (SELECT date, endpoint, count(*) AS times FROM clean WHERE endpoint <> '' GROUP BY date, endpoint)
SELECT date, endpoint, times, 100.0 * times / sum(times) OVER (PARTITION BY date) AS share FROM counts"""
)

DAILY_DISTINCT_OWNERS_EXACT_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + r"""
SELECT date, region, count(DISTINCT CASE WHEN owner <> '' THEN owner END) AS owners, count(*) AS requests
FROM clean GROUP BY date, region"""
)

FORMAT_ACCESS_LOG_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE
    + r""",
formatted AS (
  SELECT time, uri,
    CASE WHEN regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS bytes,
    client_ip AS ip
  FROM located WHERE n_tokens >= 12 AND time IS NOT NULL)
SELECT time, uri, bytes, ip,
  concat_ws(chr(9), coalesce(time, ''), coalesce(uri, ''), coalesce(CAST(bytes AS VARCHAR), ''), coalesce(ip, '')) AS line
FROM formatted"""
)

_FORMATTED_CTE = r"""
formatted AS (
  SELECT time, uri,
    CASE WHEN regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS bytes,
    client_ip AS ip
  FROM located WHERE n_tokens >= 12 AND time IS NOT NULL)"""

DAILY_TRAFFIC_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _FORMATTED_CTE
    + r"""
SELECT CAST(replace(substr(time, 1, 10), '-', '') AS INTEGER) AS date, split_part(uri, '?', 1) AS resource,
  coalesce(sum(bytes), 0)::BIGINT AS bytes, count(*) AS requests
FROM formatted GROUP BY ALL"""
)

FIVE_MINUTE_TRAFFIC_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _FORMATTED_CTE
    + r""",
slots AS (
  SELECT 'hour' AS grain, replace(replace(substr(time, 1, 13), '-', ''), ' ', '') AS slot, bytes FROM formatted
  UNION ALL
  SELECT '5min', replace(replace(substr(time, 1, 13), '-', ''), ' ', '')
         || lpad(CAST(CAST(substr(time, 15, 2) AS INTEGER) // 5 * 5 AS VARCHAR), 2, '0'), bytes FROM formatted)
SELECT grain, slot, count(*) AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes FROM slots GROUP BY ALL"""
)

TOP_HITS_PER_REGION_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + r"""
SELECT region, hit, time, endpoint, owner, play_type FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY time DESC, endpoint, owner, play_type) AS INTEGER) AS hit
  FROM clean) WHERE hit <= 3"""
)

PUBLISH_TO_QUEUE_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + r"""
SELECT region AS key,
  '{' || concat_ws(',', '"date":' || CAST(date AS VARCHAR), '"endpoint":' || CAST(to_json(endpoint) AS VARCHAR),
    '"region":' || CAST(to_json(region) AS VARCHAR), '"owner":' || CAST(to_json(owner) AS VARCHAR),
    '"time":' || CAST(to_json(time) AS VARCHAR), '"play_type":' || CAST(to_json(play_type) AS VARCHAR)) || '}' AS value,
  'clean_access_log' AS topic
FROM clean"""
)

REPORT_FOR_DAY_SQL = (
    "WITH " + _DIMENSION_CTE + "," + _LINES_CTE + "," + _CLEAN_CTE
    + r""",
counts AS (SELECT date, region, endpoint, count(*) AS times FROM clean WHERE endpoint <> '' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, region ORDER BY times DESC, endpoint ASC) AS times_rank FROM counts)
SELECT date, '{' || concat_ws(',', '"date":' || CAST(date AS VARCHAR), '"region":' || CAST(to_json(region) AS VARCHAR),
    '"endpoint":' || CAST(to_json(endpoint) AS VARCHAR), '"times":' || CAST(times AS VARCHAR),
    '"times_rank":' || CAST(times_rank AS VARCHAR)) || '}' AS json
FROM ranked WHERE times_rank <= 3 AND date = (SELECT max(date) FROM clean)"""
)
