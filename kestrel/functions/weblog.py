"""Column expressions that parse nginx access-log lines.

A line looks like::

    REMOTE - - [dd/Mon/yyyy:HH:mm:ss +0800] "METHOD URI HTTP/1.1" STATUS BYTES "REFERER" "AGENT" "FORWARDED"

Fields are picked by position after splitting on single spaces, so doubled spaces shift
positions exactly as they do for the log's own tooling. Every expression is null-safe:
a short or malformed line yields nulls, never an error, so bad lines can be routed to a
rejects table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
REPORT_OFFSET_MINUTES = 8 * 60  # reporting wall clock is UTC+08:00
MIN_TOKENS = 12


def tokens(line: Column) -> Column:
    """Space tokens of the line (empty tokens kept, so positions match the raw text)."""
    return F.split(line, " ", -1)


def token(line: Column, i: int) -> Column:
    """Zero-based space token ``i``, null when the line is shorter."""
    return F.get(tokens(line), i)


def local_seconds(instant: Column, offset_minutes: int = REPORT_OFFSET_MINUTES) -> Column:
    """Seconds since the epoch of the wall clock at a fixed UTC offset (session-zone free)."""
    return F.unix_seconds(instant) + F.lit(offset_minutes * 60)


def wall_text_from_seconds(local: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of wall-clock epoch seconds; null stays null."""
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return (epoch + F.make_dt_interval(secs=local.cast("decimal(18,6)"))).cast("string")


def wall_seconds(time_text: Column) -> Column:
    """Wall-clock epoch seconds of a ``yyyy-MM-dd HH:mm:ss`` text, the inverse of ``wall_text_from_seconds``."""
    days = F.unix_date(F.substring(time_text, 1, 10).cast("date")).cast("long")
    hours, minutes, seconds = (F.substring(time_text, at, 2).cast("long") for at in (12, 15, 18))
    return ((days * 24 + hours) * 60 + minutes) * 60 + seconds


def wall_time_text(instant: Column, offset_minutes: int = REPORT_OFFSET_MINUTES) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant at the reporting offset."""
    return wall_text_from_seconds(local_seconds(instant, offset_minutes))


def day_number(time_text: Column) -> Column:
    """``yyyyMMdd`` integer of a ``yyyy-MM-dd ...`` wall-time text."""
    return F.regexp_replace(F.substring(time_text, 1, 10), "-", "").cast("int")


def time_key(time_text: Column, grain: str = "second") -> Column:
    """Compact key of a ``yyyy-MM-dd HH:mm:ss`` wall time: second, day, hour or 5min."""
    digits = F.regexp_replace(time_text, "[- :]", "")
    if grain == "second":
        return digits
    if grain == "day":
        return F.substring(digits, 1, 8)
    if grain == "hour":
        return F.substring(digits, 1, 10)
    if grain == "5min":
        minute = F.substring(digits, 11, 2).cast("int")
        return F.concat(F.substring(digits, 1, 10), F.lpad(((minute / 5).cast("int") * 5).cast("string"), 2, "0"))
    raise ValueError("grain must be one of second, day, hour, 5min")


def uri(line: Column) -> Column:
    """Request URI, space token 6, as written."""
    return token(line, 6)


def uri_path(uri_col: Column) -> Column:
    """URI before the first ``?``."""
    return F.substring_index(uri_col, "?", 1)


def endpoint(path: Column) -> Column:
    """Last path segment ending at the last ``.html`` (suffix kept); null when there is none."""
    upto = F.regexp_extract(path, r"^(.*\.html)", 1)
    return F.when(upto != "", F.substring_index(upto, "/", -1))


def owner_param(text: Column) -> Column:
    """Room owner: text after ``sesskey=`` up to ``-``, ``&`` or the end; ``''`` when absent."""
    return F.regexp_extract(text, r"sesskey=([^-&]*)", 1)


def play_type_param(text: Column) -> Column:
    """Play type: text after ``pType=`` up to ``&`` or the end; ``''`` when absent."""
    return F.regexp_extract(text, r"pType=([^&]*)", 1)


def referer(line: Column) -> Column:
    """Referer (space token 10) with its quotes stripped."""
    return F.regexp_replace(token(line, 10), '"', "")


def last_quoted_field(line: Column) -> Column:
    """Text of the last complete double-quoted field; null when the line has none."""
    parts = F.split(line, '"', -1)
    n = F.size(parts)
    # Every use of the split is on the path that each line takes, so Spark splits a line once.
    return F.get(parts, F.when(n % 2 == 1, n - 2).otherwise(n - 3))


def client_ip(line: Column) -> Column:
    """First forwarded address (last quoted field, split on ','), else the remote address."""
    fwd = last_quoted_field(line)
    return F.when(fwd.isNull() | (F.trim(fwd) == ""), token(line, 0)).otherwise(
        F.trim(F.substring_index(fwd, ",", 1))
    )


def user_agent(line: Column) -> Column:
    """User agent: field 5 of the line split on double quotes; null when absent."""
    return F.get(F.split(line, '"', -1), 5)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with added ``columns`` that are worked out once a row, however often they are used.

    As the output of a generator they can't be copied into the filters and columns built on them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add ``n_tokens, uri, referer, user_agent, instant, time, client_ip`` to lines.

    Each line is split once and its time parsed once.
    """
    line = F.col("line")
    split = computed_once(lines, _toks=tokens(line), _parts=F.split(line, '"', -1))
    n_parts = F.size("_parts")
    fields = computed_once(
        split.withColumns({"n_tokens": F.size("_toks"), "uri": F.get("_toks", 6)}),
        instant=F.try_to_timestamp(F.regexp_replace(F.concat_ws(" ", F.get("_toks", 3), F.get("_toks", 4)), r"[\[\]]", ""), F.lit(LOG_TIME_FORMAT)),
        _fwd=F.get("_parts", F.when(n_parts % 2 == 1, n_parts - 2).otherwise(n_parts - 3)))
    return fields.withColumns({
        "referer": F.regexp_replace(F.get("_toks", 10), '"', ""),
        "user_agent": F.get("_parts", 5),
        "time": wall_text_from_seconds(local_seconds(F.col("instant"))),
        "client_ip": F.when(F.col("_fwd").isNull() | (F.trim("_fwd") == ""), F.get("_toks", 0)).otherwise(F.trim(F.substring_index("_fwd", ",", 1))),
    }).drop("_toks", "_parts", "_fwd")
