"""Structured Streaming jobs: live counters, running and windowed word counts, per-batch
reports, filters and publishing.

Each job has two halves: a function building the streaming DataFrame (the same column
code as the batch jobs, so batch and stream count the same rows) and a ``run_*`` runner
that starts it with a checkpoint and a replay-safe sink. Running totals are kept in
Spark's checkpointed state and written as absolute values per key, so a restart resumes
without losing or double counting, and a late record always reaches its own day.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.functions.applog import app_log_clean, parse_app_lines
from kestrel.operators.sizing import broadcast_if_small
from kestrel.plans import counters as C
from kestrel.plans.text import split_tokens, strip_whitespace, whitespace_tokens
from kestrel.streaming import counter_table, io

APP_LINE_SCHEMA = "line string, received_at timestamp"
TEXT_LINE_SCHEMA = "file_name string, line_no bigint, line string, arrived_at timestamp"
VISIT_LINE_SCHEMA = "line string, arrived_at timestamp"
BRAND_LINE_SCHEMA = "line string"
DEFAULT_BLACKLIST = ["corin", "maren"]


# ----- application-log counters --------------------------------------------------------------

def endpoint_counts_stream(app_lines: DataFrame) -> DataFrame:
    """Running requests per (day, endpoint code) for codes below 6."""
    rows = C.endpoint_counter_rows(app_log_clean(app_lines))
    return rows.groupBy("row_key", "day", "code").agg(F.count("*").alias("count"))


def status_counts_stream(app_lines: DataFrame) -> DataFrame:
    rows = C.status_counter_rows(app_log_clean(app_lines))
    return rows.groupBy("row_key", "day", "status").agg(F.count("*").alias("count"))


def login_counts_stream(app_lines: DataFrame) -> DataFrame:
    rows = C.named_counter_rows(app_log_clean(app_lines), "login.do", "login")
    return rows.groupBy("row_key", "day", "name").agg(F.count("*").alias("count"))


def payment_counts_stream(app_lines: DataFrame) -> DataFrame:
    rows = C.named_counter_rows(app_log_clean(app_lines), "payNotify.do", "payment", status=200)
    return rows.groupBy("row_key", "day", "name").agg(F.count("*").alias("count"))


def error_counts_stream(app_lines: DataFrame) -> DataFrame:
    """Running requests and failed requests per endpoint in windows of five minutes of the log's own time.

    The window is a text key, not an event-time window, so no watermark ever drops a late row.
    """
    good = parse_app_lines(app_lines).where("reason is null")
    minute = F.substring("line", 15, 2).cast("int")
    window = F.concat(F.substring("line", 1, 14), F.lpad((minute - minute % 5).cast("string"), 2, "0"))
    return good.groupBy(F.substring("line", 1, 10).alias("day"), window.alias("window_start"), F.coalesce("endpoint", F.lit("")).alias("endpoint")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(400, 599)).alias("errors"))


COUNTER_STREAMS = {
    "endpoint": (endpoint_counts_stream, ["row_key", "day", "code"]),
    "status": (status_counts_stream, ["row_key", "day", "status"]),
    "login": (login_counts_stream, ["row_key", "day", "name"]),
    "payment": (payment_counts_stream, ["row_key", "day", "name"]),
    "errors": (error_counts_stream, ["window_start", "endpoint"]),
}


def run_counter(
    spark: SparkSession,
    kind: str,
    source_dir: str,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    rejects_sink: str | None = None,
) -> DataFrame:
    """Run a daily counter over the files of ``source_dir`` to the end; return the totals.

    ``sink`` is a keyed table partitioned by day (see ``counter_table``). It belongs to the
    ``checkpoint``: a stream that starts anew needs a new table.

    With ``rejects_sink``, a second query over the same files quarantines the lines that
    do not parse (appended per batch, with its own checkpoint).
    """
    build, keys = COUNTER_STREAMS[kind]
    stream = io.file_stream(spark, source_dir, APP_LINE_SCHEMA, max_files_per_trigger=files_per_trigger)
    totals = build(stream)
    counter_table.create(spark, sink, totals.schema)
    queries = [io.start(totals, sink, checkpoint, "update", write=partial(counter_table.merge_totals, keys=keys))]
    if rejects_sink:
        queries.append(io.start(rejected_app_lines(stream), rejects_sink, checkpoint + "-rejects", "append"))
    for q in queries:
        io.run_to_end(q)
    return counter_table.read_totals(spark, sink, totals.schema)


def scan_counter_day(spark: SparkSession, sink: str, day: int | None = None) -> DataFrame:
    """``(row_key, count)`` of one day from the table that ``run_counter`` keeps; by default the latest day."""
    schema = StructType().add("row_key", "string").add("day", "integer").add("count", "long")
    if day is None:
        day = counter_table.read_totals(spark, sink, schema).agg(F.max("day")).first()[0]
    return C.counter_day_scan(counter_table.read_totals(spark, sink, schema, only=day), str(day))


def run_error_rates(spark: SparkSession, source_dir: str, sink: str, checkpoint: str) -> DataFrame:
    """Requests, errors and their share per window and endpoint; unparsable lines go to ``<sink>-rejects``."""
    totals = run_counter(spark, "errors", source_dir, sink, checkpoint, rejects_sink=f"{sink}-rejects")
    return totals.select("window_start", "endpoint", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_share"))


def rejected_app_lines(app_lines: DataFrame) -> DataFrame:
    """The quarantine side of the counter stream: lines that do not parse."""
    from kestrel.functions.applog import app_log_rejects

    return app_log_rejects(app_lines)


# ----- word counts over arriving text files ------------------------------------------------------

def running_word_count_stream(lines: DataFrame, sep: str = " ") -> DataFrame:
    return lines.select(F.explode(split_tokens(F.col("line"), sep)).alias("word")).groupBy("word").agg(
        F.count("*").alias("count")
    )


def sliding_word_count_stream(lines: DataFrame, size: str = "5 seconds", slide: str = "1 second", watermark: str | None = None) -> DataFrame:
    """Word counts per event-time window of ``arrived_at``; no watermark keeps every late row."""
    if watermark:
        lines = lines.withWatermark("arrived_at", watermark)
    words = lines.select("arrived_at", F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    return words.groupBy(F.window("arrived_at", size, slide).alias("w"), "word").agg(F.count("*").alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def per_batch_word_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    """Word counts of one micro-batch only (lines trimmed first); nothing carries over."""
    words = batch.select("file_name", F.explode(split_tokens(strip_whitespace(F.col("line")), " ")).alias("word"))
    return words.groupBy("file_name", "word").agg(F.count("*").alias("count"))


def per_batch_record_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy("file_name").agg(F.count("*").alias("records"))


def per_batch_sql(statement: str, view: str = "batch"):
    """A batch transform running a user's SQL over the micro-batch registered as ``view``."""

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(statement)

    return transform


def run_per_batch(spark: SparkSession, source_dirs: list[str], sink: str, checkpoint: str, transform) -> DataFrame:
    """One input file per trigger; ``transform`` turns each batch into its report rows.

    A stream reads each of ``source_dirs``, all side by side, as small batches are mostly waiting.
    Files are to be dealt over the folders in turn: batch ``b`` of the i-th of n folders gets the
    id ``b * n + i``, which is its file's place in the order of arrival.
    """
    queries = []
    try:
        for i, source_dir in enumerate(source_dirs):
            stream = io.file_stream(spark, source_dir, TEXT_LINE_SCHEMA, max_files_per_trigger=1)
            queries.append(io.start(stream, sink, f"{checkpoint}/{i}", "append", number=partial(_place, i, len(source_dirs)), transform=transform))
        for q in queries:
            io.run_to_end(q)
    finally:
        for q in queries:
            q.stop()
    return io.read_batches(spark, sink)


def _place(first: int, step: int, batch_id: int) -> int:
    return first + step * batch_id


def run_running_word_count(spark: SparkSession, source_dir: str, sink: str, checkpoint: str) -> DataFrame:
    stream = io.file_stream(spark, source_dir, TEXT_LINE_SCHEMA)
    io.run_to_end(io.start(running_word_count_stream(stream), sink, checkpoint, "update"))
    return io.latest_totals(spark, sink, ["word"])


def run_sliding_word_count(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, size="5 seconds", slide="1 second") -> DataFrame:
    stream = io.file_stream(spark, source_dir, TEXT_LINE_SCHEMA)
    io.run_to_end(io.start(sliding_word_count_stream(stream, size, slide), sink, checkpoint, "update"))
    return io.latest_totals(spark, sink, ["window_start", "window_end", "word"])


# ----- JDBC sink -------------------------------------------------------------------------------

def jdbc_batch_writer(url: str, table: str, transform, properties: dict | None = None):
    """``foreachBatch`` function appending each batch's rows to a JDBC table, tagged by batch.

    A replayed batch first deletes its own earlier rows, so every batch appears once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = transform(batch, batch_id).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _delete_batch(spark, url, table, int(batch_id), properties or {})
        out.write.mode("append").option("batchsize", 1000).jdbc(url, table, properties=properties or {})

    return handle


def _delete_batch(spark: SparkSession, url: str, table: str, batch_id: int, properties: dict) -> None:
    """Delete the rows of one batch. A table that does not exist yet has none; any other error is raised."""
    jvm = spark.sparkContext._jvm
    login = jvm.java.util.Properties()
    for key, value in properties.items():
        login.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        schema, _, name = table.rpartition(".")
        found = conn.getMetaData().getTables(None, schema or None, None, None)
        while found.next():
            if found.getString("TABLE_NAME").lower() == name.strip('"`').lower():
                quote = conn.getMetaData().getIdentifierQuoteString().strip()  # Spark creates its columns quoted
                conn.createStatement().executeUpdate(f"DELETE FROM {table} WHERE {quote}batch_id{quote} = {batch_id}")
                break
    finally:
        conn.close()


def batch_word_values(batch: DataFrame, batch_id: int) -> DataFrame:
    return per_batch_word_counts(batch, batch_id).select("word", F.col("count").cast("int").alias("value"))


def run_word_counts_to_jdbc(spark: SparkSession, source_dir: str, url: str, table: str, checkpoint: str) -> DataFrame:
    stream = io.file_stream(spark, source_dir, TEXT_LINE_SCHEMA, max_files_per_trigger=1)
    q = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(jdbc_batch_writer(url, table, batch_word_values))
        .trigger(availableNow=True)
        .start()
    )
    io.run_to_end(q)
    return spark.read.jdbc(url, table).select("batch_id", "word", "value")


# ----- filters, running totals, collector bodies, preview, publishing ----------------------------

def blacklist_filter_stream(visits: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Visit lines whose name (text after the first ``_``) is not blacklisted; others pass unchanged."""
    cut = F.instr(F.col("line"), "_")
    named = visits.withColumn("name", F.when(cut > 0, F.substr(F.col("line"), cut + 1)))
    listed, _ = broadcast_if_small(blacklist.select(F.col("name").alias("_bl")).distinct(), 1_000_000)
    return named.join(listed, named["name"] == listed["_bl"], "left_anti").select("line", "arrived_at")


def run_blacklist_filter(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, blacklist: list[str] | None = None) -> DataFrame:
    names = spark.createDataFrame([(n,) for n in (DEFAULT_BLACKLIST if blacklist is None else blacklist)], "name string")
    stream = io.file_stream(spark, source_dir, VISIT_LINE_SCHEMA)
    io.run_to_end(io.start(blacklist_filter_stream(stream, names), sink, checkpoint, "append"))
    return io.read_batches(spark, sink).drop("batch_id")


def running_units_stream(brand_lines: DataFrame) -> DataFrame:
    """Global running total of units over valid ``brand units`` lines."""
    toks = split_tokens(F.col("line"), " ")
    units = F.when(F.get(toks, 1).rlike(r"^[+-]?[0-9]+$"), F.get(toks, 1).try_cast("long"))
    valid = brand_lines.select(units.alias("units")).filter(F.col("units").isNotNull())
    return valid.agg(F.sum("units").alias("total_units"), F.count("*").alias("lines"))


def run_running_units(spark: SparkSession, source_dir: str, sink: str, checkpoint: str) -> DataFrame:
    stream = io.file_stream(spark, source_dir, BRAND_LINE_SCHEMA)
    io.run_to_end(io.start(running_units_stream(stream), sink, checkpoint, "complete"))
    return io.last_batch(spark, sink)


def collector_word_count_stream(messages: DataFrame, body_col: str = "line") -> DataFrame:
    """Message bodies trimmed to text, split on single spaces, counted over the stream."""
    body = strip_whitespace(F.col(body_col).cast("string"))
    return messages.select(F.explode(split_tokens(body, " ")).alias("word")).groupBy("word").agg(F.count("*").alias("count"))


def run_collector_word_count(spark: SparkSession, source_dir: str, sink: str, checkpoint: str) -> DataFrame:
    stream = io.file_stream(spark, source_dir, APP_LINE_SCHEMA)
    io.run_to_end(io.start(collector_word_count_stream(stream), sink, checkpoint, "update"))
    return io.latest_totals(spark, sink, ["word"])


def preview(df: DataFrame, name: str, num_rows: int = 20, to_memory: bool = False):
    """Show each batch's result: on the console for operators, or in a memory table for tests."""
    writer = df.writeStream.outputMode("update" if df.isStreaming and _has_aggregate(df) else "append")
    if to_memory:
        writer = writer.format("memory").queryName(name)
    else:
        writer = writer.format("console").option("numRows", num_rows).option("truncate", "false")
    return writer.trigger(availableNow=True).start()


def _has_aggregate(df: DataFrame) -> bool:
    return "Aggregate" in df._jdf.queryExecution().logical().toString()


def queue_messages(rows: DataFrame, key_col: str, topic: str | None = None) -> DataFrame:
    """Rows as keyed string messages (``key``, ``value`` as JSON text) for a message-queue sink."""
    out = rows.select(F.col(key_col).cast("string").alias("key"), F.to_json(F.struct(*rows.columns)).alias("value"))
    return out.withColumn("topic", F.lit(topic)) if topic else out


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str, checkpoint: str | None = None):
    """Publish messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    if messages.isStreaming:
        return (
            messages.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start()
        )
    messages.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
    return None
