"""Streaming sources and replay-safe sinks.

Sinks write through ``foreachBatch`` into a Parquet table partitioned by ``batch_id``,
replacing that batch's folder on every write. A batch that is re-run after a failure
(at-least-once delivery) therefore replaces its own earlier output instead of adding a
second copy, which makes the table exactly-once in effect.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import shared_dir


# Files that arrive late are read however old their timestamps are.
MAX_FILE_AGE = "36500d"
# What a batch takes in at most where results don't depend on the batches: many small files, or one large one.
TRIGGER_BYTES = 256 << 20


def file_stream(
    spark: SparkSession, path: str, schema: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files of a folder (or glob) as a stream, oldest first, each file read once.

    A batch takes up to ``max_files_per_trigger`` files, by default as many as ``TRIGGER_BYTES``
    hold: every batch has a fixed cost, so their number should follow the data, not the files.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", TRIGGER_BYTES)
    return reader.load(path)


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of new text files, with the file each line came from."""
    reader = spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"))


def one_task(batch: DataFrame) -> DataFrame:
    """A batch that one task reads anyway, marked as such, so that grouping it shuffles nothing and gives one file."""
    return batch.coalesce(1) if batch.rdd.getNumPartitions() == 1 else batch


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing an earlier attempt of it."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                 write: Callable[[DataFrame, int, str], None] = write_batch, number: Callable[[int], int] = int):
    """A ``foreachBatch`` function that stores each (optionally transformed) batch with ``write``.

    ``number`` turns the stream's own batch numbers into ids, for a sink that several streams share.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_id = number(batch_id)
        out = transform(one_task(batch), batch_id) if transform else batch
        write(out, batch_id, path)

    return handle


def start(
    df: DataFrame,
    sink_path: str,
    checkpoint: str,
    output_mode: str = "update",
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    write: Callable[[DataFrame, int, str], None] = write_batch,
    number: Callable[[int], int] = int,
) -> StreamingQuery:
    """Start ``df`` into a Parquet sink (batch-partitioned by default) with checkpointed progress and state."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer(sink_path, transform, write, number)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def latest_totals(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Final value per key from a sink of running totals: the row of the latest batch."""
    rows = read_batches(spark, path)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def last_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the latest batch of a sink (complete-mode output)."""
    rows = read_batches(spark, path)
    top = rows.agg(F.max("batch_id")).first()[0]
    return rows.filter(F.col("batch_id") == F.lit(top)).drop("batch_id")


def run_to_end(query: StreamingQuery, timeout_s: int = 3600) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure.

    A query still running after ``timeout_s`` is stopped and reported as an error: its
    output so far is not the final result. Its checkpoint lets a later run go on from there.
    """
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream did not reach the end of its input within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh ``(sink, checkpoint)`` folders under the shared checkpoint root."""
    root = shared_dir(spark, f"stream-{name}")
    return os.path.join(root, "sink"), os.path.join(root, "checkpoint")


def kafka_stream(spark: SparkSession, brokers: str, topics: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to Kafka topics: key and value as text, with topic, partition and offset.

    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket (for demonstrations; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load().select(
        F.col("value").alias("line")
    )
