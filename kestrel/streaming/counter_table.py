"""A keyed table of running totals that a stream writes and a dashboard reads, partitioned by day.

Every day has two slots. A batch writes a day's totals, old and new, to the slot that does not
hold the newest version, and readers take the slot of the latest batch. So a batch rewrites only
the days it touches, never replaces what it reads, and leaves at most one old copy of a day.
A batch that is repeated after a failure starts from the version before it and writes the same
totals again; days that it had not reached keep their older version until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

SLOT, BATCH = "slot", "batch_id"


def create(spark: SparkSession, path: str, schema: StructType, part: str = "day") -> None:
    """Make sure that a table of totals with the columns of ``schema`` lies at ``path``."""
    empty = spark.createDataFrame([], schema).withColumns({BATCH: F.lit(0).cast("long"), SLOT: F.lit(0)})
    empty.write.mode("append").partitionBy(part, SLOT).parquet(path)


def _versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    columns = StructType(list(schema.fields)).add(BATCH, LongType()).add(SLOT, "integer")
    return spark.read.schema(columns).parquet(path)


def merge_totals(totals: DataFrame, batch_id: int, path: str, keys: list[str], part: str = "day") -> None:
    """Put a batch's ``totals`` into the table at ``path``: new keys are added, known ones take the new values.

    Totals are absolute, as a stream in update mode gives them, one row for each of ``keys``.
    """
    spark = totals.sparkSession
    totals = totals.persist()
    try:
        days = [r[0] for r in totals.select(part).distinct().collect()]  # a batch touches few days
        if not days:
            return
        before = _versions(spark, path, totals.schema).where(F.col(part).isin(days) & (F.col(BATCH) < batch_id))
        newest = {r[part]: r for r in before.groupBy(part).agg(F.max_by(SLOT, BATCH).alias(SLOT), F.max(BATCH).alias(BATCH)).collect()}
        merged = totals.withColumn(SLOT, F.lit(0))
        if newest:  # go on from the newest slot of each day
            slots = spark.createDataFrame([(d, newest[d][SLOT], newest[d][BATCH]) for d in newest], StructType(
                [totals.schema[part]]).add(SLOT, "integer").add(BATCH, LongType()))
            kept = before.join(F.broadcast(slots), [part, SLOT, BATCH]).join(totals.select(keys), keys, "left_anti").select(totals.columns)
            free = F.broadcast(slots.select(part, (1 - F.col(SLOT)).alias(SLOT)))
            merged = kept.unionByName(totals).join(free, part, "left").withColumn(SLOT, F.coalesce(SLOT, F.lit(0)))
        merged = merged.withColumn(BATCH, F.lit(batch_id).cast("long"))
        merged.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part, SLOT).parquet(path)
    finally:
        totals.unpersist()


def read_totals(spark: SparkSession, path: str, schema: StructType, part: str = "day", only: object = None) -> DataFrame:
    """The latest totals, of all days or only of the day ``only``, whose files alone are then read."""
    rows = _versions(spark, path, schema)
    if only is not None:
        rows = rows.where(F.col(part) == F.lit(only))
    latest = rows.groupBy(part).agg(F.max(BATCH).alias(BATCH))
    return rows.join(F.broadcast(latest), [part, BATCH]).select(schema.names)
