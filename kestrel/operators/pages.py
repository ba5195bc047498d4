"""Long lists cut into pages that are stored ready to serve.

Each page is found by its number or by the key that ends the page before. Either way the
reader skips all other pages by the value ranges that Parquet keeps, so the last page costs
what the first one does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

PAGE_SIZE = 20


def _numbered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_row``, its place from 1 by descending ``key``.

    Rows are dealt to tasks by ranges of the key and numbered there; then each range is moved on
    by the sizes of those before it. The ranges are stored first, as they may be drawn
    differently when a lost task is run again.
    """
    spark, path = df.sparkSession, shared_dir(df.sparkSession, "key-ranges")
    df.repartitionByRange(F.desc(key)).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_size"))  # one row a task
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(F.desc(key)))
    return dealt.withColumn("_row", place).join(F.broadcast(before), "_range").withColumn("_row", F.col("_row") + F.col("_before"))


def store_pages(df: DataFrame, key: str, path: str, size: int = PAGE_SIZE) -> None:
    """Store ``df`` by descending ``key``, a unique non-null column, as pages of ``size`` rows.

    Adds ``page`` and ``place``, both from 1, and ``after``, the key that ends the page before
    (null on page 1).
    """
    page, place = F.floor((F.col("_row") - 1) / size) + 1, F.pmod(F.col("_row") - 1, F.lit(size)) + 1
    rows = _numbered(df, key).select(page.cast("long").alias("page"), place.cast("int").alias("place"), *df.columns)
    ends = rows.where(F.col("place") == size).select((F.col("page") + 1).alias("page"), F.col(key).alias("after"))
    rows.join(ends, "page", "left").repartitionByRange("page").sortWithinPartitions("page", "place").write.mode("overwrite").parquet(path)


def page_numbered(spark: SparkSession, path: str, page: int) -> DataFrame:
    return spark.read.parquet(path).where(F.col("page") == page).orderBy("place")


def page_after(spark: SparkSession, path: str, key: str | None) -> DataFrame:
    """The page that follows the one ending with ``key``; the first page for None."""
    return spark.read.parquet(path).where(F.col("after").eqNullSafe(F.lit(key))).orderBy("place")
