"""Helpers shared by the corpus operators: stored intermediates, size-checked joins, bounded query sets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kestrel.session import shared_dir

# A side of a join is broadcast only up to this many bytes.
BROADCAST_BYTES = 32 * 1024 * 1024

# ASCII white space: space and \t \n \v \f \r. ``bytes.split`` and ``bytes.strip`` use the same set.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later jobs then start from files that survive the loss of an executor, instead of
    repeating the work that made them.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, marked for broadcast if its counted rows of ``row_bytes`` each stay below ``limit``.

    Pass a stored table: its count comes from the file footers. Above the limit the join
    is left to shuffle, where adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def blocks_of(df: DataFrame, size: Column, max_bytes: int) -> Iterator[list[Row]]:
    """The rows of a query set in blocks of about ``max_bytes``, so that each fits in every task."""
    total = df.agg(F.sum(size)).first()[0] or 0
    n = max(1, math.ceil(total / max_bytes))
    block = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    for i in range(n):
        yield (df.where(block == i) if n > 1 else df).collect()


def text_udf(of_text: Callable[[bytes], object], arrow_type: pa.DataType, spark_type: str):
    """An Arrow UDF that applies ``of_text`` to the UTF-8 bytes of each text; null counts as empty.

    It is marked as not deterministic, which keeps Spark from copying it into filters and
    running it twice.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.array((of_text(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in texts.cast(pa.binary())),
                        arrow_type)

    # Names are resolved at call time: Spark reads the type hints to pick the kind of UDF.
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, spark_type).asNondeterministic()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
