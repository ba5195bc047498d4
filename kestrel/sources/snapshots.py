"""Versioned snapshots of keyed tables on plain Parquet.

Without a transactional table format, a mutation never rewrites the files it reads: each
new state of a keyed table is written to the next ``v=<n>`` folder under the table's
root, and readers open the highest complete version (one holding Spark's ``_SUCCESS``
marker). Older versions stay readable until an operator removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def write_snapshot(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns its number.

    The write fails rather than replace anything if that version folder already exists
    (a concurrent writer), so a snapshot is never overwritten.
    """
    existing = versions(spark, root)
    version = (existing[-1] + 1) if existing else 1
    df.write.mode("error").parquet(f"{root.rstrip('/')}/v={version}")
    return version


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The given version of the table at ``root`` (default: the latest complete one)."""
    if version is None:
        existing = versions(spark, root)
        if not existing:
            raise FileNotFoundError(f"no snapshot under {root}")
        version = existing[-1]
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}")
