"""Reading the raw input tables of a deployment folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, stored as Parquet under ``tables_dir``, as its files are now."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
