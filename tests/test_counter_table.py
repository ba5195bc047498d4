"""The keyed table of running totals: merged by day, unmoved by repeated batches, whole after a failure."""

from __future__ import annotations

import os

from pyspark.sql.types import StructType

from kestrel.streaming import counter_table

SCHEMA = StructType().add("row_key", "string").add("day", "integer").add("count", "long")


def files(path: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_batches_are_merged_by_day(spark, tmp_out):
    path = os.path.join(tmp_out, "totals")

    def merge(batch_id: int, *rows: tuple) -> None:
        counter_table.merge_totals(spark.createDataFrame(rows, SCHEMA), batch_id, path, ["row_key"])

    def read(only=None) -> dict:
        return {r.row_key: r["count"] for r in counter_table.read_totals(spark, path, SCHEMA, only=only).collect()}

    counter_table.create(spark, path, SCHEMA)
    assert read() == {}
    merge(0, ("1_a", 1, 5), ("1_b", 1, 1), ("2_a", 2, 7))
    merge(1, ("1_a", 1, 6), ("3_a", 3, 1))
    assert read() == {"1_a": 6, "1_b": 1, "2_a": 7, "3_a": 1}
    second_day = files(f"{path}/day=2")

    merge(2, ("1_b", 1, 2), ("1_c", 1, 1))
    whole = read()
    merge(2, ("1_b", 1, 2), ("1_c", 1, 1))  # the batch is repeated after a failure
    assert read() == whole == {"1_a": 6, "1_b": 2, "1_c": 1, "2_a": 7, "3_a": 1}
    merge(3)
    assert read() == whole and files(f"{path}/day=2") == second_day and read(only=1) == {"1_a": 6, "1_b": 2, "1_c": 1}
    assert len(os.listdir(f"{path}/day=1")) == 2  # the newest version and the one before

    # A batch that failed when only one of its days was written: the other one catches up.
    merge(4, ("1_a", 1, 9))
    merge(4, ("1_a", 1, 9), ("2_a", 2, 8))
    assert read() == whole | {"1_a": 9, "2_a": 8}
    assert "day=2" in " ".join(counter_table.read_totals(spark, path, SCHEMA, only=2).inputFiles())
