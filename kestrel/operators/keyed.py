"""Keyed-table maintenance as set operations on a table and a table of changes.

A keyed table is an ordinary DataFrame with a unique key column. Each mutation takes
the current snapshot plus a DataFrame of changes and returns the next snapshot; the
caller writes it as a new table version (never over the files being read).

Every operator is built from aggregations keyed by the table key, which Spark combines
map-side, so a key holding a large share of the changes never gathers its rows into a
single task. Joins are between one-row-per-key summaries and the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (nulls smallest), then in ``fields``."""
    ranked = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in fields]))
    return df.groupBy(key).agg(ranked.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in fields])


def upsert(base: DataFrame, changes: DataFrame, key: str, seq: str, fields: list[str], version: str = "version") -> DataFrame:
    """Insert or replace whole rows: per key the change with the highest ``seq`` wins.

    ``version`` becomes the base version (0 for a new key) plus the number of changes.
    """
    last = changes.groupBy(key).agg(
        F.max_by(F.struct(*fields), F.col(seq)).alias("_c"), F.count("*").alias("_n")
    )
    b = base.select(key, *[F.col(c).alias(f"_b_{c}") for c in fields], F.col(version).alias("_b_version"))
    joined = b.join(last, key, "full_outer")
    has_change = F.col("_n").isNotNull()
    out = [F.when(has_change, F.col(f"_c.{c}")).otherwise(F.col(f"_b_{c}")).alias(c) for c in fields]
    new_version = (F.coalesce("_b_version", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long")
    return joined.select(key, *out, new_version.alias(version))


def _supplied_aggs(seq: str, fields: list[str]) -> list[Column]:
    aggs = []
    for c in fields:
        supplied_seq = F.when(F.col(c).isNotNull(), F.col(seq))
        aggs.append(F.max_by(F.col(c), supplied_seq).alias(f"_p_{c}"))
        aggs.append(F.max(supplied_seq).alias(f"_s_{c}"))
    return aggs


def last_supplied(changes: DataFrame, key: str, seq: str, fields: list[str]) -> DataFrame:
    """Per key and field, the last non-null value in ``seq`` order and its ``seq``."""
    return changes.groupBy(key).agg(*_supplied_aggs(seq, fields))


def patch(base: DataFrame, changes: DataFrame, key: str, seq: str, fields: list[str], insert_missing: bool = False) -> DataFrame:
    """Overwrite only the supplied (non-null) fields, in ``seq`` order.

    Keys absent from ``base`` are ignored, or inserted with their supplied fields when
    ``insert_missing`` is set.
    """
    p = last_supplied(changes, key, seq, fields)
    b = base.select(key, *[F.col(c).alias(f"_b_{c}") for c in fields])
    joined = b.join(p, key, "full_outer" if insert_missing else "left")
    out = [F.coalesce(F.col(f"_p_{c}"), F.col(f"_b_{c}")).alias(c) for c in fields]
    return joined.select(key, *out)


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    seq: str,
    fields: list[str],
    op: str = "op",
    ops: dict[str, str] | None = None,
) -> DataFrame:
    """Apply a mixed feed of ``index``, ``update``, ``upsert`` and ``delete`` changes.

    Per key, in ``seq`` order: index sets the whole row, update overwrites supplied fields
    of an existing row (ignored otherwise), upsert does the same but creates a missing row
    from its supplied fields, delete removes the row. The result equals applying the
    changes one by one. Only the last index or delete of a key matters for what follows
    it, so the feed reduces to a per-key summary of that "reset" and of the later
    patches, all computed with map-side combinable aggregates.
    """
    names = {"index": "index", "update": "update", "upsert": "upsert", "delete": "delete", **(ops or {})}
    is_reset = F.col(op).isin(names["index"], names["delete"])
    reset_seq = F.when(is_reset, F.col(seq))
    resets = changes.groupBy(key).agg(
        F.max(reset_seq).alias("_reset_seq"),
        F.max_by(F.col(op), reset_seq).alias("_reset_op"),
        F.max_by(F.struct(*fields), F.when(F.col(op) == names["index"], F.col(seq))).alias("_idx"),
    )
    patches = changes.filter(F.col(op).isin(names["update"], names["upsert"]))
    after = patches.join(resets.select(key, "_reset_seq"), key, "left").filter(
        F.col("_reset_seq").isNull() | (F.col(seq) > F.col("_reset_seq"))
    )
    p = after.groupBy(key).agg(
        *_supplied_aggs(seq, fields), F.min(F.when(F.col(op) == names["upsert"], F.col(seq))).alias("_first_upsert")
    )
    b = base.select(key, *[F.col(c).alias(f"_b_{c}") for c in fields]).withColumn("_in_base", F.lit(True))
    joined = b.join(resets, key, "full_outer").join(p, key, "full_outer")

    reset_op = F.col("_reset_op")
    exists_before = (reset_op == names["index"]) | (reset_op.isNull() & F.col("_in_base").isNotNull())
    exists_before = F.coalesce(exists_before, F.lit(False))
    inserted = ~exists_before & F.col("_first_upsert").isNotNull()
    out = []
    for c in fields:
        before = F.when(reset_op == names["index"], F.col(f"_idx.{c}")).otherwise(F.col(f"_b_{c}"))
        after_insert = F.when(F.col(f"_s_{c}") >= F.col("_first_upsert"), F.col(f"_p_{c}"))
        out.append(F.when(exists_before, F.coalesce(F.col(f"_p_{c}"), before)).otherwise(after_insert).alias(c))
    return joined.filter(exists_before | inserted).select(key, *out)


def delete_keys(base: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not listed in ``keys``."""
    return base.join(keys.select(key).filter(F.col(key).isNotNull()), key, "left_anti")


def delete_where(base: DataFrame, pred: Column) -> DataFrame:
    """Rows for which ``pred`` is not true (an unknown predicate deletes nothing)."""
    return base.filter(~F.coalesce(pred, F.lit(False)))


def update_where(base: DataFrame, pred: Column, updates: dict[str, Column]) -> DataFrame:
    """Apply ``updates`` (column -> expression) to rows where ``pred`` is true."""
    hit = F.coalesce(pred, F.lit(False))
    return base.select(*[F.when(hit, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c) for c in base.columns])


def get_keys(base: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is listed; listed keys absent from ``base`` give nothing."""
    return base.join(keys.select(key), key, "left_semi")


def cells(base: DataFrame, key: str, fields: list[str], field_col: str = "field", value_col: str = "value") -> DataFrame:
    """Flatten ``fields`` to ``(key, field, value)`` cells, skipping null values."""
    long = base.select(key, *[F.col(c).cast("string") for c in fields]).unpivot(key, fields, field_col, value_col)
    return long.filter(F.col(value_col).isNotNull())


def increment(counters: DataFrame, deltas: DataFrame, key: str, value: str = "count", delta: str = "delta") -> DataFrame:
    """Add summed deltas to counters; a missing counter starts at 0."""
    summed = deltas.groupBy(key).agg(F.sum(delta).alias("_d"))
    return counters.select(key, value).join(summed, key, "full_outer").select(
        key, (F.coalesce(F.col(value), F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("long").alias(value)
    )
