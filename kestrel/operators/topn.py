"""Ranking operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.sizing import broadcast_if_small


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str) -> DataFrame:
    """First ``n`` rows of each group in ``order``, numbered 1..n without ties.

    ``row_number() <= n`` is planned with a partial ``WindowGroupLimit`` before the
    shuffle, so each map task forwards at most ``n`` rows per group and a hot group
    cannot overload the task that ranks it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def dense_rank_by_count(df: DataFrame, group: str, count_col: str, rank_col: str) -> DataFrame:
    """Dense rank of ``count_col`` (descending) within ``group``, ties sharing a rank.

    Ranking the distinct count values instead of the rows keeps the ranking window small:
    there are at most about sqrt(2 * total) distinct counts however many values are
    ranked. The ranked counts are joined back, broadcast when provably small.
    """
    levels = df.select(group, count_col).distinct()
    ranked = levels.withColumn(
        rank_col, F.dense_rank().over(Window.partitionBy(group).orderBy(F.desc(count_col))).cast("int")
    )
    small, _ = broadcast_if_small(ranked, 2_000_000)
    return df.join(small, [group, count_col], "inner")
