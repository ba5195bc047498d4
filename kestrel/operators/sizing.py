"""Size checks that guard broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text of the rows of a broadcast side, written as JSON.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows and ``max_bytes``.

    The check reads no more than ``max_rows + 1`` rows and keeps none of them. Above either
    bound the caller gets the plain DataFrame back and must use a shuffle join.
    """
    width = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    small = rows <= max_rows and size <= max_bytes
    return (F.broadcast(df) if small else df), small
