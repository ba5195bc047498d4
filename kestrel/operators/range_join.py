"""Range (interval) joins expressed as equi-joins on buckets.

A bare ``key BETWEEN start AND end`` join has no equality key, so Spark can only run it
as a broadcast nested-loop or cartesian join. Splitting every interval into the
fixed-width buckets it covers gives an equi-key (the bucket) that a hash join can use;
the ``BETWEEN`` stays as a residual test on the few intervals sharing a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.sizing import broadcast_if_small

BUCKET_COL = "_rj_bucket"
SALT_COL = "_rj_salt"


def explode_buckets(ranges: DataFrame, start: str, end: str, bucket_bits: int = 16) -> DataFrame:
    """One row per (interval, bucket it touches); the bucket is ``value >> bucket_bits``."""
    return ranges.withColumn(
        BUCKET_COL,
        F.explode(F.sequence(F.shiftright(F.col(start), bucket_bits), F.shiftright(F.col(end), bucket_bits))),
    )


def range_left_join(
    left: DataFrame,
    key: str,
    ranges: DataFrame,
    start: str,
    end: str,
    bucket_bits: int = 16,
    max_broadcast_rows: int = 2_000_000,
    salt_buckets: int = 32,
) -> DataFrame:
    """Left join each ``left`` row to the interval of ``ranges`` holding ``left[key]``.

    ``ranges`` must not overlap (each key meets at most one interval), so the output has
    exactly one row per input row. Column names of the two sides must be distinct.

    The bucketed interval table is broadcast when its row count is within
    ``max_broadcast_rows``; otherwise both sides shuffle on the bucket, and the left side
    is spread over ``salt_buckets`` salts (the interval side is replicated per salt) so a
    hot key, such as one very busy address, cannot pile into a single task.
    """
    buckets = explode_buckets(ranges, start, end, bucket_bits)
    probe = left.withColumn(BUCKET_COL, F.shiftright(F.col(key), bucket_bits))
    small, is_broadcast = broadcast_if_small(buckets, max_broadcast_rows)
    if is_broadcast:
        cond = (probe[BUCKET_COL] == small[BUCKET_COL]) & probe[key].between(small[start], small[end])
        joined = probe.join(small, cond, "left")
        return joined.drop(probe[BUCKET_COL]).drop(small[BUCKET_COL])

    # Deterministic salt from the row's own content: a retried task recomputes the same salt.
    # Rows without a key match nothing; buckets of their own keep them from meeting in one task.
    unkeyed = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(1 << 20))
    probe = probe.withColumn(BUCKET_COL, F.coalesce(BUCKET_COL, unkeyed))
    probe = probe.withColumn(SALT_COL, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets)))
    salted = buckets.withColumn(SALT_COL, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = (
        (probe[BUCKET_COL] == salted[BUCKET_COL])
        & (probe[SALT_COL] == salted[SALT_COL])
        & probe[key].between(salted[start], salted[end])
    )
    joined = probe.join(salted, cond, "left")
    return (
        joined.drop(probe[BUCKET_COL]).drop(salted[BUCKET_COL]).drop(probe[SALT_COL]).drop(salted[SALT_COL])
    )
