"""Mixing of document sources to target weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import WORD, documents, free_name, small_side, stored

# Documents of a source are dealt into this many blocks, which are permuted as wholes.
BLOCKS = 1024


def _bisect(stats: DataFrame, excess, steps: int = 40, at_once: int = 4) -> float:
    """Root in [0, 1] of a function that falls with the exponent, by bisection.

    ``excess(a)`` is a column that aggregates ``stats`` to the function's value at exponent
    ``a``. The midpoints of ``at_once`` bisection steps are evaluated in one pass. If the
    function is positive even at 1, the result is 1; if it is nowhere positive, 0.
    """
    low, high = 0.0, 1.0
    for _ in range(steps // at_once):
        parts = 2**at_once
        grid = [low + (high - low) * i / parts for i in range(parts + 1)]
        values = stats.agg(*[excess(a).alias(f"v{i}") for i, a in enumerate(grid)]).first()
        above = sum(1 for v in values if v is not None and v > 0)  # a falling function: these come first
        if above == 0:
            return grid[0]
        if above > parts:
            return grid[-1]
        low, high = grid[above - 1], grid[above]
    return high


def temperature(shares: DataFrame, target_entropy: float | None, max_repeats: float | None) -> float:
    """The exponent for ``shares(share)`` that meets the targets, between 0 (even) and 1 (as found).

    Weights are the shares raised to the exponent, then normalised. ``target_entropy`` is the
    least evenness wanted, as a part of the entropy of equal weights. ``max_repeats`` bounds how
    often the most repeated source may be passed through for each pass through the least
    repeated one; where both cannot be met, the limit on repetition holds.
    """
    p = F.col("share")

    def entropy_excess(a: float):
        z, s = F.sum(F.pow(p, F.lit(a))), F.sum(F.pow(p, F.lit(a)) * F.log(p))
        return F.log(z) - F.lit(a) * s / z - F.lit(target_entropy) * F.log(F.count("*"))

    def repeat_excess(a: float):
        return F.pow(F.max(p) / F.min(p), F.lit(1.0 - a)) - F.lit(max_repeats)

    flat_enough = 1.0 if target_entropy is None else _bisect(shares, entropy_excess)
    repeats_enough = 0.0 if max_repeats is None else _bisect(shares, repeat_excess)
    return max(flat_enough, repeats_enough)


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = 0.95,
    max_repeats: float | None = 2.0,
    budget_words: int | None = None,
    seed: int = 17,
    blocks: int = BLOCKS,
) -> DataFrame:
    """``docs`` mixed to temperature weights: one row for each pass that uses a document.

    Each source's share of all words is raised to an exponent, found by bisection (see
    ``temperature``), and normalised to the source's weight. Its weight times the budget is
    its quota of words. A quota is realised in whole passes over the source and one partial
    pass: the source's documents are dealt into ``blocks`` by hash, the blocks are put in a
    random order, and blocks, then documents of the last block, are taken until the quota is
    reached; it is missed by less than one document. Without ``budget_words`` the budget is
    the smallest at which every document is used at least once.

    Added columns: ``epoch`` (the pass, from 1) and ``mix_order`` (a random number; sorting by
    it gives the mixed order). A null source is a source of its own. Documents without words
    use up no quota and come once in each pass. Repeated rows are drawn together. An empty
    table gives an empty result. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("epoch", "mix_order")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64("doc_id", F.lit(seed), F.xxhash64("text"))
    sizes = stored(docs.select(
        F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("unnamed"), words.alias("words"),
        draw.alias("draw")), "document-sizes")
    keys = ["source", "unnamed"]
    # The order of blocks is itself a hash, so it needs no list of blocks to be applied to a document.
    block = F.xxhash64(F.pmod("draw", F.lit(blocks)), F.lit(seed), *keys)
    by_block = stored(sizes.groupBy(*keys, block.alias("block")).agg(F.sum("words").alias("words")), "block-sizes")
    totals = stored(by_block.groupBy(*keys).agg(F.sum("words").alias("words")), "source-sizes")
    all_words = totals.agg(F.sum("words")).first()[0] or 0
    shares = stored(totals.where("words > 0").withColumn("share", F.col("words") / F.lit(float(max(all_words, 1)))), "shares")

    a = temperature(shares, target_entropy, max_repeats)
    norm, largest = shares.agg(F.sum(F.pow("share", F.lit(a))), F.max("share")).first()
    # At this budget the source with the largest share is passed through exactly once.
    budget = float(budget_words) if budget_words is not None else all_words * (norm or 1.0) * (largest or 1.0) ** (1.0 - a)
    passes = F.round(F.pow("share", F.lit(a - 1.0)) * F.lit(budget / max(all_words, 1) / (norm or 1.0)), 9)
    quotas = shares.select(*keys, F.floor(passes).alias("full"), (F.col("words") * (passes - F.floor(passes))).alias("rest"))

    # The block in which the partial pass ends, and what it still takes from there.
    order = Window.partitionBy(*keys).orderBy("block")
    ends = (
        by_block.join(quotas, keys).withColumn("upto", F.sum("words").over(order))
        .where("upto >= rest and upto - words < rest and rest > 0")
        .select(*keys, F.col("block").alias("last_block"), (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))
    )
    ends = stored(ends, "last-blocks")
    inside = (
        sizes.withColumn("block", block).join(small_side(ends, 256), keys).where("block = last_block")
        .withColumn("upto", F.sum("words").over(Window.partitionBy(*keys).orderBy("draw")))
        .where("upto - words < left").groupBy(*keys).agg(F.max("draw").alias("last_draw"))
    )
    plan = stored(
        totals.select(*keys).join(quotas, keys, "left").join(ends, keys, "left").join(inside, keys, "left")
        .select(*keys, F.coalesce("full", F.lit(1)).alias("full"), "last_block", "last_draw"), "mixing-plan")

    p = free_name(docs, "plan")
    plan = plan.select(F.struct("*").alias(p))
    mine = F.coalesce("source", F.lit(""))
    at = F.xxhash64(F.pmod(draw, F.lit(blocks)), F.lit(seed), mine, F.col("source").isNull())
    partial = (at < F.col(f"{p}.last_block")) | ((at == F.col(f"{p}.last_block")) & (draw <= F.col(f"{p}.last_draw")))
    times = F.col(f"{p}.full").cast("int") + F.coalesce(partial, F.lit(False)).cast("int")
    return (
        docs.join(small_side(plan, 256), (mine == F.col(f"{p}.source")) & (F.col("source").isNull() == F.col(f"{p}.unnamed")))
        .where(times > 0)
        .select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(1), times)).alias("epoch"),
                draw.alias("mix_order"))
        .withColumn("mix_order", F.xxhash64("mix_order", "epoch"))
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed order of all documents: which document is used in which pass, and where."""
    return mix_sources(documents(spark, tables_dir)).select("doc_id", "source", "epoch", "mix_order")
