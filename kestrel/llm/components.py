"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for each node of ``links(a, b)``; nodes of a component share a root.

    Each pass maps every node to the least of itself and its neighbours and redraws the
    links between those, which at least halves a component's nodes on average. Nodes are
    compared after an XOR with a new random number in each pass, so no numbering of the
    nodes makes the passes many. The minimum combines before the shuffle, so a node with
    very many links is no burden to one task. Links and mappings are tables in the shared
    folder; nothing is collected.

    Nodes are longs. Null ends are ignored; an empty table gives an empty result.
    """
    rng = random.Random(7)
    links = stored(links.where("a is not null and b is not null").select("a", "b"), "links")
    roots = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                   .withColumn("root", F.col("node")), "roots")
    while not links.where("a <> b").isEmpty():
        mask = F.lit(rng.getrandbits(63))
        both = links.union(links.select("b", "a"))
        least = stored(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.least(F.col("a").bitwiseXOR(mask), F.col("b").bitwiseXOR(mask))).alias("to"))
            .withColumn("to", F.col("to").bitwiseXOR(mask)),
            "least",
        )
        to_a, to_b = (least.select(F.col("node").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab")
        moved = links.join(to_a, "a").join(to_b, "b").where("to_a <> to_b")
        roots = stored(
            roots.join(least.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root")),
            "roots",
        )
        links = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                       "links")
    return roots
