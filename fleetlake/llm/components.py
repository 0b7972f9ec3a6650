"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored


def _toward_smallest(pairs: DataFrame, with_self: bool) -> DataFrame:
    """Link each neighbour ``v`` of ``u`` to the smallest node ``u`` knows."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    if with_self:  # u itself may be the smallest; only larger neighbours move
        smallest = smallest.select("u", F.least("u", "m").alias("m"))
        moved = pairs.join(smallest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:  # pairs hold smaller neighbours only; u moves along with them
        moved = pairs.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node other than the roots; the root is the smallest node.

    ``links`` has two columns of nodes, in any order and with repeats; nulls and
    links of a node to itself have no effect. Alternates two star operations:
    larger neighbours are re-linked to the smallest known node, then smaller
    ones, which needs a number of passes logarithmic in the longest chain. Each
    pass writes its links to the shared folder, so a lost executor costs one pass.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links"
    )
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = _toward_smallest(both, with_self=True)
        downward = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        edges = stored(_toward_smallest(downward, with_self=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
