"""Connected components of a distributed graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: the smallest node it can reach.

    ``links`` holds pairs ``a, b`` of long ids, in any order and with repeats. Each pass
    hangs the neighbours of a node on its smallest neighbour, first those above the node,
    then those below, until only stars remain; the number of passes grows with the
    logarithm of the longest chain. Every pass is checkpointed.
    """
    edges = materialize(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    seen = None
    while (now := _signature(edges)) != seen:
        seen = now
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), "least")
        below = large.distinct().toDF("node", "near")
        least = below.groupBy("node").agg(F.min("near").alias("least"))
        hung = below.join(least, "node").where("near <> least").select("near", "least")
        edges = materialize(hung.union(least).distinct().toDF("node", "root"))
    return edges.union(edges.select("root", "root").distinct())


def _signature(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
