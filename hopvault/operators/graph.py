"""Connected components by star contraction.

Links are kept as (node, lower node). A round first hangs every higher
neighbour of a node on the node's lowest neighbour, then does the same with
the lower neighbours, so paths fold together and the number of rounds grows
with the logarithm of their length, whatever the order of the ids. A node's
neighbours are never gathered: their minimum is aggregated before the shuffle
and joined back, and adaptive execution splits the joins of hot nodes. Each
round's links are checkpointed, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopvault.lake import materialize


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable through undirected links.

    Only nodes linked to another node are listed. Null ends are ignored.
    """
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    edges = materialize(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        hung = both.join(least, "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        lower = hung.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(lower.unionByName(least.select("high", F.col("least").alias("low"))).distinct())


def connected_components(edges: DataFrame, node: str = "id", key: str = "key") -> DataFrame:
    """(node, component): nodes are linked when they share a key, transitively;
    every node with at least one key is listed with its smallest linked node."""
    edges = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).dropna()
    lowest = edges.groupBy("key").agg(F.min("node").alias("lowest"))
    links = edges.join(lowest, "key").select("node", "lowest")
    found = link_components(links, "node", "lowest")
    return (
        edges.select("node").distinct().join(found, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
    )
