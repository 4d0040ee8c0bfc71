"""Connected components by alternating stars.

Each round replaces links so that they point from larger to smaller nodes of
the same component, first from each node's larger neighbours, then from its smaller
ones, to the smallest neighbour. Distances shrink by a factor per round, so long chains
need a number of rounds that grows with the logarithm of their length. Links are
checkpointed each round, which keeps the lineage one round long.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planscope.session import checkpoint_dir


def connected(links: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """``(*part, node, component)`` for every node of ``links`` (*part, a, b); ``component`` is its smallest node.

    Graphs of different ``part`` values are independent. Nodes without a link to
    another one are left out.
    """
    part = list(part)
    checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    stars = links.where(a != b).select(*part, F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state = None
    while True:
        size = stars.agg(F.count("*"), F.bit_xor(F.xxhash64(*part, "a", "b"))).first()
        if size == state:
            return stars.select(*part, a.alias("node"), b.alias("component")).unionByName(stars.select(*part, b.alias("node"), b.alias("component")).distinct())
        state = size
        both = stars.unionByName(stars.select(*part, b.alias("a"), a.alias("b")))
        least = both.groupBy(*part, "a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where(b > a).join(least, [*part, "a"]).select(*part, b.alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy(*part, "a").agg(F.min("b").alias("least"))
        small = large.join(least, [*part, "a"]).select(*part, F.when(b == F.col("least"), a).otherwise(b).alias("a"), F.col("least").alias("b"))
        stars = small.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()


def components(edges: DataFrame, part: Sequence[str], node: str, hub: str) -> DataFrame:
    """Per ``(*part, node)``: ``component_id`` (smallest node of its component) and ``component_size``.

    ``edges`` holds ``(*part, node, hub)``; nodes that share a hub (for example
    counties that share a plan) are connected. Each node is linked with the
    smallest one of its hub, so no pairs of a hub's nodes are made.
    """
    part = list(part)
    checkpoint_dir(edges.sparkSession)
    e = edges.select(*part, F.col(node).alias("node"), F.col(hub).alias("hub")).distinct().checkpoint()
    links = e.join(e.groupBy(*part, "hub").agg(F.min("node").alias("b")), [*part, "hub"]).select(*part, F.col("node").alias("a"), "b")
    labels = e.select(*part, "node").distinct().join(connected(links, part), [*part, "node"], "left")
    labels = labels.select(*part, F.col("node").alias(node), F.coalesce("component", "node").alias("component_id"))
    sizes = labels.groupBy(*part, "component_id").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    return labels.join(sizes, [*part, "component_id"]).select(*part, node, "component_id", "component_size")
