"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import checkpoint_dir


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The connected component of every node of an undirected edge table, named by its smallest node.

    Each node points to a smaller or equal node of its component. In every round a
    node, and the node that it points to, take the smallest pointer's pointer among the
    neighbours, then pointers skip a step. The rounds end when no pointer changes and grow
    with the logarithm of the longest chain. Edges with a null end are ignored. Returns
    (node, component).
    """
    checkpoint_dir(edges.sparkSession)
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    both = ends.select(F.col(a).alias("node"), F.col(b).alias("other")).unionByName(
        ends.select(F.col(b).alias("node"), F.col(a).alias("other"))
    )
    both = both.distinct().checkpoint()
    pointers = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("next"))
    changed = True
    while changed:
        skipped = pointers.select(F.col("node").alias("next"), F.col("next").alias("after"))
        pointers = pointers.join(skipped, "next").select("node", "next", "after").checkpoint()
        changed = not pointers.where("after < next").isEmpty()
        near = both.join(pointers.select(F.col("node").alias("other"), "after"), "other")
        least = near.groupBy("node").agg(F.min("after").alias("least"))
        seen = pointers.join(least, "node")
        if not changed:
            changed = not seen.where("least < after").isEmpty()
        if changed:
            hooked = seen.select("node", F.least("after", "least").alias("next"))
            hooked = hooked.unionByName(seen.select(F.col("next").alias("node"), F.col("least").alias("next")))
            pointers = hooked.groupBy("node").agg(F.min("next").alias("next"))
    return pointers.select("node", F.col("next").alias("component"))


def connected_components(links: DataFrame, node: str, via: str) -> DataFrame:
    """Group ``node`` values that share a ``via`` value, across any number of steps.

    ``links`` holds (node, via) pairs. Every node is linked to the smallest node of each of
    its ``via`` values, so a ``via`` shared by very many nodes gives one link each. The
    group is named by its smallest node. Returns (node, group_id, group_size).
    """
    pairs = links.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct()
    hubs = pairs.groupBy(via).agg(F.min(node).alias("hub"))
    groups = edge_components(pairs.join(hubs, via), node, "hub")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias("group_id"), "group_size"
    )
