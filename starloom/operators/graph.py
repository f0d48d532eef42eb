"""Connected components by alternating star contractions.

Each round links every node's larger neighbours to the smallest node it knows
(large star), then its smaller neighbours and itself to the smallest of those
(small star). Paths shorten by about half each time, so the rounds grow with
the logarithm of the longest chain and the loop ends only when nothing changes.
Minimums are combined map-side and a hub's links stay separate rows, so no
group is gathered in one task. The links are written every round (under
spark.checkpoint.dir): a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def star_labels(links: DataFrame) -> DataFrame:
    """(u, v) links between nodes to one row per linked node that is not the
    smallest of its component: (u, v = that smallest node)."""
    links = (links.where(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    links = materialize(links, "graph_links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
        large = (both.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("_m"))
        small = (large.join(least, "u").where(F.col("v") != F.col("_m"))
                 .select(F.col("v").alias("u"), F.col("_m").alias("v")))
        links = materialize(small.unionByName(least.withColumnRenamed("_m", "v")).distinct(), "graph_links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, key: str,
                         component: str = "component") -> DataFrame:
    """One row per node of ``nodes`` with ``component`` = the smallest node of its
    component. ``edges`` holds (node, key) pairs; nodes that share a key are
    linked, nodes without edges are alone. A key links its nodes to its smallest
    one, never each node to each."""
    pairs = edges.select(F.col(node).alias("u"), F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    hubs = pairs.groupBy("_key").agg(F.min("u").alias("v"))
    labels = star_labels(pairs.join(hubs, "_key").select("u", "v"))
    return (nodes.select(node).distinct().join(labels.withColumnRenamed("u", node), node, "left")
            .select(node, F.coalesce("v", node).alias(component)))


def component_sizes(labels: DataFrame, component: str = "component", size: str = "size") -> DataFrame:
    """Adds the number of nodes in each node's component."""
    sizes = labels.groupBy(component).agg(F.count(F.lit(1)).alias(size))
    return labels.join(sizes, component)
