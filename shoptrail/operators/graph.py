"""Connected components of an edge list, as iterated DataFrame joins.

Alternating stars: each round first links every node's larger neighbours to
its smallest neighbour, then every node's smaller neighbours to the smallest of
them.  Both steps keep components intact and never add edges, and they pull a
component towards one star around its smallest node, so even long chains need
only a few rounds (about the logarithm of their length).  The loop ends when a
round changes nothing; no round limit can cut it short.

The edge list is checkpointed every round, so a lost executor recomputes one
round at most, and the driver only sees a count and a checksum.  A hub's edges
are dealt out over several salted join keys, so they do not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import cut_lineage

SALTS = 4


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """(node, other) pairs with the smallest ``other`` of each node as ``least``."""
    least = (pairs.groupBy("node").agg(F.min("other").alias("least"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int"))
    return salted.join(least, ["node", "salt"]).select("node", "other", "least")


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_with_smallest(both).where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the smallest of them."""
    near = _with_smallest(edges)
    return (near.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where(F.col("node") != F.col("other")).distinct())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` (undirected; rows with a null end
    are ignored); ``nodes`` optionally adds isolated nodes (column ``node``).
    """
    ends = cut_lineage(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                       .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")).distinct())
    links = ends.where(F.col("node") != F.col("other"))
    mark = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now[0] == 0 or now == mark:
            break
        mark = now
        links = cut_lineage(_link_smaller(_link_larger(links)))
    alone = ends.select(F.explode(F.array("node", "other")).alias("node"))
    if nodes is not None:
        alone = alone.unionByName(nodes.select("node").where(F.col("node").isNotNull()))
    return (links.unionByName(alone.select("node", F.col("node").alias("other")))
            .groupBy("node").agg(F.min("other").alias("component")))
