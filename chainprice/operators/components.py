"""Connected components of a graph given as an edge list.

Components are found with the alternating large-star / small-star method
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
every step is a grouped minimum and a join over the edge list, no node ever
gathers its neighbours in one place, and the number of steps grows with the
logarithm of the component size, not with chain length. Every step is stored in
the session's work folder, so a lost executor recomputes one step, not the whole
history.

The edges of a node are dealt over SALTS partitions for the join, so the centre
of a large component isn't left to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainprice.sources.tables import stored

SALTS = 8


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _join_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Edges (u, v) with u's row of ``least``."""
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int"))
    copies = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["u", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's closed neighbourhood."""
    sym = _symmetric(edges)
    least = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = _join_least(sym.where(F.col("v") > F.col("u")), least).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = _join_least(down, least).select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """The least node of its component for every node that has an edge: node, component.

    ``edges`` has columns u and v: undirected, in any orientation, repeats allowed.
    """
    current = stored(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct(), "edges")
    state = None
    while True:
        # The edges are distinct, so their number and the sum of their hashes tell whether they changed.
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        current = stored(_small_star(_large_star(current)), "edges")
    # Now every component is a star around its least node.
    labels = _symmetric(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return labels.withColumnRenamed("u", "node")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has column node and lists every node, isolated ones included.
    Returns node, component.
    """
    return nodes.join(component_labels(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
