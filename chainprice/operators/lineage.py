"""Code lineages: connected components of the graph of variety-code replacements.

Each replacement links an old and a new code in both directions; reversed
entries, splits, cycles and repeats are just more edges. A lineage is a
connected set of codes, labelled by its least code in binary text order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainprice.operators.components import connected_components


def code_lineage(changes: DataFrame, old: str = "old_item", new: str = "new_item") -> DataFrame:
    """item, lineage (least code of its set), lineage_size for every code named in a change."""
    pairs = changes.select(F.col(old).alias("u"), F.col(new).alias("v"))
    edges = pairs.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = (
        pairs.select(F.col("u").alias("node"))
        .unionByName(pairs.select(F.col("v").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    comps = connected_components(edges, nodes)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("lineage_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("item"), F.col("component").alias("lineage"), "lineage_size"
    )
