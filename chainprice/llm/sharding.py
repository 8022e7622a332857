"""Shards of near-equal bytes that keep equal texts together.

Shards are balanced by Karmarkar-Karp differencing. Each item starts as a
partial partition with all its bytes in one shard. The two partial partitions
with the largest spread between their fullest and emptiest shard are combined
in opposite order, again and again, until one is left.

The method runs on few items, however many documents there are: a group of
equal texts is an item of its own if it holds more than one part in
``shards * PARTS`` of all bytes, so there are fewer than that many. All other
groups are bundled by hash into ``shards * PARTS`` items.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainprice.llm.numbering import cell_of, with_position

PARTS = 64


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item by Karmarkar-Karp differencing."""
    heap = []
    for i, size in enumerate(sizes):
        # A partial partition lists its shards from the emptiest to the fullest, each with a tree of its items.
        heap.append((-size, i, [(0, None)] * (shards - 1) + [(size, i)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        joined = sorted(((a + b, (x, y)) for (a, x), (b, y) in zip(one, reversed(other))), key=lambda shard: shard[0])
        heapq.heappush(heap, (joined[0][0] - joined[-1][0], order, joined))
    found = [0] * len(sizes)
    for shard, (_, tree) in enumerate(heap[0][2] if heap else []):
        left = [tree]
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left.extend(node)
            elif node is not None:
                found[node] = shard
    return found


def shard_documents(docs: DataFrame, shards: int = 24, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add size (bytes of the text and 8 more), shard and slot (the place in the shard, gapless from 0).

    Equal texts share a shard; null counts as empty. Rows that repeat are
    separate documents. A group of equal texts above a shard's fair part makes
    its shard larger, as groups aren't split; the others stay balanced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.withColumns(
        {"size": F.octet_length(body).cast("bigint") + 8, "__text": F.xxhash64(body)}
    ).withColumn("__bundle", F.pmod("__text", F.lit(shards * PARTS)))
    groups = sized.groupBy("__text", "__bundle").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    total = groups.agg(F.sum("bytes").alias("total"))
    large = F.col("bytes") * shards * PARTS > F.col("total")
    items = (
        groups.join(F.broadcast(total))  # one row
        .withColumn("large", large)
        .groupBy("large", F.when(F.col("large"), F.col("__text")).otherwise(F.col("__bundle")).alias("item"))
        .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    )

    def assign(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["bytes", "large", "item"], ascending=[False, True, True])
        return found.assign(shard=difference(found["bytes"].tolist(), shards))[["large", "item", "rows", "shard"]]

    assigned = (
        items.groupBy()
        .applyInPandas(assign, "large boolean, item bigint, rows bigint, shard int")
        .withColumn("shard_rows", F.sum("rows").over(Window.partitionBy("shard")))
    )
    place = F.struct("shard", "shard_rows")
    # Both sides have at most shards * PARTS rows.
    alone = F.broadcast(assigned.where("large").select(F.col("item").alias("__text"), place.alias("__alone")))
    bundled = F.broadcast(assigned.where("not large").select(F.col("item").alias("__bundle"), place.alias("__bundled")))
    placed = (
        sized.join(alone, "__text", "left")
        .join(bundled, "__bundle", "left")
        .withColumn("__place", F.coalesce("__alone", "__bundled"))
        .withColumns({"shard": F.col("__place.shard"), "__cell": cell_of(F.struct(doc_id, "size"), F.col("__place.shard_rows"))})
        .drop("__alone", "__bundled", "__place", "__bundle")
    )
    order = [F.col(doc_id), F.col("__text")]
    return with_position(placed, ["shard"], "__cell", order, "slot").drop("__text", "__cell")
