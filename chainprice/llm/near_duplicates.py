"""Groups of near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles. Each set is hashed once; the hash
range is cut into bins whose minima form the signature, and empty bins borrow
from others by optimal densification (Shrivastava, 2017). The signature is cut
into bands. Documents that agree in a band share a bucket.

A bucket gives a star of candidates: each member with the bucket's centre. Links
are confirmed on the full shingle sets. Members that are already in the centre's
group need no further comparison. The others are compared with the next centre,
until a bucket is one group, the pairs left are few, or another centre would
hardly lessen them. Then all pairs left are compared. Those of wide buckets, as
of thousands of texts that are all just too different, never become rows. Wide
buckets that overlap much count as one. Their members are dealt into blocks, and each
task compares the full sets of two blocks. Only links that connect different groups
come out of it, fewer than the blocks have members. So a bucket of many copies costs
one comparison per copy, and no pair in a bucket is left out.

With 64 bands of 8 minima, two documents of similarity 0.8 miss each other in
all buckets about eight times in a million, and more similar ones far less.
Documents that only share a passage, at a similarity of 0.3, meet in one pair of
250.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainprice.llm.joins import spread_join
from chainprice.llm.words import SPACED, mix, sequence_hashes, slices, word_hashes
from chainprice.operators.components import component_labels
from chainprice.sources.tables import stored

BANDS, ROWS = 64, 8
BINS = BANDS * ROWS
#: Candidate pairs per document up to which all pairs left in the buckets are compared at once.
PAIRS_PER_DOCUMENT = 512
#: Members up to which a bucket's pairs are listed; wider buckets are compared in blocks.
NARROW = 32
#: Members and shingles in a block, about.
BLOCK, BLOCK_SHINGLES = 512, 1 << 21

_EDGES = np.array([i * 2**64 // BINS for i in range(BINS)], np.uint64)
_COLUMNS = np.arange(BINS, dtype=np.uint64)
_WEIGHTS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's different shingles; a shorter text has all its words as one."""
    words, first = word_hashes(texts, SPACED)
    hashes = sequence_hashes(words, length)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= length:
            found = np.sort(hashes[start : end - length + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield sequence_hashes(words[start:end], end - start) if end > start else words[:0]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The densified minima of each set, one row for each; sets aren't empty."""
    minima = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for i, found in enumerate(sets):
        at = np.append(np.searchsorted(found, _EDGES), len(found))
        filled[i] = at[1:] > at[:-1]
        minima[i, filled[i]] = found[at[:-1][filled[i]]]
    rows, columns = np.nonzero(~filled)
    attempt = 0
    while len(rows):
        attempt += 1
        donors = (mix(_COLUMNS + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)[columns]
        found = filled[rows, donors]
        minima[rows[found], columns[found]] = minima[rows[found], donors[found]]
        rows, columns = rows[~found], columns[~found]
    return minima


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each signature."""
    bands = (mix(minima).reshape(-1, BANDS, ROWS) * _WEIGHTS).sum(axis=2, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signed(docs: DataFrame, shingle: int) -> DataFrame:
    """For each document: n_shingles, a digest of its set and its bucket keys, without the text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), shingle))
            some = [i for i, found in enumerate(sets) if len(found)]
            keys: list[np.ndarray | None] = [None] * len(sets)
            for i, row in zip(some, band_keys(signatures([sets[i] for i in some]))):
                keys[i] = row
            digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_hash": batch.column("text_hash"),
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    schema = f"doc_id {id_type}, text_hash bigint, n_shingles bigint, digest binary, keys array<bigint>"
    return docs.select("doc_id", "text_hash", "text").mapInArrow(sign, schema)


def _links(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Of the pairs (u, v), those whose sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wide in slices(batches, "text_u"):
            for batch in slices(iter([wide]), "text_v"):
                kept = []
                for a, b in zip(shingle_sets(batch.column("text_u"), shingle), shingle_sets(batch.column("text_v"), shingle)):
                    both = np.sort(np.concatenate([a, b]))
                    shared = int((both[1:] == both[:-1]).sum())
                    kept.append(100 * shared >= percent * (len(both) - shared))
                yield batch.select(["u", "v"]).filter(pa.array(kept, pa.bool_()))

    one = texts.select(F.col("node").alias("u"), F.col("text").alias("text_u"))
    other = texts.select(F.col("node").alias("v"), F.col("text").alias("text_v"))
    return pairs.join(one, "u").join(other, "v").select("u", "v", "text_u", "text_v").mapInArrow(confirm, "u bigint, v bigint")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    common = count > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), 4096):
        held = slice(*np.searchsorted(column, [start, start + 4096]))
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[held], column[held] - start] = 1
        shared += present @ present.T
    return shared


def connecting_links(alike: np.ndarray, component: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the components as all links in the matrix ``alike`` do, but no more than are needed for it."""
    _, label = np.unique(component, return_inverse=True)
    links = []
    for i, partners in enumerate(alike):
        near = np.flatnonzero(partners & (label != label[i]))
        others, first = np.unique(label[near], return_index=True)
        links += [(i, int(j)) for j in near[first]]
        label[np.isin(label, others)] = label[i]
    return links


def _overlapping(wide: DataFrame) -> DataFrame:
    """The members of wide buckets: key, node, component and n. Buckets that overlap have one key if that saves pairs."""
    clusters = component_labels(wide.select(F.col("centre.node").alias("u"), F.col("node").alias("v")))
    clusters = clusters.withColumnRenamed("component", "cluster")
    nodes = wide.groupBy("node").agg(F.first("component").alias("component"), F.first("n").alias("n"))
    nodes = stored(nodes.join(clusters, "node"), "clusters")
    buckets = wide.groupBy("key").agg(F.first("centre.node").alias("node"), F.first("size").alias("size"))
    buckets = stored(buckets.join(clusters, "node").drop("node"), "clusters")

    apart = buckets.groupBy("cluster").agg(F.sum(F.col("size").cast("double") * F.col("size")).alias("apart"))
    together = nodes.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).join(apart, "cluster")
    joined = together.where(F.col("size").cast("double") * F.col("size") <= F.col("apart")).select("cluster")
    as_one = spread_join(nodes, joined, "cluster", "node").select(F.col("cluster").alias("key"), "node", "component", "n")
    single = spread_join(buckets, joined, "cluster", "key", "left_anti").select("key")
    rest = wide.join(single, "key", "left_semi").select("key", "node", "component", "n")
    return as_one.unionByName(rest)


def _link_wide(wide: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (u, v) that connect the members of wide buckets as all their similar pairs do.

    Members are compared within their blocks first, then between blocks, so most
    groups are known before the greater part of the work.
    """

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [x.tobytes() for x in shingle_sets(batch.column("text"), shingle)]
            yield pa.record_batch({"node": batch.column("node"), "shingles": pa.array(found, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        node, component, own = (table.column(x).to_numpy() for x in ("node", "component", "own"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        size = np.array([len(x) for x in sets])
        shared = _shared_counts(sets).astype(np.int64)
        alike = 100 * shared >= percent * (size[:, None] + size - shared)
        if own.min() != own.max():
            alike &= own[:, None] != own
        links = np.array(connecting_links(alike, component), np.int64).reshape(-1, 2)
        return pa.table({"u": node[links[:, 0]], "v": node[links[:, 1]]})

    members = stored(_overlapping(wide), "wide")
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    members = spread_join(members, sizes.select("key", blocks.alias("blocks")), "key", "node")
    members = stored(members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))).drop("n"), "blocks")
    sets = members.select("node").distinct().join(texts, "node").select("node", "text")
    sets = stored(sets.mapInArrow(list_shingles, "node bigint, shingles binary"), "shingles")
    links = None
    for within in (True, False):
        first = F.col("own") if within else F.lit(0).cast("bigint")
        last = F.col("own") if within else F.col("blocks") - 1
        placed = members.withColumn("other", F.explode(F.sequence(first, last)))
        if not within:
            placed = placed.where("own != other")
            if links is not None:
                placed = _relabelled(placed, links)
        placed = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        placed = placed.join(sets, "node").select("key", "low", "high", "own", "node", "component", "shingles")
        found = stored(placed.groupBy("key", "low", "high").applyInArrow(compare, "u bigint, v bigint"), "links")
        links = found if links is None else links.unionByName(found)
    return links


def _relabelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the component that the links, which join old components, put them in."""
    old = members.select("node", "component").distinct()
    within = old.select(F.col("component").alias("u"), F.col("node").alias("v"))
    labels = component_labels(links.unionByName(within))
    return members.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    Two documents are linked if their sets of ``shingle``-word shingles share at
    least ``percent`` % of their union. Case is ignored for A-Z. Returns for each
    document doc_id, text_hash (``xxhash64`` of its text), n_shingles, component_id
    (the smallest doc_id of its group) and group (a number for the group). Other
    columns are left out.

    A null or empty text, or one of white space, has no shingles and is a group
    of its own. Rows that repeat are documents of one group.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    signed = stored(_signed(rows, shingle).withColumn("row", F.monotonically_increasing_id()), "signatures")

    # Equal sets are one node, named after the first of their rows.
    nodes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"))
    firsts = signed.join(nodes.select(F.col("node").alias("row")), "row")
    buckets = firsts.select(F.col("row").alias("node"), F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = buckets.join(shared, "key").withColumn("component", F.col("node"))
    # A node has at most BANDS rows. Its rank is low if it meets many others: copies meet their original most often.
    members = stored(members.withColumn("rank", -F.sum("size").over(Window.partitionBy("node"))).drop("size"), "buckets")

    wanted = members.select(F.col("node").alias("row")).distinct().join(firsts, "row")
    wanted = wanted.select(F.col("row").alias("node"), F.col("doc_id").alias("id"), "text_hash")
    same = rows["text_hash"].eqNullSafe(wanted["text_hash"]) & rows["doc_id"].eqNullSafe(wanted["id"])
    texts = stored(rows.join(wanted, same).select("node", "text").dropDuplicates(["node"]), "texts")

    n_nodes = members.select("node").distinct().count()
    links, pairs_before = None, float("inf")
    while True:
        groups = members.groupBy("key", "component").agg(
            F.count(F.lit(1)).alias("size"), F.min(F.struct("rank", "node", "n")).alias("first")
        )
        stars = groups.groupBy("key").agg(
            F.min(F.struct("first.rank", "first.node", "component", "first.n")).alias("centre"),
            F.sum("size").alias("size"),
            (F.sum("size") * F.sum("size") - F.sum(F.col("size") * F.col("size"))).alias("apart"),
        )
        stars = stored(stars.where("apart > 0"), "stars")
        # Pairs from different groups; those of one group need no comparison.
        pairs_left = (stars.agg(F.sum("apart")).first()[0] or 0) / 2
        if not pairs_left:
            break
        members = members.join(stars, "key")
        last = pairs_left <= PAIRS_PER_DOCUMENT * n_nodes or 2 * pairs_left > pairs_before
        pairs_before = pairs_left
        if last:
            narrow = members.where(F.col("size") <= NARROW)
            other = narrow.select("key", F.struct("node", "component", "n").alias("other"))
            pairs = narrow.drop("centre").join(other, "key").where("other.node < node")
        else:
            pairs = members.withColumn("other", F.col("centre"))
        alike = 100 * F.least("n", "other.n") >= percent * F.greatest("n", "other.n")
        pairs = pairs.where((F.col("component") != F.col("other.component")) & alike)
        pairs = pairs.select(F.col("other.node").alias("u"), F.col("node").alias("v")).distinct()
        found = stored(_links(pairs, texts, shingle, percent), "links")
        links = found if links is None else links.unionByName(found)
        if last:
            wide = members.where(F.col("size") > NARROW)
            if not wide.isEmpty():
                links = links.unionByName(_link_wide(wide, texts, shingle, percent))
            break
        # The centres have met all members of their buckets.
        labels = component_labels(links)
        members = (
            members.where("node != centre.node")
            .select("key", "node", "n", "rank")
            .join(labels, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        members = stored(members, "buckets")

    # Equal texts and large groups may hold most rows.
    labelled = signed.select("doc_id", "text_hash", "n_shingles", "digest", "row")
    labelled = spread_join(labelled, nodes, "digest", "row", "left")
    if links is not None:
        labelled = spread_join(labelled, component_labels(links), "node", "row", "left")
    else:
        labelled = labelled.withColumn("component", F.col("node"))
    labelled = labelled.withColumn("group", F.coalesce("component", "node", "row"))
    least = labelled.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return spread_join(labelled, least, "group", "row").select("doc_id", "text_hash", "n_shingles", "component_id", "group")


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group: that with the smallest doc_id, null last. All columns stay.

    Of rows with the same doc_id and text, one is kept.
    """
    groups = near_duplicate_groups(docs, shingle, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    keys = first.select(F.xxhash64("doc_id", "text_hash").alias("__row"), F.col("text_hash").alias("__text"))
    held = docs.select(F.struct("*").alias("doc")).withColumn("__text", F.xxhash64("doc.text"))
    held = held.withColumn("__row", F.xxhash64("doc.doc_id", "__text"))
    return held.join(keys, ["__row", "__text"], "left_semi").dropDuplicates(["__row", "__text"]).select("doc.*")
