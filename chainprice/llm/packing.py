"""Documents packed into training sequences of a fixed length, by best fit.

The longest documents go first, each into the smallest gap that holds it, and into
a new sequence if there is none. Documents of equal length are alike, and so are
gaps of equal size. A round therefore matches all documents of a length with all
gaps of the next size up at once: the first documents by rank go into the first
sequences. Then the gaps get their new sizes, and the next round follows. A gap
that was filled is less than half as wide, so the rounds are bounded by the sequence
length, however large the corpus is, and need only the number of documents of each
length.

The rounds leave a sorted table of slots: from this rank on, documents of this
length begin at this sequence. Every task looks its documents up there. So no
document moves to be packed; only running counts of lengths do.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chainprice.llm.token_files import cached_encoder
from chainprice.llm.words import slices
from chainprice.sources.tables import work_path

#: Bytes of text that are encoded at once.
BLOCK_BYTES = 1 << 20
#: Words whose ids a worker remembers; it needs the memory for the ids that it holds back.
REMEMBERED = 1 << 17
#: Bytes that a task holds back before it writes them to its file of ids.
ROW_GROUP_BYTES = 1 << 24
#: Bytes of rows that Spark hands to a worker at once; it and the worker each hold as many.
BATCH_BYTES = 1 << 22
#: Bits of a slot's key that hold the rank.
RANK_BITS = 48

PIECES = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, part int, nth bigint"
)


def best_fit(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Slots for so many documents of each length: length, rank, sequence, documents per sequence and offset.

    The documents from this rank on go into the sequences from this one on, so many
    into each, the first of them at the offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    slots, sequences = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = gap // length
            taken = min(left, number * each)
            slots.append((length, counts[length] - left, first, each, capacity - gap))
            full, rest = divmod(taken, each)
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, 1 if rest else 0)
            used = full + (rest > 0)
            leave(gap, first + used, number - used)
            left -= taken
    return np.array(slots, np.int64).reshape(-1, 5)


@contextmanager
def _batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Bound the batches that workers get meanwhile; the session's own setting returns afterwards."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, by_word: bool) -> DataFrame:
    """Store all documents as ids, in pieces of at most the capacity. ``nth`` counts the pieces of equal length before
    one in its task, which is ``part``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = cached_encoder(tokenizer, by_word, REMEMBERED), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, sizes = encoder(batch.column("text"))
            data = memoryview(np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")).cast("B")
            sizes = sizes + 1
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            ends = np.cumsum(length)
            parts = [data[4 * a : 4 * b] for a, b in zip(ends - length, ends)]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen[:] += np.bincount(length, minlength=capacity + 1)
            return pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                    "ids": pa.array(parts, pa.binary()),
                    "part": pa.array(np.full(len(doc), part, np.int32)),
                    "nth": pa.array(nth),
                }
            )

        for batch in slices(batches, "text", BLOCK_BYTES):
            yield cut(batch)
            pa.default_memory_pool().release_unused()  # else workers keep several times what a block needs

    path = work_path(docs.sparkSession, "pieces")
    with _batches_of(docs.sparkSession, BATCH_BYTES):
        docs.mapInArrow(encode, PIECES).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return docs.sparkSession.read.schema(PIECES).parquet(path)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    by_word: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Place the ids of all texts, each followed by ``end_id``, in sequences of at most ``capacity`` ids.

    Only longer documents are cut, into pieces of ``capacity`` ids and a last one.
    Returns for each piece doc_id, piece (from 0), start (ids of its document before
    it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers), ids
    (those bytes, unless left out), sequence_id and offset (its place there). A null
    text counts as empty and has its end id only. Rows that repeat are packed as
    often. Other columns are left out.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    pieces = _pieces(rows, tokenizer, capacity, end_id, by_word)

    # At most one row for each task and length, and only one for each length in Spark's driver.
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    slots = best_fit({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    order = np.lexsort((slots[:, 1], slots[:, 0]))
    length, rank, sequence, each, offset = slots[order].T
    keys = length << RANK_BITS | rank

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    ranked = pieces.join(firsts, ["length", "part"]).select(*columns, (F.col("first") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, nth = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, asked << RANK_BITS | nth, "right") - 1
            further, within = np.divmod(nth - rank[at], each[at])
            found = [pa.array(sequence[at] + further), pa.array(offset[at] + within * asked)]
            yield pa.record_batch([*batch.columns[:-1], *found], names=[*columns, "sequence_id", "offset"])

    schema = ranked.drop("rank").schema.add("sequence_id", LongType()).add("offset", LongType())
    return ranked.mapInArrow(place, schema)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence, as little-endian unsigned 32-bit integers: sequence_id and ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # no more than a sequence holds
    joined = F.aggregate(parts, F.lit(b""), lambda before, part: F.concat(before, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
