"""Documents packed in chunks, and questions that chunks ask about the whole corpus.

A chunk asks by key: has any other chunk this hash, and where first? Questions
travel as packed arrays, one for each chunk and bucket of keys; each bucket is
judged in one task, and the answers return to the chunk in the order asked. A
chunk asks about a key once, however often it holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainprice.llm.words import slices
from chainprice.sources.tables import work_path

CHUNK_BYTES = 1 << 20
#: Bytes of text whose questions share a bucket; a bucket is held in memory.
BUCKET_BYTES = 1 << 25
#: Bits of a document's place that say which document of its chunk it is.
PLACE_BITS = 20


def pack_documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Store documents as chunks: chunk, doc_ids and texts. A long text has a chunk of its own.

    The table is bucketed by chunk, so answers can be joined to it again and again
    without moving the texts.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, "text", CHUNK_BYTES)):
            yield pa.record_batch(
                {
                    "chunk": pa.array([part << PLACE_BITS | i], pa.int64()),
                    "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "texts": pa.array([batch.column("text").to_pylist()], pa.list_(pa.string())),
                }
            )

    spark = docs.sparkSession
    path = work_path(spark, "chunks")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    packed = rows.mapInArrow(pack, "chunk bigint, doc_ids array<bigint>, texts array<string>")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = packed.repartition(buckets, "chunk").write.option("compression", "zstd").option("path", path)
    writer.bucketBy(buckets, "chunk").saveAsTable(name)
    return spark.table(name)


def chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Chunks one by one, as dictionaries."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def bucket_count(chunks: DataFrame) -> int:
    """Buckets for the questions of these chunks."""
    return chunks.select("chunk").count() * CHUNK_BYTES // BUCKET_BYTES + 1


def ask(
    chunks: DataFrame,
    buckets: int,
    questions: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    kind: np.dtype,
    judge: Callable[[np.ndarray], np.ndarray],
    name: str = "answers",
) -> DataFrame:
    """Add the column ``name``, to be read with ``answers_of``.

    ``questions`` gives a chunk's keys and what it asks about each, as a
    array of type ``kind``. ``judge`` gets everything asked in a bucket and returns an
    array of answers in the same order.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chunk_rows(batches):
            keys, asked = questions(row)
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            asked = asked[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            some = [(b, a, e) for b, (a, e) in enumerate(zip(np.append(0, ends[:-1]), ends)) if e > a]
            yield pa.record_batch(
                {
                    "bucket": pa.array([b for b, _, _ in some], pa.int64()),
                    "chunk": pa.array([row["chunk"]] * len(some), pa.int64()),
                    "asked": pa.array([asked[a:e].tobytes() for _, a, e in some], pa.binary()),
                }
            )

    def answer(group: pa.Table) -> pa.Table:
        asked = group.column("asked").to_pylist()
        found = judge(np.frombuffer(b"".join(asked), kind))
        parts = np.split(found, np.cumsum([len(x) // kind.itemsize for x in asked])[:-1])
        answers = pa.array([x.tobytes() for x in parts], pa.binary())
        return pa.table({"chunk": group.column("chunk"), "bucket": group.column("bucket"), "answer": answers})

    sent = chunks.mapInArrow(send, "bucket bigint, chunk bigint, asked binary")
    judged = sent.groupBy("bucket").applyInArrow(answer, "chunk bigint, bucket bigint, answer binary")
    answers = judged.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "answer")).alias(name))
    return chunks.join(answers.checkpoint(), "chunk", "left")


def answers_of(row: dict, keys: np.ndarray, buckets: int, kind: np.dtype, name: str = "answers") -> np.ndarray:
    """The answers to a chunk's questions, in the order of its keys."""
    found = np.zeros(len(keys), kind)
    if len(keys):
        order = np.argsort((keys % np.uint64(buckets)).astype(np.int64), kind="stable")
        parts = sorted(row[name], key=lambda x: x["bucket"])
        found[order] = np.frombuffer(b"".join(x["answer"] for x in parts), kind)
    return found
