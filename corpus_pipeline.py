"""From raw documents to training shards.

Each stage takes the documents that the one before it kept. Its result is
stored as Parquet and read again, so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainprice.llm.contamination import find_passages
from chainprice.llm.mixing import mix_sources
from chainprice.llm.near_duplicates import drop_near_duplicates
from chainprice.llm.quality import quality_verdicts
from chainprice.llm.sharding import shard_documents
from chainprice.sources.tables import load_table, work_path


def _held(docs: DataFrame) -> DataFrame:
    """All columns in one, beside those that operators read, so that none can clash with what operators add."""
    return docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return quality_verdicts(_held(docs)).where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return find_passages(_held(docs), load_table(spark, sf_dir, "benchmark")).where("not contaminated").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    mixed = mix_sources(_held(docs)).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its shard and its slot there."""
    return shard_documents(_held(docs)).select("doc.doc_id", "doc.text", "doc.lang", "doc.source", "shard", "slot")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
