"""Corpus jobs over stored tables: ``(spark, folder) -> DataFrame``, each over its whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainprice.llm import (
    contamination,
    mixing,
    near_duplicates,
    packing,
    passages,
    quality,
    repeats,
    sharding,
    token_files,
    url_rules,
    vector_codes,
)
from chainprice.sources.tables import load_table, work_path, work_root

#: Tasks over which the rows of one label are spread.
SALTS = 16


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measured in each document, and whether the current policy keeps it."""
    verdicts = quality.quality_verdicts(load_table(spark, folder, "documents"))
    return verdicts.select("doc_id", *quality.MEASURES, "base_failed", "kept", "failed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources 3, 1, 2 in turn."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of near-equal bytes; equal texts share a shard."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    placed = sharding.shard_documents(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


#: Host, path and verdict of the rules that the page report applies.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and which rule decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(load_table(spark, folder, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, load_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "matches",
    )


def token_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids, each ended by id 2, and report where each lies in the files.

    ``tokenizer`` is a vocabulary file of a tokenizer that encodes words one by
    one; by default, word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = work_path(spark, "tokens")
    tokenizer = tokenizer or token_files.default_tokenizer("word_bpe_49k.json")
    token_files.write_tokens(load_table(spark, folder, "documents"), path, tokenizer, end_id=2, by_word=True)
    return token_files.token_ranges(spark, path)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates by four-word shingles, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(load_table(spark, folder, "documents"), shingle=4)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long strings that earlier documents hold."""
    return repeats.remove_repeats(load_table(spark, folder, "documents")).drop("kept")


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents nearly share."""
    return passages.near_duplicate_passages(load_table(spark, folder, "documents"))


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code of eight half-byte indexes, its error, and the error of all that share its label."""
    work_root(spark)
    vectors = load_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    coded = vector_codes.encode_vectors(vectors, books).checkpoint()
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).withColumn("salt", salts)
    same = F.col("label").eqNullSafe(F.col("of")) & (F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)) == F.col("salt"))
    return coded.join(totals, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document, ended by id 1, lies in sequences of 4,096 tokens.

    ``tokenizer`` is as in ``token_report``.
    """
    work_root(spark)
    tokenizer = tokenizer or token_files.default_tokenizer("word_bpe_49k.json")
    return packing.pack_documents(load_table(spark, folder, "documents"), tokenizer, by_word=True, with_ids=False)
