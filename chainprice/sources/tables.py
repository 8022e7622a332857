"""Stored tables and work folders.

Jobs read their inputs from a folder of Parquet tables named after the table
(``<folder>/<name>.parquet``) and write results under a work root. The work
root is the session's checkpoint folder, which a cluster sets to shared
storage; a local session without one gets a fresh temporary folder. Jobs only
ever create new subfolders there and never remove anything they did not make.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session must name shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context adds a per-application subfolder; keep outputs beside it.
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
        conf = tempfile.mkdtemp(prefix="chainprice-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one job output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result and read it back, so that later steps begin there.

    A checkpoint would do that too, but keeps the estimated size of all joins before
    it. In a loop of joins, that estimate grows beyond all bounds, while the size of a
    stored table is known.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store a result as Parquet, replacing whatever an earlier run stored there."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Store a table partitioned by the given columns; a rerun replaces it, never appends.

    Each task sorts its rows by the partition columns, so it writes one file
    per partition value at a time. Rows are not shuffled by partition value:
    a partition holding a large share of the rows is still written by many
    tasks in parallel.
    """
    write_table(df.sortWithinPartitions(*partition_by), path, partition_by)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored result with the columns, order and types of the frame that produced it."""
    stored = spark.read.schema(like.schema).parquet(path)
    return stored.select(*like.columns)
