"""Stored tables that grow step by step and are safe against a stop at any write.

A step writes its rows to a folder of its own and never touches another
step's. Readers take committed steps only, so what a stop left half written is
never seen, and the step's next run replaces it. Where several steps hold a row
of the same key, the reader chooses, by the step's number or by the rows.

Only the folders of the steps asked for are opened. Steps that were merged into a
later one cost readers nothing, though their folders stay for those who still read
them.

Paths go through the Hadoop file system of the session, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def folder_numbers(spark: SparkSession, path: str) -> list[int]:
    """Names of the numbered folders in a folder that hold a complete file, in ascending order; none if it is missing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(jvm.org.apache.hadoop.fs.Path(root, "*/part-*"))
    return sorted({int(status.getPath().getParent().getName()) for status in found or []})


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class StepTable:
    """Rows by the number of the step that wrote them."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, number: int, rows: DataFrame) -> None:
        """Store a step's rows; a repeated run of the step replaces only them."""
        names = [field.name for field in self.schema]
        rows.select(*names).write.mode("overwrite").parquet(f"{self.path}/step={number}")

    def read(self, steps: Collection[int] | None = None) -> DataFrame:
        """Rows of the given steps, which have all been stored, or of all steps, with their step."""
        schema = T.StructType([*self.schema, T.StructField("step", T.LongType())])
        if steps is None:
            folders = [self.path] if path_exists(self.spark, self.path) else []
        else:
            folders = [f"{self.path}/step={number}" for number in sorted(steps)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)

    def newest(self, keys: Sequence[str], steps: Collection[int] | None = None) -> DataFrame:
        """For each key, the row that the last of the steps stored."""
        names = [field.name for field in self.schema]
        row = F.struct(*[n for n in names if n not in keys])
        last = self.read(steps).groupBy(*keys).agg(F.max_by(row, "step").alias("_row"))
        return last.select(*[F.col(n) if n in keys else F.col(f"_row.{n}").alias(n) for n in names])
