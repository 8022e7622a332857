"""Streaming maintenance of item-link tables.

The feed is read with Spark's file source, so each micro-batch is a set of
new files and the query's checkpoint records which files were consumed.
Every sink is a ``foreachBatch`` step that stores its rows by the micro-batch
id: a batch replayed after a failure replaces what its first attempt wrote and
nothing else, so restarts neither lose nor double-count rows. Given the same
``root`` again, a job reads only the files that are new. No watermark is set, because links of any
lateness must still count; the stateful operators keep their state in the
checkpoint's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainprice.jobs.items import SERIES_MONTH
from chainprice.operators.validate import link_problem
from chainprice.plans.incremental import MaintainedIndex
from chainprice.plans.panel import CurrentValuePanel
from chainprice.sources.store import StepTable
from chainprice.sources.tables import work_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def link_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of the item link files at ``path`` (a folder, or a single file).

    The schema is taken from the files once, as a streaming source needs a
    fixed schema. A single file is addressed through a one-file glob, which
    the file source accepts where it rejects a plain file path.
    """
    schema = spark.read.parquet(path).schema
    source = path if _is_dir(spark, path) else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_index(spark: SparkSession, stream: DataFrame, kind: str, root: str, checkpoint: str) -> DataFrame:
    """Keep a per-variety index table ('quarter' or 'ytd') current from a link stream."""
    index = MaintainedIndex(spark, root, kind)
    _run(stream, index.apply_micro_batch, checkpoint)
    return index.result()


def stream_latest_links(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Upsert streamed links into a current-value panel keyed by series-month."""
    panel = CurrentValuePanel(spark, root, SERIES_MONTH)
    _run(stream, panel.apply_micro_batch, checkpoint)
    return panel.table()


def stream_arrivals(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Running count of link arrivals per country and publication day.

    The count is a streaming aggregation whose running totals live in the
    state store; in update mode each micro-batch emits the new totals of the
    days it touched, and the last stored totals of a day count. Replaying a batch writes
    the same totals again.
    """
    counts = stream.groupBy("country", F.to_date("published_at").alias("published_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    table = StepTable(spark, path, T.StructType.fromDDL("country string, published_date date, rows bigint"))
    _run(counts, lambda batch, batch_id: table.write(batch_id, batch), checkpoint, "update")
    return table.newest(["country", "published_date"])


def stream_quarantine(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Store streamed links with the reason each bad one is set aside; return the bad ones.

    Rows without a reason are the clean table. Each micro-batch is stored once;
    a replay replaces its own rows.
    """
    checked = T.StructType([*stream.schema, T.StructField("reason", T.StringType())])
    table = StepTable(spark, path, checked)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch.withColumn("reason", link_problem(["year", "month"])))

    _run(stream, sink, checkpoint)
    return table.read().where(F.col("reason").isNotNull()).drop("step")


def _folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    return link_stream(spark, f"{folder.rstrip('/')}/item_links.parquet")


def _folders(spark: SparkSession, root: str | None, name: str) -> tuple[str, str]:
    """Where a job keeps its table and its checkpoint: under ``root``, or in new folders."""
    root = root or work_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def quarter_index_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-variety quarter index kept current from the item link feed read as a stream."""
    return stream_index(spark, _folder_stream(spark, folder), "quarter", *_folders(spark, root, "quarter_stream"))


def ytd_index_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-variety year-to-date index kept current from the item link feed read as a stream."""
    return stream_index(spark, _folder_stream(spark, folder), "ytd", *_folders(spark, root, "ytd_stream"))


def latest_links_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current-value panel of item links upserted from the feed read as a stream."""
    return stream_latest_links(spark, _folder_stream(spark, folder), *_folders(spark, root, "latest_stream"))


def link_arrivals_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Arrivals per country and publication day, counted as the feed streams in."""
    return stream_arrivals(spark, _folder_stream(spark, folder), *_folders(spark, root, "arrivals"))


def stream_quarantine_links(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bad item links set aside, with their reason, as the feed streams in."""
    return stream_quarantine(spark, _folder_stream(spark, folder), *_folders(spark, root, "stream_checked"))
