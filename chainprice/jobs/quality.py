"""Data-quality jobs over the delivered links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainprice.jobs.country import price_links
from chainprice.jobs.items import SERIES_MONTH, item_links
from chainprice.operators.validate import link_problem
from chainprice.sources import load_table, work_path, write_table

PRICE_KEYS = ("country", "year", "month")


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _bit(month: F.Column) -> F.Column:
    """The bit of a month in a 13-bit month mask."""
    return F.call_function("shiftleft", F.lit(1), month)


def link_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: rows, null and NaN values, bad periods, repeated rows and revised series-months.

    Rows are clustered once by series-month. Identical rows are then counted
    together (null equal to null, NaN to NaN), and the revision count runs
    over those distinct rows in the same stage; only the per-country totals
    cross a second, tiny exchange.
    """
    links = item_links(spark, folder)
    cols = links.columns
    distinct_rows = links.repartition(*SERIES_MONTH).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond) -> F.Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    m = F.col("month")
    counts = distinct_rows.groupBy("country").agg(
        F.sum(n).cast("bigint").alias("rows"),
        weighted(F.col("index").isNull()).alias("null_index"),
        weighted(F.isnan("index")).alias("nan_index"),
        weighted(m.isNull() | ~m.between(1, 12)).alias("bad_month"),
        weighted(F.col("year").isNull()).alias("null_year"),
        F.sum(n - 1).cast("bigint").alias("repeated_rows"),
    )
    revised = (
        distinct_rows.groupBy(*SERIES_MONTH)
        .agg(F.countDistinct("published_at").alias("_pubs"))
        .groupBy("country")
        .agg(_count_if(F.col("_pubs") > 1).alias("revised_keys"))
    )
    return counts.join(revised, "country", "left").select(
        "country",
        "rows",
        "null_index",
        "nan_index",
        "bad_month",
        "null_year",
        "repeated_rows",
        F.coalesce(F.col("revised_keys"), F.lit(0).cast("bigint")).alias("revised_keys"),
    )


def checked_price_links(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered country links with the reason each bad row is set aside (null when good)."""
    links = price_links(spark, folder)
    return links.withColumn("reason", link_problem(PRICE_KEYS))


def quarantine_bad_links(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split delivered links into a clean table and a quarantine table; return the quarantined rows.

    Both tables come from one scan and one write: the output is partitioned
    by ``status`` ('clean' or 'quarantine'), each partition being one table.
    """
    checked = checked_price_links(spark, folder).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    path = out or work_path(spark, "checked_links")
    write_table(checked, path, ["status"])
    stored = spark.read.schema(checked.schema).parquet(path)
    return stored.where("status = 'quarantine'").select("country", "year", "month", "monthName", "index", "reason")


def clean_links_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean part of a split written by ``quarantine_bad_links``."""
    return spark.read.parquet(path).where("status = 'clean'").drop("reason", "status")


def duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Country-months delivered more than once, and how minimum and mean resolve them."""
    links = price_links(spark, folder).where(
        F.col("country").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    per_key = links.groupBy(*PRICE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("index").alias("distinct_values"),
        F.min("index").alias("min_index"),
        F.avg("index").alias("mean_index"),
    )
    return per_key.where(F.col("rows") > 1)


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and year in its span of usable data, the months without a usable link."""
    links = price_links(spark, folder)
    usable = links.where(
        F.col("country").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").between(1, 12)
        & F.col("index").isNotNull()
        & ~F.isnan("index")
    )
    present = usable.groupBy("country", "year").agg(
        F.bit_or(_bit(F.col("month"))).alias("mask")
    )
    span = present.groupBy("country").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    years = span.select("country", F.explode(F.sequence("y0", "y1")).alias("year"))
    full = years.join(present, ["country", "year"], "left").select(
        "country", "year", F.coalesce(F.col("mask"), F.lit(0)).alias("mask")
    )
    missing = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda mm: F.col("mask").bitwiseAND(_bit(mm)) == 0)
    return (
        full.select("country", "year", missing.alias("missing"))
        .select("country", "year", "missing", F.size("missing").alias("missing_count"))
        .where(F.col("missing_count") > 0)
    )


def late_publications(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Per country and period: first and last publication, and rows later than ``days`` after the period."""
    links = item_links(spark, folder).where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    period_end = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    deadline = F.date_add(period_end, days).cast("timestamp_ntz")
    return links.groupBy("country", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        _count_if(F.col("published_at") > deadline).alias("late_rows"),
    )


def _period_rows(spark: SparkSession, folder: str) -> DataFrame:
    return item_links(spark, folder).where(F.col("year").isNotNull() & F.col("month").between(1, 12))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of variety series and link rows per country and year."""
    per_series = _period_rows(spark, folder).groupBy("country", "year", "item").agg(F.count(F.lit(1)).alias("_n"))
    return per_series.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("series"), F.sum("_n").cast("bigint").alias("rows")
    )


def approx_series_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate series count per country and year (HyperLogLog++, 1% relative standard deviation)."""
    return _period_rows(spark, folder).groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("item", 0.01).alias("series")
    )


def approx_link_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of usable links per country and year."""
    usable = _period_rows(spark, folder).where(F.col("index").isNotNull() & ~F.isnan("index"))
    q = F.percentile_approx("index", [0.5, 0.9], 10000)
    return usable.groupBy("country", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "country", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def unknown_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country names in the price and trade tables that match no economy exactly.

    Each source is counted per name first, so the anti-join against the
    reference list sees one row per distinct name, not one per record.
    """
    econ = load_table(spark, folder, "economies").select("country")
    trade = load_table(spark, folder, "trade_turnover")
    sources = [
        ("price_index_by_month.country", price_links(spark, folder).select("country")),
        ("item_links.country", item_links(spark, folder).select("country")),
        ("trade_turnover.country", trade.select("country")),
        ("trade_turnover.partner", trade.select(F.col("partner").alias("country"))),
    ]
    counted = None
    for name, df in sources:
        part = df.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(name).alias("source"), "country", "rows")
        counted = part if counted is None else counted.unionByName(part)
    return counted.join(econ, "country", "left_anti").select("source", "country", "rows")
