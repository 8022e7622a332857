"""Jobs over elementary item links (table ``item_links``): one series per country and variety."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from chainprice.functions.calendar import month_in_quarter, quarter_month_key, quarter_of_month, year_month_key
from chainprice.operators import lineage as lineage_ops
from chainprice.operators import resolve
from chainprice.plans import indices
from chainprice.sources import load_table, read_back, work_path, write_table

SERIES = ("country", "item")
SERIES_MONTH = ("country", "item", "year", "month")


def item_links(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "item_links")


def by_series(links: DataFrame) -> DataFrame:
    """The same rows, all of a series in one task."""
    return resolve.together(links, SERIES)


def _stored(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    path = out or work_path(spark, name)
    write_table(df, path)
    return read_back(spark, path, df)


def calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every item link with its year-month text, quarter, month in quarter and quarter slot."""
    links = item_links(spark, folder)
    q, k = quarter_of_month("month"), month_in_quarter("month")
    return links.select(
        "country",
        "item",
        "year",
        "month",
        year_month_key("year", "month").alias("yearmo"),
        q.alias("quart"),
        k.alias("monthquart"),
        quarter_month_key(q, k).alias("quartmo"),
    )


def quarter_index_by_item(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarter index of every variety series over all publications, stored as a table."""
    q = indices.quarter_index(item_links(spark, folder), keys=SERIES)
    return _stored(spark, q, "quarter_index_by_item", out)


def ytd_index_by_item(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Year-to-date index of every variety series over all publications, stored as a table."""
    pt = indices.ytd_index(by_series(item_links(spark, folder)), keys=SERIES)
    return _stored(spark, pt, "ytd_index_by_item", out)


def latest_item_links(spark: SparkSession, folder: str) -> DataFrame:
    """Current value per series-month and its number of publications."""
    return resolve.latest_links(item_links(spark, folder), keys=SERIES_MONTH)


def link_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest published value of every revised series-month.

    Rows are clustered once by series-month; the per-publication and
    per-key aggregates then run in the same stage without a second exchange.
    """
    links = item_links(spark, folder).repartition(*SERIES_MONTH)
    pubs = links.groupBy(*SERIES_MONTH, "published_at").agg(F.max("index").alias("index"))
    entry = F.struct(F.col("published_at").alias("t"), F.col("index").alias("v"))
    per_key = pubs.groupBy(*SERIES_MONTH).agg(
        F.min(entry).alias("first"), F.max(entry).alias("latest"), F.count(F.lit(1)).alias("pubs")
    )
    return per_key.where(F.col("pubs") >= 2).select(
        *SERIES_MONTH,
        F.col("first.t").alias("first_published_at"),
        F.col("first.v").alias("first_index"),
        F.col("latest.t").alias("latest_published_at"),
        F.col("latest.v").alias("latest_index"),
        (F.col("pubs") - 1).alias("revisions"),
    )


def current_links(links: DataFrame) -> DataFrame:
    """Latest publication per series-month, without the publication count; partitioned by series."""
    return resolve.latest_links(links, keys=SERIES_MONTH, count_as=None, partition_by=SERIES)


def quarter_index_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter index per variety from the latest publication of each link."""
    return indices.quarter_index(current_links(item_links(spark, folder)), keys=SERIES)


def quarter_index_for_year(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """Quarter index of all varieties for one year, reading only that year and the one before.

    The year filter reaches the Parquet scan, so row groups of other years
    are skipped.
    """
    links = item_links(spark, folder).where(F.col("year").isin(year - 1, year))
    return indices.quarter_index(links, keys=SERIES).where(F.col("year") == year)


def ytd_index_for_year(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """Year-to-date index of all varieties for one year, reading only that year and the one before."""
    links = item_links(spark, folder).where(F.col("year").isin(year - 1, year))
    return indices.ytd_index(links, keys=SERIES).where(F.col("year") == year)


def top_item_increases(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k varieties with the largest current link per country and month.

    A rank filter over a window lets Spark keep only the top k rows of each
    group in every task before the shuffle, so a country holding most of the
    rows never sends them all to one task.
    """
    cur = current_links(item_links(spark, folder)).where(
        F.col("year").isNotNull()
        & F.col("month").between(1, 12)
        & F.col("index").isNotNull()
        & ~F.isnan("index")
    )
    w = Window.partitionBy("country", "year", "month").orderBy(F.col("index").desc(), F.col("item").asc())
    ranked = cur.select("country", "year", "month", "item", "index", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("country", "year", "month", "rank", "item", "index")


def item_code_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Variety codes grouped into lineages connected by code changes."""
    changes = load_table(spark, folder, "code_changes")
    return lineage_ops.code_lineage(changes, "old_item", "new_item")


def quarter_index_by_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter index per country and code lineage, so a variety keeps one series across code changes."""
    changes = load_table(spark, folder, "code_changes")
    lineages = lineage_ops.code_lineage(changes, "old_item", "new_item").select("item", "lineage")
    links = item_links(spark, folder)
    relabelled = links.join(lineages, "item", "left").withColumn(
        "lineage", F.coalesce(F.col("lineage"), F.col("item"))
    )
    return indices.quarter_index(relabelled, keys=("country", "lineage"))


def code_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which entries of the variety replacement list the published links support.

    A replacement is plausible if the new code's first month follows the old code's
    last one. Of several plausible successors of a code, the earliest is accepted, then
    the least code. So accepted entries give each code at most one successor and form
    no cycle.
    """
    changes = load_table(spark, folder, "code_changes").groupBy("country", "old_item", "new_item")
    entries = changes.agg(F.count(F.lit(1)).alias("entries"))
    month = F.make_date("year", "month", F.lit(1))
    dated = item_links(spark, folder).where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    months = dated.groupBy(*SERIES).agg(F.min(month).alias("new_first"), F.max(month).alias("old_last"))
    found = entries.join(months.select("country", F.col("item").alias("old_item"), "old_last"), ["country", "old_item"], "left")
    found = found.join(months.select("country", F.col("item").alias("new_item"), "new_first"), ["country", "new_item"], "left")
    this = F.struct("new_first", "new_item")
    best = F.min(F.when(F.col("new_first") > F.col("old_last"), this)).over(Window.partitionBy("country", "old_item"))
    status = (
        F.when(F.col("old_last").isNull() | F.col("new_first").isNull(), "no links")
        .when(F.col("new_first") <= F.col("old_last"), "wrong order")
        .when(best < this, "split")
        .otherwise("accepted")
    )
    return found.select("country", "old_item", "new_item", "entries", "old_last", "new_first", status.alias("status"))


CODE_CHANGE_AUDIT_SQL = """
WITH months AS (
    SELECT country, item, make_date(year, month, 1) AS month FROM item_links WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
),
entries AS (
    SELECT country, old_item, new_item, count(*) AS entries,
        (SELECT max(month) FROM months m WHERE m.country = c.country AND m.item = c.old_item) AS old_last,
        (SELECT min(month) FROM months m WHERE m.country = c.country AND m.item = c.new_item) AS new_first
    FROM code_changes c
    GROUP BY country, old_item, new_item
)
SELECT *, CASE
    WHEN old_last IS NULL OR new_first IS NULL THEN 'no links'
    WHEN new_first <= old_last THEN 'wrong order'
    WHEN EXISTS (
        SELECT 1 FROM entries o
        WHERE o.country = e.country AND o.old_item = e.old_item AND o.new_first > o.old_last
            AND (o.new_first < e.new_first OR o.new_first = e.new_first AND o.new_item < e.new_item)
    ) THEN 'split'
    ELSE 'accepted' END AS status
FROM entries e
"""
