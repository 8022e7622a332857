"""How far early indices are revised, from the publication times of item links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainprice.functions.chain import quarter_ratio
from chainprice.jobs.items import SERIES, SERIES_MONTH, by_series, item_links

#: Revisions below this are rounding.
SMALLEST_REVISION = 1e-6
#: The links of a quarter's index: three months of the quarter before and three of its own.
MONTHS = range(6)


def early_and_current_indices(links: DataFrame, days: int) -> DataFrame:
    """The quarter index of every series as it is now and as it was so many days after the quarter.

    Returns country, item, quarter (quarters since year 0), ``now`` and ``early``.
    An index is null unless all six months have a finite positive link. The early
    one knows only links published before midnight that many days after the first day
    that follows the quarter.

    Every publication is sent to the two quarters that it counts for. One aggregate
    then finds the latest link of each month both among all publications and among
    the early ones.
    """
    known = by_series(links).where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    # Of rows published at the same time, the largest link counts.
    releases = known.groupBy(*SERIES_MONTH, "published_at").agg(F.max("index").alias("link"))
    quarter = F.col("year") * 4 + F.floor((F.col("month") - 1) / 3)
    month = (F.col("month") - 1) % 3
    uses = F.array(
        F.struct(quarter.alias("quarter"), (month + 3).alias("place")), F.struct((quarter + 1).alias("quarter"), month.alias("place"))
    )
    placed = releases.select(*SERIES, "published_at", "link", F.inline(uses))
    after = F.col("quarter") + 1
    next_day = F.make_date(F.floor(after / 4).cast("int"), (F.pmod(after, F.lit(4)) * 3 + 1).cast("int"), F.lit(1))
    is_early = F.col("published_at") < F.date_add(next_day, days).cast("timestamp_ntz")

    def latest(place: int, wanted: Column) -> Column:
        return F.max_by("link", F.when((F.col("place") == place) & wanted, F.col("published_at")))

    slots = [latest(i, F.lit(True)).alias(f"now_{i}") for i in MONTHS] + [latest(i, is_early).alias(f"early_{i}") for i in MONTHS]
    grid = placed.groupBy(*SERIES, "quarter").agg(*slots)

    def index(version: str) -> Column:
        cells = [F.col(f"{version}_{i}") for i in MONTHS]
        usable = F.lit(True)
        for cell in cells:
            usable = usable & (cell > 0) & (cell < float("inf"))
        return F.when(usable, quarter_ratio(*cells)).alias(version)

    return grid.select(*SERIES, "quarter", index("now"), index("early"))


def index_revision_report(spark: SparkSession, folder: str, days: int = 60) -> DataFrame:
    """Per country and quarter: how many indices were available ``days`` days after it, and how far they moved since.

    A revision is the relative change from the early index to today's. ``series``
    counts today's indices, ``available`` those that were known early, and ``revised``
    those that changed. Mean and maximum are over all available ones, unchanged ones
    included.
    """
    indices = early_and_current_indices(item_links(spark, folder), days).where("now IS NOT NULL")
    change = F.abs(F.col("now") / F.col("early") - 1)
    revision = F.when(change < SMALLEST_REVISION, 0.0).otherwise(change)
    return (
        indices.withColumn("revision", revision)
        .groupBy(
            "country",
            F.floor(F.col("quarter") / 4).cast("int").alias("year"),
            (F.pmod("quarter", F.lit(4)) + 1).cast("int").alias("quarter"),
        )
        .agg(
            F.count("now").alias("series"),
            F.count("early").alias("available"),
            F.count(F.when(F.col("revision") > 0, 1)).alias("revised"),
            F.avg("revision").alias("mean_revision"),
            F.max("revision").alias("max_revision"),
        )
    )


#: Reference SQL for DuckDB: one join of quarters with publications per version.
INDEX_REVISION_REPORT_SQL = """
WITH rows AS (
    SELECT country, item, year * 12 + month - 1 AS period, published_at, index
    FROM item_links WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
),
quarters AS (
    SELECT DISTINCT country, item, period // 3 + shift AS quarter FROM rows, (VALUES (0), (1)) AS shifts(shift)
),
versions AS (
    SELECT q.*, early, make_date(CAST((quarter + 1) // 4 AS INT), CAST((quarter + 1) % 4 * 3 + 1 AS INT), 1) + 60 AS cutoff
    FROM quarters q, (VALUES (true), (false)) AS kinds(early)
),
dated AS (
    SELECT v.country, v.item, v.quarter, v.early, r.period - 3 * v.quarter AS place, r.index,
        rank() OVER (PARTITION BY v.country, v.item, v.quarter, v.early, r.period ORDER BY r.published_at DESC) AS age
    FROM versions v JOIN rows r ON r.country = v.country AND r.item = v.item
        AND r.period BETWEEN 3 * v.quarter - 3 AND 3 * v.quarter + 2
        AND (NOT v.early OR r.published_at < v.cutoff)
),
links AS (
    SELECT country, item, quarter, early, place, max(index) AS link FROM dated WHERE age = 1 GROUP BY ALL
),
grids AS (
    SELECT country, item, quarter, early, list(link ORDER BY place) AS x
    FROM links WHERE isfinite(link) AND link > 0 GROUP BY ALL HAVING count(*) = 6
),
indices AS (
    SELECT country, item, quarter, early,
        x[1] * x[2] * x[3] * (x[4] + x[4] * x[5] + x[4] * x[5] * x[6]) / (x[1] + x[1] * x[2] + x[1] * x[2] * x[3]) AS value
    FROM grids
),
revisions AS (
    SELECT n.country, n.quarter, e.value AS early,
        CASE WHEN abs(n.value / e.value - 1) < 0.000001 THEN 0 ELSE abs(n.value / e.value - 1) END AS revision
    FROM indices n LEFT JOIN indices e ON e.country = n.country AND e.item = n.item AND e.quarter = n.quarter AND e.early
    WHERE NOT n.early
)
SELECT country, CAST(quarter // 4 AS INT) AS year, CAST(quarter % 4 + 1 AS INT) AS quarter, count(*) AS series,
    count(early) AS available, count(*) FILTER (revision > 0) AS revised, avg(revision) AS mean_revision,
    max(revision) AS max_revision
FROM revisions GROUP BY country, revisions.quarter
"""
