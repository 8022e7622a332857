"""Inflation measures built from chained links: by country, by product group and for complete series.

Links that were sent as percentages become ratios first, and links that aren't
finite positive numbers are left out. Every group of links is reduced before it is
shuffled. Windows run over the months of a country, product group or currency, so
they stay small however many series there are.

Each job's reference SQL, for DuckDB over the same tables, stands beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainprice.jobs.country import price_links
from chainprice.jobs.items import SERIES, current_links, item_links
from chainprice.jobs.rates import rate_links
from chainprice.operators.validate import as_ratios
from chainprice.plans.oracles import CURRENCY_RATE_LINKS
from chainprice.sources import load_table
from chainprice.sources.tables import stored

#: Levels of the product classification in an item's code, as in 01.1.4.2.
LEVELS = 4

def _period() -> Column:
    """A month's number, so that neighbours differ by 1."""
    return F.col("year") * 12 + F.col("month") - 1


def _year_month(period: str = "period") -> list[Column]:
    number = F.col(period)
    return [F.floor(number / 12).cast("int").alias("year"), (F.pmod(number, F.lit(12)) + 1).cast("int").alias("month")]


def current_ratios(links: DataFrame) -> DataFrame:
    """The current link of every series and month: country, item, period and link."""
    known = as_ratios(current_links(links))
    return known.select(*SERIES, _period().alias("period"), F.col("index").alias("link"))


def product_groups(item: str = "item", widest: int = 1) -> Column:
    """The product groups of an item, as structs of depth and product_group; depth 0 stands for all products.

    The group of depth k shares the first k dot-separated parts of the code before
    the item's first '-'. A code with fewer parts has fewer groups.
    """
    code = F.substring_index(item, "-", 1)
    groups = [
        F.struct(F.lit(depth).alias("depth"), F.substring_index(code, ".", depth).alias("product_group"))
        for depth in range(widest, LEVELS + 1)
    ]
    parts = F.size(F.split(code, "[.]"))
    return F.filter(F.array(*groups), lambda group: group["depth"] <= parts)


def group_changes(links: DataFrame, widest: int) -> DataFrame:
    """Number of links and their mean logarithm by country, product_group, depth and period.

    Links of the same code are added up first, so each is sent once, not once for each of its groups.
    """
    code = F.substring_index("item", "-", 1).alias("code")
    codes = links.groupBy("country", code, "period").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log("link")).alias("logs"))
    grouped = codes.select("country", "period", "n", "logs", F.inline(product_groups("code", widest)))
    return grouped.groupBy("country", "product_group", "depth", "period").agg(
        F.sum("n").alias("series"), (F.sum("logs") / F.sum("n")).alias("change")
    )


RATIOS_SQL = """
latest AS (
    SELECT country, item, year, month, max(index) AS index
    FROM (SELECT *, rank() OVER (PARTITION BY country, item, year, month ORDER BY published_at DESC) AS age FROM item_links)
    WHERE age = 1
    GROUP BY country, item, year, month
),
ratios AS (
    SELECT country, item, year * 12 + month - 1 AS period, string_split(split_part(item, '-', 1), '.') AS code,
        CASE WHEN index >= 10 THEN index / 100 ELSE index END AS link
    FROM latest
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND isfinite(index) AND index > 0
)"""


# ---------------------------------------------------------------- product groups


def inflation_by_product_group(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and annual price change of every product group of every country.

    A group's link is the geometric mean of its series' current links. ``annual``
    multiplies the group's links of twelve calendar months and is null if one of
    them has none.
    """
    monthly = group_changes(current_ratios(item_links(spark, folder)), widest=1)
    year = Window.partitionBy("country", "product_group").orderBy("period").rangeBetween(-11, 0)
    annual = F.when(F.count(F.lit(1)).over(year) == 12, F.exp(F.sum("change").over(year)))
    return monthly.select(
        "country", "product_group", "depth", *_year_month(), "series", F.exp("change").alias("link"), annual.alias("annual")
    )


INFLATION_BY_PRODUCT_GROUP_SQL = f"""
WITH {RATIOS_SQL},
monthly AS (
    SELECT country, array_to_string(code[1:depth], '.') AS product_group, depth, period, count(*) AS series,
        exp(avg(ln(link))) AS link
    FROM ratios, (VALUES (1), (2), (3), (4)) AS levels(depth)
    WHERE depth <= len(code)
    GROUP BY ALL
)
SELECT m.country, m.product_group, m.depth, CAST(m.period // 12 AS INT) AS year, CAST(m.period % 12 + 1 AS INT) AS month,
    m.series, m.link, CASE WHEN count(*) = 12 THEN product(y.link) END AS annual
FROM monthly m
JOIN monthly y ON y.country = m.country AND y.product_group = m.product_group AND y.period BETWEEN m.period - 11 AND m.period
GROUP BY m.country, m.product_group, m.depth, m.period, m.series, m.link
"""


# ---------------------------------------------------------------- complete series


def imputed_item_links(spark: SparkSession, folder: str) -> DataFrame:
    """A link for every series and month from its first to its last, gaps filled from similar products.

    A missing link is the geometric mean of the links of that country and month in
    the series' narrowest product group that has any; ``depth`` says which. It is
    null for links that the series has itself. Months in which a country has no link
    at all stay out.

    Only the gaps are looked up. They are found from each series' own months and its
    country's, both of which are as many as the calendar has. Series with the same code
    have the same fillers, so each is worked out once for all of them.
    """
    # Months, means and gaps all begin with the series.
    links = current_ratios(item_links(spark, folder))
    series = stored(
        links.groupBy(*SERIES).agg(
            F.collect_list(F.struct("period", "link")).alias("own"), F.min("period").alias("first"), F.max("period").alias("last")
        ),
        "series",
    )
    links = series.select(*SERIES, F.inline("own"))
    months = links.groupBy("country").agg(F.collect_set("period").alias("months"))
    inside = F.filter("months", lambda m: (m > F.col("first")) & (m < F.col("last")))
    gaps = (
        series.join(F.broadcast(months), "country")
        .select(
            *SERIES,
            F.substring_index("item", "-", 1).alias("code"),
            F.array_except(inside, F.col("own.period")).alias("missing"),
        )
    )

    means = group_changes(links, widest=0).withColumn("link", F.exp("change"))
    filler = ["country", "code", "period"]
    asked = gaps.select("country", "code", F.explode("missing").alias("period")).distinct()
    fillers = (
        asked.select(*filler, F.inline(product_groups("code", widest=0)))
        .join(means, ["country", "period", "depth", "product_group"])
        .groupBy(*filler)
        .agg(F.max_by("link", "depth").alias("link"), F.max("depth").alias("depth"))
        .groupBy("country", "code")
        .agg(F.map_from_entries(F.collect_list(F.struct("period", F.struct("link", "depth")))).alias("fillers"))
    )
    # Gaps travel as one list for each series.
    found = F.transform(
        "missing", lambda p: F.struct(p.alias("period"), F.col("fillers")[p]["link"].alias("link"), F.col("fillers")[p]["depth"].alias("depth"))
    )
    filled = gaps.join(fillers, ["country", "code"]).select(*SERIES, F.inline(found))
    held = series.select(*SERIES, F.inline("own")).withColumn("depth", F.lit(None).cast("int"))
    return held.unionByName(filled).select(*SERIES, *_year_month(), "link", "depth")


IMPUTED_ITEM_LINKS_SQL = f"""
WITH {RATIOS_SQL},
spans AS (SELECT country, item, code, min(period) AS first, max(period) AS last FROM ratios GROUP BY ALL),
months AS (SELECT DISTINCT country, period FROM ratios),
gaps AS (
    SELECT s.country, s.item, s.code, m.period
    FROM spans s JOIN months m ON m.country = s.country AND m.period BETWEEN s.first AND s.last
    ANTI JOIN ratios r ON r.country = s.country AND r.item = s.item AND r.period = m.period
),
levels AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) AS levels(depth)),
means AS (
    SELECT country, period, depth, code[1:depth] AS shared, exp(avg(ln(link))) AS link
    FROM ratios, levels WHERE depth <= len(code) GROUP BY ALL
),
filled AS (
    SELECT g.country, g.item, g.period, max_by(m.link, m.depth) AS link, max(m.depth) AS depth
    FROM gaps g JOIN means m ON m.country = g.country AND m.period = g.period AND m.shared = g.code[1:m.depth]
    GROUP BY ALL
)
SELECT country, item, CAST(period // 12 AS INT) AS year, CAST(period % 12 + 1 AS INT) AS month, link, depth
FROM (SELECT country, item, period, link, NULL AS depth FROM ratios UNION ALL SELECT * FROM filled)
"""


# ---------------------------------------------------------------- fixed base


def fixed_base_levels(prices: DataFrame, base_year: int) -> DataFrame:
    """Delivered country links chained into levels that average 100 in the base year; see ``fixed_base_price_index``."""
    named = prices.withColumn("country", F.upper(F.trim("country"))).where(F.col("country").isNotNull())
    links = as_ratios(named).groupBy("country", _period().alias("period")).agg(F.avg("index").alias("link"))
    months = Window.partitionBy("country").orderBy("period")
    change = F.log("link")
    chained = links.withColumns(
        {
            "chained": F.exp(F.sum(change).over(months.rowsBetween(Window.unboundedPreceding, 0))),
            "year_ago": F.count(F.lit(1)).over(months.rangeBetween(-12, -12)),
            "year_change": F.exp(F.sum(change).over(months.rangeBetween(-11, 0))),
            "skipped": F.coalesce(F.col("period") - F.lag("period").over(months) - 1, F.lit(0)).cast("int"),
        }
    )
    in_base = F.when(F.floor(F.col("period") / 12) == base_year, F.col("chained"))
    base = F.avg(in_base).over(Window.partitionBy("country"))
    return chained.select(
        "country",
        *_year_month(),
        "link",
        (100 * F.col("chained") / base).alias("level"),
        F.when(F.col("year_ago") > 0, F.col("year_change")).alias("annual"),
        "skipped",
    )


def fixed_base_price_index(spark: SparkSession, folder: str, base_year: int = 2015) -> DataFrame:
    """Each country's continuous price index, on average 100 in the base year, with annual inflation.

    Deliveries of a month are averaged; case and outer spaces of country names don't
    matter. A month without a link has no row and leaves the level as it was;
    ``skipped`` counts such months before a row. ``level`` is null for countries
    without a link in the base year, and ``annual`` where the same month of the
    previous year has none.
    """
    return fixed_base_levels(price_links(spark, folder), base_year)


COUNTRY_LINKS_SQL = """
links AS (
    SELECT upper(trim(country)) AS country, year * 12 + month - 1 AS period,
        avg(CASE WHEN index >= 10 THEN index / 100 ELSE index END) AS link
    FROM price_index_by_month
    WHERE country IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12 AND isfinite(index) AND index > 0
    GROUP BY upper(trim(country)), year * 12 + month - 1
)"""

FIXED_BASE_PRICE_INDEX_SQL = f"""
WITH {COUNTRY_LINKS_SQL},
chained AS (
    SELECT l.country, l.period, l.link, product(b.link) AS level,
        count(*) FILTER (b.period = l.period - 12) AS year_ago, product(b.link) FILTER (b.period > l.period - 12) AS annual,
        max(b.period) FILTER (b.period < l.period) AS before
    FROM links l JOIN links b ON b.country = l.country AND b.period <= l.period
    GROUP BY l.country, l.period, l.link
),
bases AS (SELECT country, avg(level) AS level FROM chained WHERE period // 12 = 2015 GROUP BY country)
SELECT c.country, CAST(period // 12 AS INT) AS year, CAST(period % 12 + 1 AS INT) AS month, c.link,
    100 * c.level / b.level AS level, CASE WHEN year_ago > 0 THEN annual END AS annual,
    CAST(coalesce(period - before - 1, 0) AS INT) AS skipped
FROM chained c LEFT JOIN bases b ON b.country = c.country
"""


# ---------------------------------------------------------------- exchange rates


def exchange_rate_pass_through(spark: SparkSession, folder: str, longest_lag: int = 12) -> DataFrame:
    """How consumer prices of each economy follow its currency's rate after 0 to ``longest_lag`` months.

    Both are monthly changes, as logarithms. ``elasticity`` is the least-squares
    slope of the price change on the rate change so many calendar months earlier,
    ``correlation`` their correlation, and ``months`` the number of such pairs. Both
    measures are null if all price or all rate changes are equal.
    """
    prices = fixed_base_price_index(spark, folder).select(
        F.col("country").alias("name"), _period().alias("period"), F.log("link").alias("price")
    )
    rates = rate_links(load_table(spark, folder, "currency_rates")).select(
        F.col("currency").alias("code"), _period().alias("rate_period"), F.log("link").alias("rate")
    )
    economies = load_table(spark, folder, "economies").select("country", "currency")
    lags = F.explode(F.sequence(F.lit(0), F.lit(longest_lag)))
    pairs = (
        economies.join(prices, F.upper(F.trim("country")) == F.col("name"))
        .withColumn("lag", lags)
        .join(rates, (F.upper("currency") == F.col("code")) & (F.col("period") - F.col("lag") == F.col("rate_period")))
    )
    varied = (F.min("price") < F.max("price")) & (F.min("rate") < F.max("rate"))
    return pairs.groupBy("country", "currency", "lag").agg(
        F.count(F.lit(1)).alias("months"),
        F.when(varied, F.regr_slope("price", "rate")).alias("elasticity"),
        F.when(varied, F.corr("price", "rate")).alias("correlation"),
    )


EXCHANGE_RATE_PASS_THROUGH_SQL = f"""
WITH {COUNTRY_LINKS_SQL},
rates AS (SELECT currency, year * 12 + month - 1 AS period, ln(link) AS rate FROM ({CURRENCY_RATE_LINKS})),
pairs AS (
    SELECT e.country, e.currency, lag, ln(l.link) AS price, r.rate
    FROM economies e JOIN links l ON l.country = upper(trim(e.country)), range(0, 13) AS lags(lag), rates r
    WHERE r.currency = upper(e.currency) AND r.period = l.period - lag
)
SELECT country, currency, CAST(lag AS INT) AS lag, count(*) AS months,
    CASE WHEN min(price) < max(price) AND min(rate) < max(rate) THEN regr_slope(price, rate) END AS elasticity,
    CASE WHEN min(price) < max(price) AND min(rate) < max(rate) THEN corr(price, rate) END AS correlation
FROM pairs GROUP BY ALL
"""


# ---------------------------------------------------------------- core inflation


def core_inflation(spark: SparkSession, folder: str, trim: int = 10) -> DataFrame:
    """Median and trimmed mean of each country's price changes, which a few extreme ones don't move.

    ``trim`` percent of a month's links, rounded down, are left out at each end.
    ``annual`` multiplies the trimmed means of twelve calendar months and is null if
    one of them has no link. ``rising`` and ``falling`` count links above and below 1.

    Equal links are counted first, so sorting a month's links takes one row for each
    different value, not one for each series.
    """
    if not 0 <= trim < 50:
        raise ValueError("trim must be at least 0 and less than 50 percent")
    values = current_ratios(item_links(spark, folder)).groupBy("country", "period", "link").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("country", "period")
    placed = values.withColumns(
        {
            "end": F.sum("n").over(month.orderBy("link").rowsBetween(Window.unboundedPreceding, 0)),
            "series": F.sum("n").over(month),
        }
    ).withColumns({"first": F.col("end") - F.col("n"), "cut": F.floor(F.col("series") * trim / 100)})

    def holds(place: Column) -> Column:
        return ((F.col("first") <= place) & (place < F.col("end"))).cast("int")

    middle = holds(F.floor((F.col("series") - 1) / 2)) + holds(F.floor(F.col("series") / 2))
    left = F.greatest(F.least("end", F.col("series") - F.col("cut")) - F.greatest("first", "cut"), F.lit(0))
    monthly = placed.groupBy("country", "period").agg(
        F.sum("n").alias("series"),
        (F.sum(F.col("link") * middle) / 2).alias("median"),
        (F.sum(F.col("link") * left) / F.sum(left)).alias("trimmed"),
        F.sum(F.when(F.col("link") > 1, F.col("n")).otherwise(0)).alias("rising"),
        F.sum(F.when(F.col("link") < 1, F.col("n")).otherwise(0)).alias("falling"),
    )
    year = Window.partitionBy("country").orderBy("period").rangeBetween(-11, 0)
    annual = F.when(F.count(F.lit(1)).over(year) == 12, F.exp(F.sum(F.log("trimmed")).over(year)))
    return monthly.select(
        "country", *_year_month(), "series", "median", "trimmed", "rising", "falling", annual.alias("annual")
    )


CORE_INFLATION_SQL = f"""
WITH {RATIOS_SQL},
placed AS (
    SELECT country, period, link, row_number() OVER (PARTITION BY country, period ORDER BY link) AS place,
        count(*) OVER (PARTITION BY country, period) AS series
    FROM ratios
),
monthly AS (
    SELECT country, period, count(*) AS series, median(link) AS median,
        avg(link) FILTER (place > series * 10 // 100 AND place <= series - series * 10 // 100) AS trimmed,
        count(*) FILTER (link > 1) AS rising, count(*) FILTER (link < 1) AS falling
    FROM placed
    GROUP BY country, period
)
SELECT m.country, CAST(m.period // 12 AS INT) AS year, CAST(m.period % 12 + 1 AS INT) AS month, m.series, m.median, m.trimmed,
    m.rising, m.falling, CASE WHEN count(*) = 12 THEN product(y.trimmed) END AS annual
FROM monthly m
JOIN monthly y ON y.country = m.country AND y.period BETWEEN m.period - 11 AND m.period
GROUP BY ALL
"""
