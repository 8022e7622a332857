"""Exchange-rate jobs over daily quotes (table ``currency_rates``).

Quotes are in home-currency units per ``nominal`` units of a foreign
currency. Currency codes arrive in mixed case and are upper-cased first;
republished quotes are resolved to the latest publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from chainprice.plans import indices
from chainprice.plans.oracles import LATEST_CURRENCY_RATES
from chainprice.sources import load_table


def _unit_rate(rate: F.Column, nominal: F.Column) -> F.Column:
    return F.when(rate.isNotNull() & (nominal != 0), rate / nominal)


def current_quotes(quotes: DataFrame) -> DataFrame:
    """Latest quote per (currency, rate_date, source), ties resolved by the largest rate and nominal."""
    keyed = quotes.withColumn("currency", F.upper("currency"))
    latest = keyed.groupBy("currency", "rate_date", "source").agg(
        F.max(F.struct("published_at", "rate")).alias("_r"),
        F.max(F.struct("published_at", "nominal")).alias("_n"),
    )
    rate, nominal = F.col("_r.rate"), F.col("_n.nominal")
    return latest.select(
        "currency",
        "rate_date",
        "source",
        nominal.alias("nominal"),
        rate.alias("rate"),
        _unit_rate(rate, nominal).alias("unit_rate"),
        F.col("_r.published_at").alias("published_at"),
    )


def latest_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Current quote per currency, date and quoting desk."""
    return current_quotes(load_table(spark, folder, "currency_rates"))


def monthly_averages(quotes: DataFrame) -> DataFrame:
    """Mean unit rate per currency and month over current, positive quotes."""
    usable = current_quotes(quotes).where(F.col("rate") > 0)
    return usable.groupBy(
        "currency", F.year("rate_date").alias("year"), F.month("rate_date").alias("month")
    ).agg(
        F.avg("unit_rate").alias("avg_unit_rate"),
        F.count(F.lit(1)).alias("quotes"),
        F.countDistinct("rate_date").alias("days"),
    )


def monthly_average_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly average exchange rate per currency, home units per unit of the currency."""
    return monthly_averages(load_table(spark, folder, "currency_rates"))


def rate_links(quotes: DataFrame) -> DataFrame:
    """Month-on-month ratio of each currency's monthly average rate.

    Only months whose previous calendar month has an average give a link.
    The window runs over monthly averages, at most one row per currency and
    month, so its partitions stay small whatever the number of quotes.
    """
    avg = monthly_averages(quotes).select(
        "currency", "year", "month", "avg_unit_rate", (F.col("year") * 12 + F.col("month") - 1).alias("_p")
    )
    w = Window.partitionBy("currency").orderBy("_p")
    prev = avg.select(
        "currency",
        "year",
        "month",
        "avg_unit_rate",
        F.lag("avg_unit_rate").over(w).alias("_prev"),
        (F.col("_p") - F.lag("_p").over(w)).alias("_step"),
    )
    return prev.where(F.col("_step") == 1).select(
        "currency", "year", "month", (F.col("avg_unit_rate") / F.col("_prev")).alias("link")
    )


def currency_rate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Month-on-month links of monthly average exchange rates."""
    return rate_links(load_table(spark, folder, "currency_rates"))


def rate_quarter_index(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter index of each currency's average rate, by the price index formula."""
    links = rate_links(load_table(spark, folder, "currency_rates"))
    return indices.quarter_index(links, keys=("currency",), value="link")


def rate_ytd_index(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date index of each currency's average rate, by the price index formula."""
    links = rate_links(load_table(spark, folder, "currency_rates"))
    return indices.ytd_index(links, keys=("currency",), value="link")


def day_rates(quotes: DataFrame) -> DataFrame:
    """Mean unit rate per currency and date over the quoting desks' current, positive quotes."""
    usable = current_quotes(quotes).where(F.col("rate") > 0)
    return usable.groupBy("currency", "rate_date").agg(F.avg("unit_rate").alias("day_rate"))


def cross_rates(spark: SparkSession, folder: str, base: str = "QCU") -> DataFrame:
    """Daily cross rate of every currency against a base currency: units of base per unit.

    The base side holds at most one row per calendar day; Spark broadcasts it
    when its estimated size is under the broadcast threshold.
    """
    days = day_rates(load_table(spark, folder, "currency_rates"))
    base_code = base.upper()
    base_days = days.where(F.col("currency") == base_code).select("rate_date", F.col("day_rate").alias("_base"))
    others = days.where(F.col("currency") != base_code)
    return others.join(base_days, "rate_date").select(
        "currency", "rate_date", (F.col("day_rate") / F.col("_base")).alias("cross_rate")
    )


def official_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One rate per currency for every calendar day between its first and last quote.

    A day's rate is the median of the desks' current quotes, so no single desk can move
    it far. Days without quotes, such as holidays, take the last day that has some; its
    date is ``quote_date``. Each quoted day is repeated until the next one, so no
    calendar has to be joined.
    """
    quotes = current_quotes(load_table(spark, folder, "currency_rates"))
    usable = quotes.where((F.col("rate") > 0) & (F.col("rate") < float("inf")) & (F.col("nominal") > 0))
    days = usable.groupBy("currency", F.col("rate_date").alias("quote_date")).agg(
        F.median("unit_rate").alias("rate"), F.count(F.lit(1)).alias("sources")
    )
    following = F.lead("quote_date").over(Window.partitionBy("currency").orderBy("quote_date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("quote_date"))
    filled = days.withColumn("last", last).withColumn("rate_date", F.explode(F.sequence("quote_date", "last")))
    return filled.select("currency", "rate_date", "quote_date", "rate", "sources")


#: Reference SQL for DuckDB: a calendar for each currency, joined to the last quoted day.
OFFICIAL_DAILY_RATES_SQL = f"""
WITH quoted AS (
    SELECT currency, rate_date AS quote_date, median(unit_rate) AS rate, count(*) AS sources
    FROM ({LATEST_CURRENCY_RATES})
    WHERE isfinite(rate) AND rate > 0 AND nominal > 0
    GROUP BY ALL
),
calendar AS (
    SELECT currency, CAST(unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY)) AS DATE) AS rate_date
    FROM quoted
    GROUP BY currency
)
SELECT c.currency, c.rate_date, q.quote_date, q.rate, q.sources
FROM calendar c ASOF JOIN quoted q ON q.currency = c.currency AND q.quote_date <= c.rate_date
"""
