"""Analytical jobs on the link panels: seasonality, forecasting, clustering, anomalies, aggregation.

All are grouped aggregates, joins and windows over bounded partitions (a
series' months or a country's months), so they scale with the number of
series; the one model fit (k-means) is Spark ML's distributed estimator.
Links that were sent as percentages are turned into ratios first, where series
are compared with each other. Null and NaN links have no value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainprice.jobs.country import price_links
from chainprice.jobs.items import SERIES, SERIES_MONTH, by_series, current_links, item_links
from chainprice.jobs.rates import monthly_averages, rate_links
from chainprice.jobs.trade import current_trade
from chainprice.operators.validate import RATIO_HIGH, RATIO_LOW, as_ratios
from chainprice.sources import load_table
from chainprice.sources.tables import stored


def _known_month() -> Column:
    return F.col("year").isNotNull() & F.col("month").between(1, 12)


def _period(year: str = "year", month: str = "month") -> Column:
    return F.col(year) * 12 + F.col(month) - 1


# ---------------------------------------------------------------- seasonality


def seasonal_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal factor of each calendar month and seasonally adjusted levels, per country.

    The factor of month m is the geometric mean of the country's month-m
    links over the geometric mean of those twelve monthly means, so the
    factors of a country's observed months multiply to 1. Adjusted links are links
    over their month's factor. Levels chain links from the preceding December, and
    are null from a year's first missing month on, since nobody knows how prices moved
    in it. Output: country, year, month, link, seasonal_factor, adjusted_link,
    level, adjusted_level.
    """
    links = as_ratios(price_links(spark, folder)).groupBy("country", "year", "month").agg(F.avg("index").alias("link"))
    logs = links.withColumn("_l", F.log("link"))
    by_month = logs.groupBy("country", "month").agg(F.avg("_l").alias("_m"))
    overall = by_month.groupBy("country").agg(F.avg("_m").alias("_all"))
    factors = by_month.join(overall, "country").select(
        "country", "month", F.exp(F.col("_m") - F.col("_all")).alias("seasonal_factor")
    )
    adj = links.join(factors, ["country", "month"]).withColumn(
        "adjusted_link", F.col("link") / F.col("seasonal_factor")
    )
    w = Window.partitionBy("country", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    unbroken = F.count(F.lit(1)).over(w) == F.col("month")
    return adj.select(
        "country",
        "year",
        "month",
        "link",
        "seasonal_factor",
        "adjusted_link",
        F.when(unbroken, F.exp(F.sum(F.log("link")).over(w))).alias("level"),
        F.when(unbroken, F.exp(F.sum(F.log("adjusted_link")).over(w))).alias("adjusted_level"),
    )


# ---------------------------------------------------------------- forecasting

HOLDOUT_START = (2025, 12)
MIN_HISTORY = 24


def link_forecast(
    spark: SparkSession, folder: str, holdout_start: tuple[int, int] = HOLDOUT_START, months: int = 12
) -> DataFrame:
    """Forecast each variety's links over a twelve-month holdout from earlier values only.

    The forecast is the series' median link times a month-of-year effect: the
    median ratio of links to their own series' median in that calendar month,
    over all series of the same country and product class. So each series keeps
    its own scale, also one that is sent as percentages. Medians resist sharp
    jumps, and pooling gives the effect enough data where a history is short.
    Series need at least 24 values before the holdout and one inside it.
    """
    start = holdout_start[0] * 12 + holdout_start[1] - 1
    cur = current_links(item_links(spark, folder)).where(_known_month() & F.col("index").isNotNull() & ~F.isnan("index"))
    cur = cur.withColumns({"_p": _period(), "item_class": F.substring_index("item", "-", 1)})
    base = cur.where(F.col("_p") < start).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("index", 0.5, 10000).alias("_base")
    )
    placed = cur.join(base.where(F.col("_n") >= MIN_HISTORY), list(SERIES))
    season = placed.where((F.col("_p") < start) & (F.col("_base") > 0)).groupBy("country", "item_class", "month").agg(
        F.percentile_approx(F.col("index") / F.col("_base"), 0.5, 10000).alias("_effect")
    )
    cells = placed.where((F.col("_p") >= start) & (F.col("_p") < start + months))
    return cells.join(season, ["country", "item_class", "month"], "left").select(
        "country",
        "item",
        "year",
        "month",
        (F.col("_base") * F.coalesce(F.col("_effect"), F.lit(1.0))).alias("forecast"),
    )


# ---------------------------------------------------------------- clustering


def series_features(links: DataFrame) -> DataFrame:
    """Per variety series: trend (mean log link), volatility (its standard deviation), seasonality.

    Seasonality is the standard deviation of the series' twelve calendar-month
    mean log links. Computed from current links.
    """
    logs = as_ratios(current_links(links)).withColumn("_l", F.log("index"))
    stats = logs.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("months"), F.avg("_l").alias("trend"), F.stddev_samp("_l").alias("volatility")
    )
    by_month = logs.groupBy(*SERIES, "month").agg(F.avg("_l").alias("_m"))
    seas = by_month.groupBy(*SERIES).agg(F.stddev_pop("_m").alias("seasonality"))
    return stats.join(seas, list(SERIES)).na.fill(0.0, ["volatility", "seasonality"])


def series_clusters(spark: SparkSession, folder: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster variety series by trend, volatility and seasonality with distributed k-means.

    Features are standardised so that no one of them dominates the distance.
    Output: country, item, months, trend, volatility, seasonality, cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Scaling and each round of the clustering read the features again.
    feats = stored(series_features(item_links(spark, folder)), "series_features")
    assembled = VectorAssembler(inputCols=["trend", "volatility", "seasonality"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "country", "item", "months", "trend", "volatility", "seasonality", F.col("cluster").cast("int")
    )


# ---------------------------------------------------------------- anomalies

SUSPECT_SCORE = 6.0


def link_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score every item link against its series' history with a robust z-score.

    score = |log link - series median| / (1.4826 * median absolute deviation),
    with the series' current plausible links as history. Links that are not
    plausible ratios (null, NaN, percentages, zero or negative) get no score
    and are suspect outright. Output: the link's key, published_at, index,
    score, suspect, reason.
    """
    v = F.col("index")
    plausible = v.isNotNull() & ~F.isnan(v) & (v > RATIO_LOW) & (v < RATIO_HIGH)
    named = F.col("country").isNotNull() & F.col("item").isNotNull()
    # Links are shuffled once, by series. All that follows from a series' history is found where its links are.
    latest = Window.partitionBy(*SERIES_MONTH).orderBy(F.desc("published_at"), F.desc("index"))
    series = Window.partitionBy(*SERIES)
    links = by_series(item_links(spark, folder)).withColumn("_current", F.row_number().over(latest) == 1)
    links = links.withColumn("_l", F.when(plausible & named, F.log(F.when(plausible, v))))
    history = F.col("_current") & _known_month()
    links = links.withColumn("_med", F.percentile_approx(F.when(history, F.col("_l")), 0.5, 10000).over(series))
    links = links.withColumn("_apart", F.abs(F.col("_l") - F.col("_med")))
    links = links.withColumn("_own", F.percentile_approx(F.when(history, F.col("_apart")), 0.5, 10000).over(series))
    # A series that hardly ever changes is measured by its country's deviations.
    # Neither the condition nor the join filters links. Spark would filter before the shuffle, and so shuffle twice.
    changed = F.when(history & (F.col("_apart") > 0), F.col("_apart"))
    common = links.groupBy(F.col("country").alias("_country")).agg(F.percentile_approx(changed, 0.5, 10000).alias("_common"))
    mad = F.when(F.col("_own") > 0, F.col("_own")).otherwise(F.col("_common"))
    same = F.col("country").eqNullSafe(F.col("_country"))
    scored = links.join(F.broadcast(common), same, "left").withColumn("_mad", mad).withColumn(
        "score", F.when(F.col("_mad") > 0, F.col("_apart") / (F.lit(1.4826) * F.col("_mad")))
    )
    reason = F.when(~plausible | v.isNull(), F.lit("not_a_ratio")).when(
        F.col("score") > SUSPECT_SCORE, F.lit("outlier")
    )
    return scored.select(
        "country", "item", "year", "month", "published_at", "index", "score",
        reason.isNotNull().alias("suspect"), reason.alias("reason"),
    )


# ---------------------------------------------------------------- headline


def headline_from_items(spark: SparkSession, folder: str) -> DataFrame:
    """Country headline link per month as the geometric mean of current variety links.

    An unweighted geometric mean (the Jevons elementary index) of the current
    links of all varieties, set beside the delivered country link (mean of its
    deliveries, whatever the case and outer spaces of their country name) and
    their difference.
    """
    items = as_ratios(current_links(item_links(spark, folder)))
    head = items.groupBy("country", "year", "month").agg(
        F.exp(F.avg(F.log("index"))).alias("headline_link"), F.count(F.lit(1)).alias("items")
    )
    delivered = _country_price_links(spark, folder).withColumnRenamed("price_link", "delivered_link")
    both = head.withColumn("name", _name()).join(delivered, ["name", "year", "month"], "left").drop("name")
    return both.withColumn("difference", F.col("headline_link") - F.col("delivered_link"))


# ---------------------------------------------------------------- exchange-rate indicators


def _name(country: str = "country") -> Column:
    """A country's name without what feeds get wrong: case and outer spaces."""
    return F.upper(F.trim(country))


def _country_price_links(spark: SparkSession, folder: str) -> DataFrame:
    """The mean delivered link by name, year and month."""
    links = as_ratios(price_links(spark, folder)).withColumn("name", _name())
    return links.groupBy("name", "year", "month").agg(F.avg("index").alias("price_link"))


def exchange_rate_indicators(spark: SparkSession, folder: str, base: str = "QCU") -> DataFrame:
    """Monthly exchange-rate indicators per quoted currency, from rates, prices and trade together.

    Per currency and month: the average rate (home units per unit), its
    month-on-month link, the mean price link of the economies using the
    currency, the real rate link against the base currency, and the month's
    exports and imports invoiced in the currency, converted to home units at the
    average rate, with their balance.

    The real rate link is rate link times price link, over the same of the base
    currency. So the home unit, whose prices are unknown, cancels out. It is null
    in months for which either currency lacks a rate or price link.
    """
    quotes = load_table(spark, folder, "currency_rates")
    avg = monthly_averages(quotes).select("currency", "year", "month", "avg_unit_rate")
    links = rate_links(quotes)
    econ = load_table(spark, folder, "economies").select("country", _name().alias("name"), F.upper("currency").alias("currency"))
    prices = (
        _country_price_links(spark, folder)
        .join(econ, "name")
        .groupBy("currency", "year", "month")
        .agg(F.avg("price_link").alias("price_link"))
    )
    trade = current_trade(load_table(spark, folder, "trade_turnover")).where(
        F.col("value").isNotNull() & F.col("currency").isNotNull()
    )
    flows = trade.groupBy(F.upper("currency").alias("currency"), "year", "month").agg(
        F.sum(F.when(F.col("flow") == "export", F.col("value"))).alias("_exp"),
        F.sum(F.when(F.col("flow") == "import", F.col("value"))).alias("_imp"),
    )
    out = (
        avg.join(links, ["currency", "year", "month"], "left")
        .join(prices, ["currency", "year", "month"], "left")
        .join(flows, ["currency", "year", "month"], "left")
    )
    exports = F.coalesce(F.col("_exp"), F.lit(0.0)) * F.col("avg_unit_rate")
    imports = F.coalesce(F.col("_imp"), F.lit(0.0)) * F.col("avg_unit_rate")
    # A month has one row per currency, so this window's partitions stay small.
    value = F.col("link") * F.col("price_link")
    base_value = F.max(F.when(F.col("currency") == base.upper(), value)).over(Window.partitionBy("year", "month"))
    return out.select(
        "currency",
        "year",
        "month",
        "avg_unit_rate",
        F.col("link").alias("rate_link"),
        "price_link",
        (value / base_value).alias("real_rate_link"),
        exports.alias("exports_home"),
        imports.alias("imports_home"),
        (exports - imports).alias("balance_home"),
    )


def partner_weights(trade: DataFrame) -> DataFrame:
    """Each partner's weight in a country's trade: country, partner and weight, which sum to 1 per country.

    ``trade`` holds current records. Values in different currencies can't be
    added, so shares are taken within each currency of record and then averaged,
    each currency counting by its number of records. Records without a partner,
    value or currency have no part in it.
    """
    known = trade.where("partner IS NOT NULL AND currency IS NOT NULL AND abs(value) > 0")
    flows = known.groupBy("country", F.upper("currency").alias("currency"), "partner").agg(
        F.sum(F.abs("value")).alias("value"), F.count(F.lit(1)).alias("records")
    )
    of_currency, of_country = Window.partitionBy("country", "currency"), Window.partitionBy("country")
    share = F.col("value") / F.sum("value").over(of_currency)
    part = F.sum("records").over(of_currency) / F.sum("records").over(of_country)
    shares = flows.select("country", "partner", share.alias("share"), part.alias("part"))
    return shares.groupBy("country", "partner").agg(F.sum(F.col("share") * F.col("part")).alias("weight"))


def real_effective_rate_index(spark: SparkSession, folder: str) -> DataFrame:
    """Trade-weighted real effective exchange rate of each reporting economy, monthly.

    For reporter c and partner p, both with quoted currencies, the bilateral
    real link is the month-on-month change of p's currency in units of c's
    (cross of the two home-unit averages) times p's price link over c's. The
    effective link is the geometric mean over the month's partners, weighted by
    ``partner_weights``. A rise means c's partners became dearer in real terms,
    that is c depreciated in real terms.

    The index chains the links of consecutive months. After a month without a
    link a new chain begins, since the change over the gap is unknown.
    ``chain_start`` is the first month of a row's chain; the month before it is 1.
    Output: country, year, month, partners, reer_link, chain_start, reer_index.
    """
    econ = load_table(spark, folder, "economies").select("country", _name().alias("name"), F.upper("currency").alias("currency"))
    rates = rate_links(load_table(spark, folder, "currency_rates"))
    moves = (
        _country_price_links(spark, folder)
        .join(econ, "name")
        .join(rates, ["currency", "year", "month"])
        .select("country", "year", "month", (F.log("link") + F.log("price_link")).alias("move"))
    )
    weights = partner_weights(current_trade(load_table(spark, folder, "trade_turnover")))
    abroad = moves.select(F.col("country").alias("partner"), "year", "month", F.col("move").alias("partner_move"))
    pairs = weights.where("partner != country").join(moves, "country").join(abroad, ["partner", "year", "month"])
    effective = pairs.groupBy("country", "year", "month").agg(
        (F.sum(F.col("weight") * (F.col("partner_move") - F.col("move"))) / F.sum("weight")).alias("change"),
        F.count(F.lit(1)).alias("partners"),
    )
    # Months of one unbroken chain differ from their rank by the same number.
    months = Window.partitionBy("country").orderBy("year", "month")
    effective = effective.withColumn("chain", F.col("year") * 12 + F.col("month") - F.row_number().over(months))
    so_far = Window.partitionBy("country", "chain").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return effective.select(
        "country",
        "year",
        "month",
        "partners",
        F.exp("change").alias("reer_link"),
        F.min(F.make_date("year", "month", F.lit(1))).over(so_far).alias("chain_start"),
        F.exp(F.sum("change").over(so_far)).alias("reer_index"),
    )
