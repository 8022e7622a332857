"""Trade-turnover jobs (table ``trade_turnover``).

A trade record is one (country, partner, commodity, flow, year, month);
revised records are resolved to their current row before anything is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from chainprice.jobs.rates import monthly_averages
from chainprice.plans.oracles import CURRENT_TRADE, MONTHLY_AVERAGE_RATES, TURNOVER_CONVERTED
from chainprice.sources import load_table
from chainprice.sources.tables import stored

RECORD = ("country", "partner", "commodity", "flow", "year", "month")


def current_trade(trade: DataFrame) -> DataFrame:
    """Current row of every trade record, flows cleaned to 'export' and 'import'.

    The current row has the greatest published_at; ties go to the largest
    value (nulls last), then the least currency (nulls last). This is a single
    minimum over an ordering struct, combined map-side before the shuffle.
    """
    cleaned = trade.withColumn("flow", F.lower(F.trim("flow"))).where(F.col("flow").isin("export", "import"))
    order = F.struct(
        (-(F.col("published_at") - F.lit("1970-01-01").cast("timestamp_ntz"))).alias("t"),
        F.col("value").isNull().alias("vnull"),
        (-F.col("value")).alias("v"),
        F.col("currency").isNull().alias("cnull"),
        F.col("currency").alias("c"),
        F.col("value").alias("value"),
        F.col("published_at").alias("published_at"),
    )
    cur = cleaned.groupBy(*RECORD).agg(F.min(order).alias("_o"))
    return cur.select(
        *RECORD,
        F.col("_o.value").alias("value"),
        F.col("_o.c").alias("currency"),
        F.col("_o.published_at").alias("published_at"),
    )


def turnover_by_month(trade: DataFrame) -> DataFrame:
    cur = current_trade(trade)
    return cur.groupBy("country", "flow", "currency", "year", "month").agg(
        F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("records")
    )


def monthly_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly exports and imports per reporting country and currency of record."""
    return turnover_by_month(load_table(spark, folder, "trade_turnover"))


def _flow_total(flow: str) -> F.Column:
    return F.coalesce(F.max(F.when(F.col("flow") == flow, F.col("total_value"))), F.lit(0.0))


def trade_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Exports minus imports per country, currency and month."""
    monthly = turnover_by_month(load_table(spark, folder, "trade_turnover"))
    bal = monthly.groupBy("country", "currency", "year", "month").agg(
        _flow_total("export").alias("exports"), _flow_total("import").alias("imports")
    )
    return bal.withColumn("balance", F.col("exports") - F.col("imports"))


def partner_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's share of a country's yearly turnover per currency of record.

    The share's window runs over yearly partner totals, so a window partition
    holds one row per partner, not one per record.
    """
    cur = current_trade(load_table(spark, folder, "trade_turnover")).where(
        F.col("partner").isNotNull() & F.col("currency").isNotNull() & F.col("value").isNotNull()
    )
    per_partner = cur.groupBy("country", "currency", "year", "partner").agg(F.sum("value").alias("turnover"))
    total = F.sum("turnover").over(Window.partitionBy("country", "currency", "year"))
    return per_partner.select(
        "country",
        "currency",
        "year",
        "partner",
        "turnover",
        F.when(total != 0, F.col("turnover") / total).alias("share"),
    )


def turnover_converted(spark: SparkSession, folder: str) -> DataFrame:
    """Current trade rows converted to home-currency units at their month's average rate.

    Monthly averages hold one row per currency and month; Spark broadcasts
    them when their estimated size is under the broadcast threshold.
    """
    cur = current_trade(load_table(spark, folder, "trade_turnover")).where(
        F.col("value").isNotNull() & F.col("currency").isNotNull()
    )
    avg = monthly_averages(load_table(spark, folder, "currency_rates")).select(
        F.col("currency").alias("_cur"), F.col("year").alias("_y"), F.col("month").alias("_m"), "avg_unit_rate"
    )
    cond = (F.upper(cur["currency"]) == avg["_cur"]) & (cur["year"] == avg["_y"]) & (cur["month"] == avg["_m"])
    return cur.join(avg, cond, "left").select(
        *RECORD[:4],
        "year",
        "month",
        "currency",
        "value",
        (F.col("value") * F.col("avg_unit_rate")).alias("value_home"),
    )


def trade_mirror_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly trade from each exporter to each importer, as reported by either, in home-currency units.

    An export record of A with partner B and an import record of B with partner A
    describe the same trade. ``gap`` is what the importer reports less what the
    exporter does, null unless both report a converted value. ``unconverted`` counts
    the records of both that have none.
    """
    is_export = F.col("flow") == "export"
    records = turnover_converted(spark, folder).where(F.col("partner").isNotNull())
    mirrored = records.select(
        F.when(is_export, F.col("country")).otherwise(F.col("partner")).alias("exporter"),
        F.when(is_export, F.col("partner")).otherwise(F.col("country")).alias("importer"),
        "year",
        "flow",
        "value_home",
    )
    return (
        mirrored.groupBy("exporter", "importer", "year")
        .agg(
            F.sum(F.when(is_export, F.col("value_home"))).alias("exports"),
            F.sum(F.when(~is_export, F.col("value_home"))).alias("imports"),
            F.count(F.when(F.col("value_home").isNull(), 1)).alias("unconverted"),
        )
        .withColumn("gap", F.col("imports") - F.col("exports"))
    )


#: Reference SQL for DuckDB: both reports are summed up on their own and then joined.
TRADE_MIRROR_GAPS_SQL = f"""
WITH records AS (SELECT * FROM ({TURNOVER_CONVERTED}) WHERE partner IS NOT NULL),
exported AS (
    SELECT country AS exporter, partner AS importer, year, sum(value_home) AS exports, count(*) - count(value_home) AS missing
    FROM records WHERE flow = 'export' GROUP BY ALL
),
imported AS (
    SELECT partner AS exporter, country AS importer, year, sum(value_home) AS imports, count(*) - count(value_home) AS missing
    FROM records WHERE flow = 'import' GROUP BY ALL
)
SELECT exporter, importer, year, exports, imports,
    coalesce(e.missing, 0) + coalesce(i.missing, 0) AS unconverted, imports - exports AS gap
FROM exported e FULL JOIN imported i USING (exporter, importer, year)
"""


def partner_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly exports and imports of each country with each partner, in the country's own currency; positive ones only.

    Records in another currency are converted at the month's average rates of both. A
    record without both rates, a finite value or a partner abroad is left out.
    """
    value = F.col("value")
    current = current_trade(load_table(spark, folder, "trade_turnover")).where(
        (F.abs(value) < float("inf")) & (F.col("partner") != F.col("country"))
    )
    own = load_table(spark, folder, "economies").select("country", F.upper("currency").alias("own"))
    averages = monthly_averages(load_table(spark, folder, "currency_rates"))
    records = current.join(own, "country").withColumn("sent", F.upper("currency"))
    for of in ("sent", "own"):
        rates = averages.select(F.col("currency").alias(of), "year", "month", F.col("avg_unit_rate").alias(f"{of}_rate"))
        records = records.join(rates, [of, "year", "month"], "left")
    converted = F.when(F.col("sent") == F.col("own"), value).otherwise(value * F.col("sent_rate") / F.col("own_rate"))
    yearly = records.groupBy("country", "partner", "flow", "year").agg(F.sum(converted).alias("value"))
    return yearly.where(value > 0)


def third_market_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How much each country trades with every other one, and competes with it in third markets, by year.

    The third-market weight is the competitor's share of what a market imports from
    others than the country, averaged over markets by the country's exports to them. It
    joins yearly totals by market, so its size depends on the number of countries, not on
    that of trade records.
    """
    flows = stored(partner_flows(spark, folder), "partner_flows")
    exports, imports = (flows.where(F.col("flow") == flow).drop("flow") for flow in ("export", "import"))
    sold = exports.select("country", F.col("partner").alias("market"), "year", F.col("value").alias("sold"))
    bought = imports.select(F.col("country").alias("market"), F.col("partner").alias("competitor"), "year", "value")
    rivals = sold.join(bought, ["market", "year"]).where(F.col("competitor") != F.col("country"))
    market = F.sum("value").over(Window.partitionBy("country", "market", "year"))
    weights = {
        "import_weight": imports.withColumnRenamed("partner", "competitor"),
        "export_weight": exports.withColumnRenamed("partner", "competitor"),
        "third_market_weight": rivals.withColumn("value", F.col("sold") * F.col("value") / market),
    }
    parts = [part.select("country", "competitor", "year", F.lit(name).alias("weight"), "value") for name, part in weights.items()]
    of_weight = [F.sum(F.when(F.col("weight") == name, F.col("value")).otherwise(0.0)).alias(name) for name in weights]
    pairs = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("country", "competitor", "year").agg(*of_weight)
    total = Window.partitionBy("country", "year")
    shares = [
        F.when(F.sum(name).over(total) > 0, F.col(name) / F.sum(name).over(total)).otherwise(0.0).alias(name) for name in weights
    ]
    return pairs.select("country", "competitor", "year", *shares)


#: Reference SQL for DuckDB: each weight from its own definition, for every pair of countries that occurs.
THIRD_MARKET_WEIGHTS_SQL = f"""
WITH averages AS ({MONTHLY_AVERAGE_RATES}),
records AS (
    SELECT t.country, t.partner, t.flow, t.year,
        CASE WHEN upper(t.currency) = upper(e.currency) THEN t.value ELSE t.value * s.avg_unit_rate / o.avg_unit_rate END AS value
    FROM ({CURRENT_TRADE}) t
    JOIN economies e ON e.country = t.country
    LEFT JOIN averages s ON s.currency = upper(t.currency) AND s.year = t.year AND s.month = t.month
    LEFT JOIN averages o ON o.currency = upper(e.currency) AND o.year = t.year AND o.month = t.month
    WHERE isfinite(t.value) AND t.partner <> t.country
),
x AS (SELECT country, partner, year, sum(value) AS v FROM records WHERE flow = 'export' GROUP BY ALL HAVING sum(value) > 0),
m AS (SELECT country, partner, year, sum(value) AS v FROM records WHERE flow = 'import' GROUP BY ALL HAVING sum(value) > 0),
without AS (
    SELECT x.country, x.partner AS market, x.year, x.v AS weight, sum(m.v) AS others
    FROM x JOIN m ON m.country = x.partner AND m.year = x.year AND m.partner <> x.country
    GROUP BY ALL
),
third AS (
    SELECT w.country, m.partner, w.year, sum(w.weight * m.v / w.others)
        / (SELECT sum(weight) FROM without a WHERE a.country = w.country AND a.year = w.year) AS v
    FROM without w JOIN m ON m.country = w.market AND m.year = w.year AND m.partner <> w.country
    GROUP BY w.country, m.partner, w.year
),
pairs AS (
    SELECT country, partner, year FROM x UNION SELECT country, partner, year FROM m UNION SELECT country, partner, year FROM third
)
SELECT p.country, p.partner AS competitor, p.year,
    coalesce(m.v / (SELECT sum(v) FROM m a WHERE a.country = p.country AND a.year = p.year), 0) AS import_weight,
    coalesce(x.v / (SELECT sum(v) FROM x a WHERE a.country = p.country AND a.year = p.year), 0) AS export_weight,
    coalesce(third.v, 0) AS third_market_weight
FROM pairs p
LEFT JOIN m USING (country, partner, year)
LEFT JOIN x USING (country, partner, year)
LEFT JOIN third USING (country, partner, year)
"""
