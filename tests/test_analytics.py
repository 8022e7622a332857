"""Held-out accuracy of the forecast and basic laws of the other analytical jobs."""

import math

import pytest
from pyspark.sql import functions as F

from chainprice.jobs import analytics, items


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_forecast_beats_seasonal_naive(spark, folder):
    fc = analytics.link_forecast(spark, folder)
    valued = "year IS NOT NULL AND month BETWEEN 1 AND 12 AND index IS NOT NULL AND NOT isnan(index)"
    cur = items.current_links(items.item_links(spark, folder)).where(valued).select(
        "country", "item", "year", "month", "index"
    )
    naive = cur.select("country", "item", (F.col("year") + 1).alias("year"), "month", F.col("index").alias("naive"))
    scored = fc.join(cur, ["country", "item", "year", "month"]).join(
        naive, ["country", "item", "year", "month"], "left"
    ).withColumn("naive", F.coalesce("naive", F.lit(1.0)))
    r = scored.agg(
        F.avg(F.abs(F.col("forecast") - F.col("index"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("index"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r["n"] == fc.count() > 0
    assert r["mae"] <= 0.95 * r["naive_mae"]
    held_out = F.col("year") * 12 + F.col("month") >= 2025 * 12 + 12
    long = cur.where(~held_out).groupBy("country", "item").count().where("count >= 24")
    expected = cur.where(held_out).join(long, ["country", "item"], "left_semi").select("country", "item", "year", "month")
    assert fc.select(*expected.columns).exceptAll(expected).count() == expected.exceptAll(fc.select(*expected.columns)).count() == 0


def test_seasonal_factors_multiply_to_one(spark, folder):
    f = analytics.seasonal_factors(spark, folder).select("country", "month", "seasonal_factor").distinct()
    per_country = f.groupBy("country").agg(F.sum(F.log("seasonal_factor")).alias("s"), F.count("*").alias("n"))
    for r in per_country.where("n = 12").collect():
        assert abs(r["s"]) < 1e-9


def test_anomalies_flag_implausible_links(spark, folder):
    scored = analytics.link_anomalies(spark, folder)
    assert scored.count() == items.item_links(spark, folder).count()
    bad = scored.where(F.col("index").isNull() | F.isnan("index") | (F.col("index") >= 10))
    assert bad.where(~F.col("suspect")).count() == 0


def test_clusters_cover_series(spark, folder):
    clusters = analytics.series_clusters(spark, folder)
    assert clusters.where(F.col("cluster").isNull()).count() == 0
    assert clusters.select("cluster").distinct().count() <= 6
    assert clusters.groupBy("country", "item").count().where("count > 1").count() == 0
    links = items.current_links(items.item_links(spark, folder))
    positive = links.where("year IS NOT NULL AND month BETWEEN 1 AND 12 AND index > 0 AND NOT isnan(index)")
    assert clusters.count() == positive.select("country", "item").distinct().count()


def test_headline_is_geometric_mean(spark, folder):
    head = analytics.headline_from_items(spark, folder).first()
    cur = analytics.as_ratios(items.current_links(items.item_links(spark, folder))).where(
        (F.col("country") == head["country"]) & (F.col("year") == head["year"]) & (F.col("month") == head["month"])
    )
    values = [r["index"] for r in cur.collect()]
    assert math.isclose(head["headline_link"], math.exp(sum(map(math.log, values)) / len(values)), rel_tol=1e-12)
