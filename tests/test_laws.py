"""What must hold for results on any data, checked on the stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainprice.jobs import inflation, items, rates, trade


def test_effective_rate_weights_sum_to_one_or_zero(spark, data_root):
    weights = ("import_weight", "export_weight", "third_market_weight")
    rows = trade.third_market_weights(spark, f"{data_root}/sf0.01")
    sums = rows.groupBy("country", "year").agg(*[F.sum(w).alias(w) for w in weights]).collect()
    assert all(r[w] == 0 or r[w] == pytest.approx(1) for r in sums for w in weights)
    assert all(any(r[w] for r in sums) for w in weights)


def test_accepted_code_changes_give_one_successor(spark, data_root):
    rows = items.code_change_audit(spark, f"{data_root}/sf0.1").collect()
    accepted = [(r.country, r.old_item) for r in rows if r.status == "accepted"]
    assert accepted and len(accepted) == len(set(accepted)) < len(rows)


def test_more_extreme_links_leave_core_inflation(spark, tmp_path):
    """Made-up links of 20 series: the two largest and smallest grow more extreme in the second table."""
    at = dt.datetime(2020, 2, 1)
    found = []
    for name, low, high in (("calm", 0.9, 1.5), ("wild", 0.01, 9.0)):
        links = [low, low, *[1 + i / 1000 for i in range(16)], high, high]
        rows = [("A", f"i{i}", 2020, 1, link, at) for i, link in enumerate(links)]
        schema = "country string, item string, year int, month int, index double, published_at timestamp_ntz"
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/item_links.parquet")
        found += inflation.core_inflation(spark, f"{tmp_path}/{name}").collect()
    assert found[0] == found[1]
    assert found[0].trimmed == pytest.approx(1.0075) and found[0].median == pytest.approx(1.0075)
    assert (found[0].series, found[0].rising, found[0].falling, found[0].annual) == (20, 17, 2, None)


def test_every_day_has_the_last_quoted_rate(spark, tmp_path):
    """Made-up quotes: three desks on a Friday, one on the next Monday."""
    friday, monday, at = dt.date(2021, 1, 8), dt.date(2021, 1, 11), dt.datetime(2021, 2, 1)
    quotes = [("qcu", friday, 10, 20.0, "a", at), ("QCU", friday, 1, 2.1, "b", at), ("QCU", friday, 1, 900.0, "c", at)]
    schema = "currency string, rate_date date, nominal int, rate double, source string, published_at timestamp_ntz"
    rows = spark.createDataFrame([*quotes, quotes[0], ("QCU", monday, 1, 3.0, "a", at)], schema)
    rows.write.parquet(f"{tmp_path}/currency_rates.parquet")
    found = sorted(tuple(r) for r in rates.official_daily_rates(spark, str(tmp_path)).collect())
    days = [friday + dt.timedelta(days=i) for i in range(3)]
    assert found == [*[("QCU", day, friday, 2.1, 3) for day in days], ("QCU", monday, monday, 3.0, 1)]
