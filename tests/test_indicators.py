"""Exchange-rate and trade indicators on small tables that were worked by hand."""

from datetime import date, datetime

import pytest

from chainprice.jobs import analytics, rates, trade

PUBLISHED = datetime(2020, 12, 1)
MONTHS = [(2020, m) for m in (1, 2, 3, 5, 6)]  # April is missing

#: Home units per unit of each currency, by month; made up, as are all tables here.
RATES = {"AAA": [2.0, 2.2, 2.2, 3.0, 3.3], "BBB": [1.0, 1.0, 1.25, 1.0, 1.0], "CCC": [4.0, 4.0, 4.0, 4.0, 5.0]}
PRICES = {"Aland": 1.1, "Bland": 1.0, "Cland": 1.25}
TRADE = [
    ("Aland", "Bland", 30.0, "AAA"),
    ("Aland", "Cland", 10.0, "AAA"),
    ("Aland", "Bland", 1000.0, "XXX"),
    ("Aland", "Cland", 3000.0, "XXX"),
    ("Aland", None, 5.0, "AAA"),
    ("Aland", "Cland", None, "AAA"),
    ("Aland", "Bland", 7.0, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("indicators"))
    tables = {
        "economies": (
            [("Aland", "AAA"), ("Bland", "BBB"), ("Cland", "CCC")],
            "country string, currency string",
        ),
        "currency_rates": (
            [
                (currency, date(year, month, 10), 10, 10 * rate, "desk", PUBLISHED)
                for currency, values in RATES.items()
                for (year, month), rate in zip(MONTHS, values)
            ],
            "currency string, rate_date date, nominal int, rate double, source string, published_at timestamp_ntz",
        ),
        "price_index_by_month": (
            [(country, y, m, None, link) for country, link in PRICES.items() for y, m in MONTHS if (country, m) != ("Aland", 2)]
            + [(" ALAND", 2020, 2, None, 110.0)],  # a percentage under an untidy name
            "country string, year int, month int, monthName string, index double",
        ),
        "trade_turnover": (
            [(c, p, "export", str(i), 2020, 1, v, k, PUBLISHED) for i, (c, p, v, k) in enumerate(TRADE)],
            "country string, partner string, flow string, commodity string, year int, month int, value double,"
            " currency string, published_at timestamp_ntz",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_partner_shares_are_taken_within_each_currency(spark, folder):
    current = trade.current_trade(spark.read.parquet(f"{folder}/trade_turnover.parquet"))
    weights = {r["partner"]: r["weight"] for r in analytics.partner_weights(current).collect()}
    # 3/4 and 1/4 of what is recorded in AAA, 1/4 and 3/4 of what is recorded in XXX.
    assert weights == pytest.approx({"Bland": 0.5, "Cland": 0.5})


def test_effective_rate_is_not_chained_over_a_gap(spark, folder):
    rows = {r["month"]: r for r in analytics.real_effective_rate_index(spark, folder).collect()}
    assert sorted(rows) == [2, 3, 6]  # May has no month before it
    # Partners' rate and price moves over those of Aland, each to the power of its weight.
    february = (1.0 * 1.0 * 1.0 * 1.25) ** 0.5 / (1.1 * 1.1)
    march = (1.25 * 1.0 * 1.0 * 1.25) ** 0.5 / (1.0 * 1.1)
    june = (1.0 * 1.0 * 1.25 * 1.25) ** 0.5 / (1.1 * 1.1)
    assert [rows[m]["reer_link"] for m in (2, 3, 6)] == pytest.approx([february, march, june])
    assert [rows[m]["reer_index"] for m in (2, 3, 6)] == pytest.approx([february, february * march, june])
    assert [rows[m]["chain_start"] for m in (2, 3, 6)] == [date(2020, 2, 1), date(2020, 2, 1), date(2020, 6, 1)]


def test_real_rate_is_relative_to_the_base_currency(spark, folder):
    found = analytics.exchange_rate_indicators(spark, folder, base="ccc").collect()
    real = {(r["currency"], r["month"]): r["real_rate_link"] for r in found}
    assert len(found) == 15
    assert real["AAA", 2] == pytest.approx(1.1 * 1.1 / 1.25)
    assert real["BBB", 3] == pytest.approx(1.25 / 1.25)
    assert real["CCC", 6] == pytest.approx(1.0)
    assert real["AAA", 1] is None and real["AAA", 5] is None


def test_cross_rates_divide_by_the_base_of_the_day(spark, folder):
    found = {(r["currency"], r["rate_date"].month): r["cross_rate"] for r in rates.cross_rates(spark, folder, "aaa").collect()}
    assert len(found) == 10
    assert found["CCC", 1] == pytest.approx(2.0)
    assert found["BBB", 3] == pytest.approx(1.25 / 2.2)


def test_current_trade_row_is_the_latest_in_a_zone_with_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [
        ("Aland", "Bland", "export", "1", 2020, 10, value, "AAA", datetime(2020, 10, 25, *time))
        for value, time in ((9.0, (2, 30)), (1.0, (3, 10)))
    ] + [("Aland", "Bland", "export", "2", 2020, 3, value, "AAA", datetime(2020, 3, 29, *time))
         for value, time in ((9.0, (2, 50)), (1.0, (3, 10)))]
    schema = (
        "country string, partner string, flow string, commodity string, year int, month int, value double,"
        " currency string, published_at timestamp_ntz"
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert [r["value"] for r in trade.current_trade(spark.createDataFrame(rows, schema)).collect()] == [1.0, 1.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_delivered_links_are_found_under_untidy_names(spark, folder, tmp_path):
    links = [("Aland", f"01.1-{i}", 2020, 2, link, PUBLISHED) for i, link in enumerate((1.21, 100.0, float("inf"), -1.0))]
    schema = "country string, item string, year int, month int, index double, published_at timestamp_ntz"
    spark.createDataFrame(links, schema).write.parquet(f"{tmp_path}/item_links.parquet")
    prices = spark.read.parquet(f"{folder}/price_index_by_month.parquet")
    prices.write.parquet(f"{tmp_path}/price_index_by_month.parquet")
    (row,) = analytics.headline_from_items(spark, str(tmp_path)).collect()
    assert (row["country"], row["items"]) == ("Aland", 2)
    assert (row["headline_link"], row["delivered_link"], row["difference"]) == pytest.approx((1.1, 1.1, 0.0))


def test_adjusted_levels_stop_at_a_missing_month(spark, folder):
    found = {(r["country"], r["month"]): r["level"] for r in analytics.seasonal_factors(spark, folder).collect()}
    assert found["Cland", 3] == pytest.approx(1.25**3)
    assert found["Cland", 5] is None and found["Cland", 6] is None
