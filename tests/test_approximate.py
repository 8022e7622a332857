"""Approximate reports stay within their tolerances, and the free pivot holds every observed month."""

import math

from tests.compare import duck

from chainprice.jobs import country, quality

PERIODS = "year IS NOT NULL AND month BETWEEN 1 AND 12"


def test_series_counts_are_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, rows = duck(
        folder, f"SELECT country, year, count(*), count(DISTINCT item) FROM item_links WHERE {PERIODS} GROUP BY ALL"
    )
    exact = {(c, y): (n, series) for c, y, n, series in rows}
    found = quality.approx_series_count(spark, folder).collect()
    assert len(found) == len(exact) > 0
    for r in found:
        n, series = exact[r["country"], r["year"]]
        assert r["rows"] == n and abs(r["series"] - series) <= 0.05 * series


def test_quantiles_are_within_one_percent_of_the_ranks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    valued = f"{PERIODS} AND index IS NOT NULL AND NOT isnan(index)"
    _, rows = duck(folder, f"SELECT country, year, list(index) FROM item_links WHERE {valued} GROUP BY ALL")
    exact = {(c, y): values for c, y, values in rows}
    found = quality.approx_link_quantiles(spark, folder).collect()
    assert len(found) == len(exact) > 0
    for r in found:
        values = exact[r["country"], r["year"]]
        assert r["n"] == len(values)
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert sum(v <= p for v in values) >= (q - 0.01) * len(values)
            assert sum(v >= p for v in values) >= (1 - q - 0.01) * len(values)


def test_pivot_has_a_column_for_every_observed_month(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, rows = duck(folder, "SELECT country, year, month, avg(index) FROM price_index_by_month GROUP BY ALL")
    pivot = country.observed_month_pivot(spark, folder)
    assert set(pivot.columns) == {"country", "year"} | {"null" if m is None else str(m) for _, _, m, _ in rows}
    found = {(r["country"], r["year"]): r.asDict() for r in pivot.collect()}
    assert set(found) == {(c, y) for c, y, _, _ in rows}
    for c, y, month, mean in rows:
        cell = found[c, y]["null" if month is None else str(month)]
        assert math.isclose(cell, 0.0 if mean is None or math.isnan(mean) else mean), (c, y, month, cell, mean)
    observed = sum(mean is not None and not math.isnan(mean) for *_, mean in rows)
    assert sum(v != 0 for r in found.values() for k, v in r.items() if k not in ("country", "year")) == observed
