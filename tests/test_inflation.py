"""Inflation and revision jobs on small tables that were worked by hand; all values are made up."""

from datetime import datetime

import pytest

from chainprice.jobs import inflation, revisions
from chainprice.sources.price_json import read_price_json

LINKS = "country string, item string, year int, month int, index double, published_at timestamp_ntz"
PRICES = "country string, year int, month int, monthName string, index double"


def stored(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def published(day=10, month=1, year=2021):
    return datetime(year, month, day)


def test_gaps_are_filled_from_the_narrowest_group_with_links(spark, tmp_path):
    at = published()
    rows = [("A", "01.1.1.1-1", 2020, m, 1.1, at) for m in (1, 5)]
    rows += [("A", "01.1.1.1-2", 2020, 2, 1.02, at), ("A", "01.1.1.2-3", 2020, 2, 1.5, at), ("A", "01.1.1.2-3", 2020, 3, 1.21, at)]
    rows += [("A", "01.1.2.1-4", 2020, 3, 9.0, at), ("A", "02.1.1.1-5", 2020, 4, 104.0, at), ("A", "02.2-6", 2020, 4, 1.04, at)]
    rows += [("B", "01.1.1.1-1", 2020, m, 2.0, at) for m in (3, 4)]
    found = inflation.imputed_item_links(spark, stored(spark, tmp_path, "item_links", rows, LINKS)).collect()
    series = {r["month"]: (r["link"], r["depth"]) for r in found if (r["country"], r["item"]) == ("A", "01.1.1.1-1")}
    assert {m: depth for m, (_, depth) in series.items()} == {1: None, 2: 4, 3: 3, 4: 0, 5: None}
    assert [series[m][0] for m in range(1, 6)] == pytest.approx([1.1, 1.02, 1.21, 1.04, 1.1])
    assert len(found) == len(rows) + 3


def test_annual_change_of_a_group_needs_twelve_months(spark, tmp_path):
    rows = [("A", "01.1-1", 2020 + m // 12, m % 12 + 1, 1.01, published()) for m in range(14) if m != 1]
    rows += [("A", "01.2-2", 2020, 2, 1.01, published()), ("A", "01.2-2", 2020, 3, 1.01**3, published())]
    found = inflation.inflation_by_product_group(spark, stored(spark, tmp_path, "item_links", rows, LINKS)).collect()
    wide = {(r["year"], r["month"]): r for r in found if r["product_group"] == "01"}
    assert wide[2020, 3]["link"] == pytest.approx(1.01**2) and wide[2020, 3]["series"] == 2
    assert wide[2020, 11]["annual"] is None and wide[2020, 12]["annual"] == pytest.approx(1.01**13)
    narrow = {(r["year"], r["month"]): r["annual"] for r in found if r["product_group"] == "01.1"}
    assert [month for month, annual in narrow.items() if annual is not None] == [(2021, 2)]
    assert {r["depth"] for r in found} == {1, 2}


def test_levels_average_100_in_the_base_year(spark, tmp_path):
    rows = [(" a", 2014, 12, None, 2.0), ("A", 2015, 1, None, 1.0), ("A ", 2015, 3, None, 300.0), ("B", 2014, 1, None, 1.1)]
    rows += [("A", 2015, 12, None, 0.5), ("A", 2015, 12, None, 1.5), ("A", 2015, 2, None, float("inf")), (None, 2015, 2, None, 1.0)]
    found = inflation.fixed_base_price_index(spark, stored(spark, tmp_path, "price_index_by_month", rows, PRICES)).collect()
    a = {(r["year"], r["month"]): r for r in found if r["country"] == "A"}
    levels = [a[k]["level"] for k in sorted(a)]
    assert levels == pytest.approx([300 / 7, 300 / 7, 900 / 7, 900 / 7])
    assert [a[k]["skipped"] for k in sorted(a)] == [0, 0, 1, 8]
    assert a[2015, 12]["annual"] == pytest.approx(3.0) and a[2015, 3]["annual"] is None
    assert [r["level"] for r in found if r["country"] == "B"] == [None]


def test_early_indices_know_only_what_was_published_in_time(spark, tmp_path):
    def series(item, late=None):
        return [("A", item, 2020 + m // 12, m % 12 + 1, 1.0, late or published(15, 1, 2021)) for m in range(9, 15)]

    before, after = datetime(2021, 5, 30, 23, 59), datetime(2021, 5, 31)  # sixty days after 1 April
    rows = series("same") + series("revised") + series("late") + series("gap")[:-1] + series("unseen", after)
    rows += [("A", "revised", 2021, 3, 4.0, after), ("A", "late", 2021, 3, 4.0, before), ("A", "same", 2021, 3, 1.0, after)]
    folder = stored(spark, tmp_path, "item_links", rows, LINKS)
    (row,) = revisions.index_revision_report(spark, folder).collect()
    assert (row["year"], row["quarter"], row["series"], row["available"], row["revised"]) == (2021, 1, 4, 3, 1)
    assert (row["mean_revision"], row["max_revision"]) == pytest.approx((1 / 3, 1.0))


def test_fields_of_the_wrong_type_are_null(spark, tmp_path):
    lines = [
        '{"country": 5, "year": 2020, "month": 1, "monthName": "Jan", "index": 1.5}',
        '{"country": "A", "year": "x", "month": 1, "monthName": {"a": 1}, "index": "1.5"}',
        "not JSON",
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    found = [tuple(r) for r in read_price_json(spark, str(tmp_path)).collect()]
    assert found == [(None, 2020, 1, "Jan", 1.5), ("A", None, 1, None, None), (None,) * 5]
