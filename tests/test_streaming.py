"""Streaming jobs over several micro-batches end equal to the batch calculations, also after a restart."""

import datetime as dt

from pyspark.sql import functions as F

from chainprice.operators.resolve import latest_links
from chainprice.plans import indices
from chainprice.streaming import items as streams

SCHEMA = (
    "country string, item_class string, item string, year int, month int, monthName string, "
    "index double, published_at timestamp_ntz, note string"
)


def write_feed(spark, folder, parts):
    """Made-up item links written as one file per arrival, in publication order."""
    for rows in parts:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def arrivals(day, rows):
    return [("A", "01.1.1.1", item, y, m, "x", v, dt.datetime(2021, 1, day), None) for item, y, m, v in rows]


PARTS = [
    arrivals(1, [("i1", 2019, m, 1.01) for m in range(1, 13)]),
    arrivals(2, [("i1", 2020, m, 1.02) for m in range(1, 13)] + [("i2", 2020, 3, 5.0)]),
    arrivals(3, [("i1", 2019, 11, 0.9), ("i2", 2020, 3, 120.0), ("i2", None, 1, float("nan"))]),
]


def sorted_rows(df):
    return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=repr)


def test_stream_index_and_panel(spark, tmp_path):
    src = str(tmp_path / "feed")
    write_feed(spark, src, PARTS[:2])
    root, ckpt = str(tmp_path / "idx"), str(tmp_path / "ckpt")
    streams.stream_index(spark, streams.link_stream(spark, src, 1), "quarter", root, ckpt)
    # Later files arrive after a stop; the restarted query consumes only them.
    write_feed(spark, src, PARTS[2:])
    result = streams.stream_index(spark, streams.link_stream(spark, src, 1), "quarter", root, ckpt)
    everything = spark.read.parquet(src)
    assert sorted_rows(result) == sorted_rows(indices.quarter_index(everything, keys=("country", "item")))

    panel = streams.stream_latest_links(spark, streams.link_stream(spark, src, 1), str(tmp_path / "p"), str(tmp_path / "pc"))
    keys = ("country", "item", "year", "month")
    assert sorted_rows(panel) == sorted_rows(latest_links(everything, keys=keys, count_as=None))


def test_stream_counts_and_quarantine(spark, tmp_path):
    src = str(tmp_path / "feed")
    write_feed(spark, src, PARTS)
    counts = streams.stream_arrivals(spark, streams.link_stream(spark, src, 1), str(tmp_path / "a"), str(tmp_path / "ac"))
    got = {(r["country"], r["published_date"]): r["rows"] for r in counts.collect()}
    assert got == {("A", dt.date(2021, 1, 1)): 12, ("A", dt.date(2021, 1, 2)): 13, ("A", dt.date(2021, 1, 3)): 3}
    bad = streams.stream_quarantine(spark, streams.link_stream(spark, src, 1), str(tmp_path / "q"), str(tmp_path / "qc"))
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["missing_key", "not_ratio"]
    assert bad.columns[-1] == "reason" and len(bad.columns) == 10
