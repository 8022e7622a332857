"""How often jobs over item links shuffle them: a plan with more shuffles sends the whole table again."""

import datetime as dt

import pytest

from chainprice.jobs import inflation, items, revisions
from chainprice.jobs.analytics import link_anomalies, series_clusters


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up links of eight series over three years."""
    path = str(tmp_path_factory.mktemp("links"))
    rows = [
        ("Avia", f"01.1.{i % 2}-{i}", year, month, 1 + (i * month % 7) / 100, dt.datetime(year, month, 20 + i % 3))
        for i in range(8)
        for year in (2020, 2021, 2022)
        for month in range(1, 13)
        if (i + month) % 11
    ]
    schema = "country string, item string, year int, month int, index double, published_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/item_links.parquet")
    return path


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")


def test_current_values_are_shuffled_once(spark, folder):
    assert shuffles(items.latest_item_links(spark, folder)) == 1
    assert shuffles(items.quarter_index_latest(spark, folder)) == 1


def test_revisions_shuffle_links_once(spark, folder):
    assert shuffles(revisions.early_and_current_indices(items.item_links(spark, folder), 60)) == 1


def test_anomalies_shuffle_links_once(spark, folder):
    scored = link_anomalies(spark, folder)
    scored.collect()
    plan = scored._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("REPARTITION_BY_NUM") == plan.count("ReusedExchange") + 1
    assert "SortMergeJoin" not in plan


def test_clusters_read_stored_features(spark, folder):
    clusters = series_clusters(spark, folder, k=2)
    assert shuffles(clusters) == 0
    assert clusters.count() == 8


def test_gaps_start_from_stored_series(spark, folder):
    plan = inflation.imputed_item_links(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "item_links.parquet" not in plan
