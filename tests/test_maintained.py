"""Batch-by-batch maintenance equals the full calculation, survives replays and resumes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainprice.operators.resolve import latest_links
from chainprice.plans import indices
from chainprice.plans.history import ValueHistory
from chainprice.plans.incremental import MaintainedIndex
from chainprice.plans.panel import CurrentValuePanel

SCHEMA = "country string, item string, year int, month int, index double, published_at timestamp_ntz"
KEYS = ("country", "item", "year", "month")


def feed(spark):
    """Made-up item links over five publication days, with revisions, late rows and odd months."""
    def t(d, h=9):
        return dt.datetime(2020, 3, d, h)

    rows = []
    for m in range(1, 13):
        rows.append(("A", "i1", 2018, m, 1.0 + m / 100, t(1)))
        rows.append(("A", "i1", 2019, m, 1.01, t(2)))
        rows.append(("B", "i2", 2019, m, 0.99, t(2)))
    rows += [
        ("A", "i1", 2019, 5, 1.2, t(3)),       # revision
        ("A", "i1", 2019, 5, 1.2, t(3)),       # exact repeat
        ("A", "i1", 2017, 12, 1.05, t(3)),     # late row for an old year
        ("B", "i2", 2020, 1, float("nan"), t(4)),
        ("B", "i2", None, 3, 1.3, t(4)),       # null year
        ("A", "i1", 2019, 13, 2.0, t(5)),      # month outside 1..12
        ("B", "i2", 2019, -1, 3.0, t(5)),
        ("A", "i1", 2019, 5, 1.1, t(5, 10)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def rows(df):
    """Rows as comparable tuples, NaN spelled out since NaN never equals itself."""
    return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=repr)


def same(a, b):
    assert rows(a) == rows(b.select(*a.columns))


@pytest.mark.parametrize("kind,plan", [("quarter", indices.quarter_index), ("ytd", indices.ytd_index)])
def test_index_batches_one_by_one(spark, tmp_path, kind, plan):
    links = feed(spark)
    index = MaintainedIndex(spark, str(tmp_path / kind), kind)
    batches = index.pending(links)
    assert len(batches) == 5
    for b in batches:
        index.apply(links, [b])
        done = links.where(index.batch_of() <= F.lit(b))
        same(index.result(), plan(done, keys=("country", "item")))
    index.apply(links, [batches[2]])  # applying a batch twice changes nothing
    same(index.result(), plan(links, keys=("country", "item")))
    assert index.pending(links) == []


def test_resume_reruns_an_unfinished_step(spark, tmp_path):
    links = feed(spark)
    index = MaintainedIndex(spark, str(tmp_path / "q"), "quarter")
    batches = index.pending(links)
    index.apply(links, batches[:2])
    # Simulate a stop after a step stored its rows but before it committed.
    step = f"{batches[2]}~{batches[2]}"
    index.ledger.begin(step, [batches[2]])
    index.write_step(links.where(index.batch_of() == F.lit(batches[2])), step)
    index.resume(links)
    for b in index.pending(links):
        index.apply(links, [b])
    same(index.result(), indices.quarter_index(links, keys=("country", "item")))


@pytest.mark.parametrize("table", ["links", "result"])
def test_a_stop_at_any_write_loses_nothing(spark, tmp_path, table):
    links = feed(spark)
    index = MaintainedIndex(spark, str(tmp_path / "q"), "quarter")
    first, second, *rest = index.pending(links)
    index.apply(links, [first])
    before = rows(index.result())
    # The step for the second day stops inside a write: its folder has no rows yet, or wrong ones.
    index.ledger.begin(second, [second])
    number = index.ledger.number(second)
    if table == "result":
        index.write_step(links.where(index.batch_of() == F.lit(second)), second)
    links.limit(1).write.parquet(f"{index.root}/{table}/step={number}/half")
    assert rows(index.result()) == before
    index.resume(links)
    for b in index.pending(links):
        index.apply(links, [b])
    same(index.result(), indices.quarter_index(links, keys=("country", "item")))


def test_an_empty_feed_gives_empty_tables(spark, tmp_path):
    none = feed(spark).limit(0)
    for kind in ("quarter", "ytd"):
        index = MaintainedIndex(spark, str(tmp_path / kind), kind)
        assert index.pending(none) == [] and index.result().count() == 0
    panel = CurrentValuePanel(spark, str(tmp_path / "panel"), ("country", "item", "year", "month"))
    assert panel.table().count() == 0


def test_panel_matches_latest_links(spark, tmp_path):
    links = feed(spark)
    panel = CurrentValuePanel(spark, str(tmp_path / "panel"), ("country", "item", "year", "month"))
    batches = panel.pending(links)
    panel.apply(links, batches[:3])
    for b in batches[3:] + batches[:1]:
        panel.apply(links, [b])
    expected = latest_links(links, keys=("country", "item", "year", "month"), count_as=None)
    same(panel.table(), expected)


def many_days(spark, days):
    """Made-up links: each day publishes two, which revise earlier ones now and then."""
    at = dt.datetime(2021, 1, 1, 8)
    rows = [("A", f"i{d % 3}", 2020, d % 5 + 1, 1 + (d // 4) / 100, at + dt.timedelta(days=d)) for d in range(days)]
    return spark.createDataFrame(rows + [("B", "i1", None, 7, None, r[5]) for r in rows], SCHEMA)


def test_merged_steps_give_the_same_tables(spark, tmp_path):
    links = many_days(spark, 9)
    index = MaintainedIndex(spark, str(tmp_path / "q"), "quarter")
    panel = CurrentValuePanel(spark, str(tmp_path / "panel"), KEYS)
    for table in (index, panel):
        for b in table.pending(links):
            table.apply(links, [b])
            table.merge(width=2)
        assert len(table.ledger.steps()) <= 4  # nine steps leave at most one of each power of two
        again = type(table)(spark, table.root, *(["quarter"] if table is index else [KEYS]))
        assert again.pending(links) == [] and again.ledger.steps() == table.ledger.steps()
    same(index.result(), indices.quarter_index(links, keys=("country", "item")))
    same(panel.table(), latest_links(links, keys=KEYS, count_as=None))


@pytest.mark.parametrize("stop", ["merge_steps", "commit_merge"])
def test_a_stop_inside_a_merge_loses_nothing(spark, tmp_path, monkeypatch, stop):
    links = many_days(spark, 4)
    history = ValueHistory(spark, str(tmp_path / "h"), KEYS)
    *days, last = history.pending(links)
    for b in days:
        history.apply(links, [b])
    before = rows(history.versions())

    def fail(steps, number):
        # Half of the rows are written, then the process ends.
        spark.createDataFrame([], links.schema).write.parquet(f"{history.root}/panel/step={number}")
        raise KeyboardInterrupt

    def fail_at_commit(number, steps):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        if stop == "merge_steps":
            patch.setattr(history, stop, fail)
        else:
            patch.setattr(history.ledger, stop, fail_at_commit)
        history.merge(width=3)
    again = ValueHistory(spark, history.root, KEYS)
    assert rows(again.versions()) == before
    again.apply(links, [last])
    again.merge(width=3)
    assert len(again.ledger.steps()) == 1
    whole = ValueHistory(spark, str(tmp_path / "whole"), KEYS)
    whole.apply(links, [*days, last])
    same(again.versions(), whole.versions())


def test_history_at_any_time_equals_the_links_published_until_then(spark, tmp_path):
    links = feed(spark)
    history = ValueHistory(spark, str(tmp_path / "h"), KEYS)
    batches = history.pending(links)
    for b in [*reversed(batches), batches[0]]:  # order and repetition don't matter
        history.apply(links, [b])
    versions = history.versions().cache()
    for day, hour in [(1, 8), (1, 9), (3, 12), (5, 9), (6, 0)]:
        time = dt.datetime(2020, 3, day, hour)
        at = F.lit(time).cast("timestamp_ntz")
        known = latest_links(links.where(F.col("published_at") <= at), keys=KEYS, count_as=None)
        same(history.as_of(time), known)
        valid = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        same(valid.select(*KEYS, "index"), known.select(*KEYS, "index"))
