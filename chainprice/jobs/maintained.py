"""Jobs that keep stored tables current as daily batches of item links arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainprice.jobs.items import SERIES_MONTH, item_links
from chainprice.plans.history import ValueHistory
from chainprice.plans.incremental import MaintainedIndex
from chainprice.plans.panel import CurrentValuePanel
from chainprice.sources import work_path


def catch_up(target, links: DataFrame, single_steps: int = 2) -> None:
    """Apply every pending batch in date order.

    All but the last ``single_steps`` pending batches are merged into one
    step, as a job that has been down for a while catches up; the last ones
    are applied one by one, as on a normal day. Either way the state equals
    applying each batch in turn.
    """
    target.resume(links)
    pending = target.pending(links)
    bulk, singles = pending[:-single_steps], pending[-single_steps:]
    if bulk:
        target.apply(links, bulk)
    for d in singles:
        target.apply(links, [d])


def _maintained_index(spark: SparkSession, folder: str, kind: str, root: str | None) -> DataFrame:
    index = MaintainedIndex(spark, root or work_path(spark, f"{kind}_index_incremental"), kind)
    catch_up(index, item_links(spark, folder))
    return index.result()


def quarter_index_incremental(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-variety quarter index table maintained batch by batch over the item link feed."""
    return _maintained_index(spark, folder, "quarter", root)


def ytd_index_incremental(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-variety year-to-date index table maintained batch by batch over the item link feed."""
    return _maintained_index(spark, folder, "ytd", root)


def item_panel_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current-value panel of item links, merged batch by batch in publication-date order."""
    panel = CurrentValuePanel(spark, root or work_path(spark, "item_panel"), SERIES_MONTH)
    catch_up(panel, item_links(spark, folder))
    return panel.table()


def item_link_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every value that an item link has had, with the time it was in force, from a history stored batch by batch."""
    history = ValueHistory(spark, root or work_path(spark, "item_link_history"), SERIES_MONTH)
    catch_up(history, item_links(spark, folder))
    return history.versions()


ITEM_LINK_HISTORY_SQL = """
WITH publications AS (
    SELECT country, item, year, month, published_at, max(index) AS index
    FROM item_links
    GROUP BY ALL
),
marked AS (
    SELECT *, row_number() OVER series = 1 OR index IS DISTINCT FROM lag(index) OVER series AS is_new
    FROM publications
    WINDOW series AS (PARTITION BY country, item, year, month ORDER BY published_at)
),
versions AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY country, item, year, month ORDER BY published_at) AS version
    FROM marked
)
SELECT country, item, year, month, any_value(index) AS index, min(published_at) AS valid_from,
    lead(min(published_at)) OVER (PARTITION BY country, item, year, month ORDER BY version) AS valid_to,
    count(*) AS publications
FROM versions
GROUP BY country, item, year, month, version
"""
