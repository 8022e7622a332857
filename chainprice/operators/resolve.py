"""Resolution of repeated observations to one value per series and period.

Feeds deliver some periods more than once (revisions and plain repeats).
The quarter index resolves them by the minimum, the year-to-date index by
the mean, and publication-aware jobs by the latest release. All of these are
ordinary aggregates. Minimum and mean are combined before the shuffle, so a hot
key never gathers its rows in one place; the latest release takes all rows of a key
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainprice.functions.calendar import ColumnOrName, _c

#: Rows that one task takes of a table partitioned by key.
TASK_ROWS = 1 << 18


def min_link(value: ColumnOrName) -> Column:
    """Minimum of a group's values: nulls skipped, NaN only when the group holds no number.

    Spark orders NaN above every number, so the built-in minimum already
    prefers any number to NaN.
    """
    return F.min(_c(value))


def mean_link(value: ColumnOrName) -> Column:
    """Mean of a group's non-null values, each row counting; NaN if any value is NaN."""
    return F.avg(_c(value))


def monthly_links(
    df: DataFrame,
    how: str,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """One value per (keys, year, month), by 'min' or 'mean'; null keys group together."""
    agg = {"min": min_link, "mean": mean_link}[how]
    return df.groupBy(*keys, year, month).agg(agg(value).alias(value))


def together(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same rows, all of a key in one task.

    Whatever is then grouped or joined by these columns, or grouped by more of them, needs
    no other shuffle. There are as many tasks as the rows need, so a task's memory doesn't
    grow with the table.
    """
    return df.repartition(df.count() // TASK_ROWS + 1, *keys)


def latest_links(
    df: DataFrame,
    keys: Sequence[str] = ("country", "item", "year", "month"),
    value: str = "index",
    published_at: str = "published_at",
    count_as: str | None = "publications",
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Current value per key: the latest publication, ties resolved by the largest value.

    NaN counts as larger than any number, and a publication without a time as
    the earliest. Few links are published often, so combining rows before the shuffle
    would save next to nothing: each row is shuffled once, by ``partition_by``, which are
    some of the keys or all.
    """
    rows = together(df.select(*keys, value, published_at), partition_by or keys)
    aggs = [F.max(F.struct(F.col(published_at).alias("at"), F.col(value).alias("value"))).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    last = [F.col("_last.value").alias(value), F.col("_last.at").alias(published_at)]
    return rows.groupBy(*keys).agg(*aggs).select(*keys, *last, *([count_as] if count_as else []))
