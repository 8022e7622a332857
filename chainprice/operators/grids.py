"""Grids: one row per series and year holding the monthly links an index needs.

A grid is a conditional aggregate over aligned slots: one ``groupBy`` on
(series keys, year) with one aggregate per slot. Spark runs it as a partial
aggregate before the shuffle and a final one after, so the whole grid costs
one exchange, and duplicates and hot series are combined map-side. The slot
list is fixed, so no job runs to discover pivot values and every grid has
the same schema, also on empty input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainprice.functions.chain import link_or_zero
from chainprice.operators.alignment import quarter_slots, year_slots

# Quarter-grid columns: last year's October-December as quarter 0, then this
# year's months as quarter and month within quarter.
QUARTER_SLOTS = ["s01", "s02", "s03"] + [f"s{q}{k}" for q in range(1, 5) for k in range(1, 4)]
PREV_MONTHS = [f"prev_{m:02d}" for m in range(1, 13)]
CURR_MONTHS = [f"curr_{m:02d}" for m in range(1, 13)]


def _slot_number(name: str) -> int:
    """Alignment slot of a quarter-grid column: -2..0 for last year's Q4, 1..12 for this year."""
    q, k = int(name[1]), int(name[2])
    return 3 * (q - 1) + k if q else k - 3


def quarter_grid(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """Fifteen monthly links per (keys, year): last year's Q4 (s01..s03) and this year's months (s11..s43).

    A link is the minimum of the month's values, NaN only without a number;
    no number gives 0. A row exists where the series has a row in that year,
    or a row of October-December of the year before.
    """
    slots = quarter_slots(df, keys, year, month, value)
    aggs = [F.min(F.when(F.col("_s") == _slot_number(c), F.col(value))).alias(c) for c in QUARTER_SLOTS]
    grid = slots.groupBy(*keys, "_y").agg(*aggs)
    return grid.select(*keys, F.col("_y").alias(year), *[link_or_zero(c).alias(c) for c in QUARTER_SLOTS])


def two_year_grid(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """Twelve links of the previous year and twelve of this year per (keys, year).

    A link is the mean of the month's non-null values, each row counting, NaN
    if any is NaN; NaN or no value gives 0. A month -m of year y counts as
    previous-year month m in row y and as current month m in row y + 1. A row
    exists where the series has any row in that year or the year before.
    """
    slots = year_slots(df, keys, year, month, value)
    v, s = F.col(value), F.col("_s")
    aggs = [F.avg(F.when(s == -m, v)).alias(PREV_MONTHS[m - 1]) for m in range(1, 13)]
    aggs += [F.avg(F.when(s == m, v)).alias(CURR_MONTHS[m - 1]) for m in range(1, 13)]
    grid = slots.groupBy(*keys, "_y").agg(*aggs)
    return grid.select(
        *keys, F.col("_y").alias(year), *[link_or_zero(c).alias(c) for c in PREV_MONTHS + CURR_MONTHS]
    )


def observed_month_pivot(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """One column per month value present in the data, holding the mean link of that month.

    The column set depends on the data: Spark first collects the distinct
    months (bounded by ``spark.sql.pivotMaxValues``), then pivots. Months
    outside 1..12 and a null month get columns of their own, named by their
    value. Cells without a usable mean are 0, as a missing link is in both indices.
    """
    pivoted = df.groupBy(*keys, year).pivot(month).agg(F.avg(value))
    return pivoted.na.fill(0.0, subset=pivoted.columns[len(keys) + 1 :])
