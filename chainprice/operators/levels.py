"""Price levels within a year: chained links and their running sums, in long form.

Both derive from the two-year grid's current-year links, so a missing month
(link 0) zeroes its level and all later ones, as in the index formulas. The
running products and sums are written out as twelve native expressions per
row rather than window functions, because a null-skipping product over a
window would treat a missing month as if it were not there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainprice.functions.chain import running_products, running_sums
from chainprice.operators.grids import CURR_MONTHS, two_year_grid


def _long(df: DataFrame, keys: Sequence[str], year: str, cols: list, name: str) -> DataFrame:
    months = F.array(*[F.struct(F.lit(t).alias("month"), c.alias(name)) for t, c in enumerate(cols, 1)])
    return df.select(*keys, year, F.inline(months))


def monthly_price_levels(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """level of month t = b1 * ... * bt over the year's mean links, one row per (keys, year, t)."""
    grid = two_year_grid(df, keys, year, month, value)
    return _long(grid, keys, year, running_products(CURR_MONTHS), "level")


def cumulative_price_levels(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """cum_level of month t = level(1) + ... + level(t), one row per (keys, year, t)."""
    grid = two_year_grid(df, keys, year, month, value)
    levels = grid.select(*keys, year, *[c.alias(f"_l{t}") for t, c in enumerate(running_products(CURR_MONTHS), 1)])
    sums = running_sums([f"_l{t}" for t in range(1, 13)])
    return _long(levels, keys, year, sums, "cum_level")
