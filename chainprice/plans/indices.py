"""Quarter-on-quarter and year-to-date price indices for any series key.

quarter index (Pq), per series and year, quarter k = 1..4:
    qk = a1*a2*a3 * (b1 + b1*b2 + b1*b2*b3) / (a1 + a1*a2 + a1*a2*a3)
with b the quarter's links and a those of the quarter before (for q1,
October-December of the previous year); 0 when the denominator is 0.
Links are the minimum of a month's values.

year-to-date index (Pt), per series and year, T = 1..12:
    ptT = level(a, 12) * total(b, T) / total(a, T)
with a the previous year's links and b this year's; 0 when total(a, T) = 0.
Links are the mean of a month's values.

A month without a usable value counts as a zero link. That zeroes the chain
from that month on, so an incomplete period reads as a price collapse:
check ``missing_months`` before publishing an index.

Both plans are one scan, one exchange (the grid's aggregate) and native
arithmetic, with no Python in the data path, whatever the series key:
countries, product varieties, lineages or currencies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainprice.functions.chain import (
    array_product,
    array_sum,
    link_or_zero,
    quarter_ratio,
    running_products,
    running_sums,
    ytd_ratio,
)
from chainprice.operators.grids import CURR_MONTHS, PREV_MONTHS, QUARTER_SLOTS, quarter_grid, two_year_grid

QUARTERS = ["q1", "q2", "q3", "q4"]
YTD_MONTHS = [f"pt{t}" for t in range(1, 13)]


def quarter_index(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """Quarter index per (keys, year): columns year, keys..., q1..q4."""
    grid = quarter_grid(df, keys, year, month, value)
    s = [F.col(c) for c in QUARTER_SLOTS]
    qs = [quarter_ratio(*s[3 * k : 3 * k + 3], *s[3 * k + 3 : 3 * k + 6]).alias(QUARTERS[k]) for k in range(4)]
    return grid.select(year, *keys, *qs)


def ytd_index(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """Year-to-date index per (keys, year): columns keys..., year, pt1..pt12."""
    grid = two_year_grid(df, keys, year, month, value)
    prev_levels = running_products(PREV_MONTHS)
    curr_levels = running_products(CURR_MONTHS)
    levels = grid.select(
        *keys,
        year,
        *[c.alias(f"_pl{t}") for t, c in enumerate(prev_levels, 1)],
        *[c.alias(f"_cl{t}") for t, c in enumerate(curr_levels, 1)],
    )
    prev_totals = running_sums([f"_pl{t}" for t in range(1, 13)])
    curr_totals = running_sums([f"_cl{t}" for t in range(1, 13)])
    bridge = F.col("_pl12")
    pts = [ytd_ratio(bridge, curr_totals[t], prev_totals[t]).alias(YTD_MONTHS[t]) for t in range(12)]
    return levels.select(*keys, year, *pts)


def annual_links(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """The twelve mean links of each (keys, year) with a row in that year, as array ``links``.

    Only months 1..12 of the year itself fill the array; other months just
    create the row. NaN or no value counts as 0.
    """
    m, v = F.col(month), F.col(value)
    aggs = [F.avg(F.when(m == t, v)).alias(f"_m{t}") for t in range(1, 13)]
    grid = df.groupBy(*keys, year).agg(*aggs)
    return grid.select(*keys, year, F.array(*[link_or_zero(f"_m{t}") for t in range(1, 13)]).alias("links"))


def december_on_december(df: DataFrame, keys: Sequence[str] = ("country",), **cols) -> DataFrame:
    """Product of a year's twelve links: the December-on-December index."""
    a = annual_links(df, keys, **cols)
    year = cols.get("year", "year")
    return a.select(*keys, year, array_product("links").alias("index"))


def annual_link_sum(df: DataFrame, keys: Sequence[str] = ("country",), **cols) -> DataFrame:
    """Sum of a year's twelve links."""
    a = annual_links(df, keys, **cols)
    year = cols.get("year", "year")
    return a.select(*keys, year, array_sum("links").alias("link_sum"))


def both_indices(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """Quarter and year-to-date indices side by side, one row per (keys, year) of either.

    The two results are stacked and regrouped instead of joined, so null keys
    meet null keys exactly as the grouping of each index treats them.
    Columns of an index without a row for the pair are null.
    """
    q = quarter_index(df, keys, year, month, value)
    pt = ytd_index(df, keys, year, month, value)
    cols = QUARTERS + YTD_MONTHS
    nulls = {c: F.lit(None).cast("double") for c in cols}
    q_side = q.select(*keys, year, *[F.col(c) if c in QUARTERS else nulls[c].alias(c) for c in cols])
    pt_side = pt.select(*keys, year, *[F.col(c) if c in YTD_MONTHS else nulls[c].alias(c) for c in cols])
    both = q_side.unionByName(pt_side).groupBy(*keys, year).agg(*[F.max(c).alias(c) for c in cols])
    return both.select(*keys, year, *cols)
