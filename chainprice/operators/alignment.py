"""Period alignment: place each link where a later period's index needs it.

The quarter index compares a quarter with the one before, so October to
December of year y are also needed as "quarter 0" of year y+1. The
year-to-date index compares a year with the previous one, so every month of
year y is also needed, with a negated month, in year y+1.

Both copies come from a single scan: each row becomes an array of one or two
(year, slot) structs that ``inline`` unnests, instead of a self-union that
would read the input twice. A null year stays null in the copy, so a
null-year series is its own previous year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainprice.functions.calendar import month_in_quarter, quarter_month_key, quarter_of_month, shift_year


def _copies(own: Column, shifted: Column, shifted_when: Column | None) -> Column:
    if shifted_when is None:
        return F.array(own, shifted)
    return F.when(shifted_when, F.array(own, shifted)).otherwise(F.array(own))


def quarter_aligned_links(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """Every link keyed by quarter and month in quarter, plus Q4 links again as quarter 0 of year+1.

    Output: keys, year, quart, monthquart, quartmo, value.
    """
    m = F.col(month)
    mq = month_in_quarter(m)
    own = F.struct(F.col(year).alias("_y"), quarter_of_month(m).alias("_q"), mq.alias("_mq"))
    nxt = F.struct(shift_year(year).alias("_y"), F.lit(0).alias("_q"), mq.alias("_mq"))
    return (
        df.select(*keys, F.col(value), F.inline(_copies(own, nxt, m.between(10, 12))))
        .select(
            *keys,
            F.col("_y").alias(year),
            F.col("_q").alias("quart"),
            F.col("_mq").alias("monthquart"),
            quarter_month_key("_q", "_mq").alias("quartmo"),
            F.col(value),
        )
    )


def year_aligned_links(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    year: str = "year",
    month: str = "month",
    value: str = "index",
) -> DataFrame:
    """Every link twice: as (year, month) and as (year + 1, -month). Nulls stay null."""
    own = F.struct(F.col(year).alias("_y"), F.col(month).alias("_m"))
    nxt = F.struct(shift_year(year).alias("_y"), (-F.col(month)).alias("_m"))
    return df.select(*keys, F.col(value), F.inline(_copies(own, nxt, None))).select(
        *keys, F.col("_y").alias(year), F.col("_m").alias(month), F.col(value)
    )


def quarter_slots(df: DataFrame, keys: Sequence[str], year: str, month: str, value: str) -> DataFrame:
    """Links tagged with the quarter-grid slot of the row they feed.

    Slot 1..12 is a month of the row's own year; slots -2, -1, 0 are October,
    November and December of the year before (month - 12). Rows whose month
    fills no slot keep a null slot: they still create their (keys, year) row.
    Output: keys, _y (grid year), _s (slot), value.
    """
    m = F.col(month)
    own = F.struct(F.col(year).alias("_y"), F.when(m.between(1, 12), m).alias("_s"))
    nxt = F.struct(shift_year(year).alias("_y"), (m - 12).alias("_s"))
    return df.select(*keys, F.col(value), F.inline(_copies(own, nxt, m.between(10, 12))))


def year_slots(df: DataFrame, keys: Sequence[str], year: str, month: str, value: str) -> DataFrame:
    """Links tagged with the two-year-grid slot of each row they feed.

    A link of (y, m) is current month m of row y and previous-year month m of
    row y + 1; a link of (y, -m) is previous-year month m of row y and current
    month m of row y + 1. Slot m (1..12) means current, slot -m previous.
    Other months fill no slot but still create rows y and y + 1.
    Output: keys, _y (grid year), _s (slot), value.
    """
    own = F.struct(F.col(year).alias("_y"), F.col(month).alias("_s"))
    nxt = F.struct(shift_year(year).alias("_y"), (-F.col(month)).alias("_s"))
    return df.select(*keys, F.col(value), F.inline(F.array(own, nxt)))
