"""Calendar keys of a price link, as native column expressions.

Months are plain integers and are not validated: the keys below define what
a month outside 1..12 maps to, because delivered feeds contain such months
and the index calculations must still place (or ignore) them consistently.
A null argument always gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Year and month as decimal text, with '0' between them when month < 10.

    2019, 3 gives '201903'; 2019, 11 gives '201911'; 2019, -1 gives '20190-1'.
    """
    y, m = _c(year), _c(month)
    pad = F.when(m < 10, F.lit("0")).otherwise(F.lit(""))
    return F.concat(y.cast("string"), pad, m.cast("string"))


def quarter_of_month(month: ColumnOrName) -> Column:
    """Quarter 1..4 of a month; months <= 3 (0 and negatives too) give 1, above 12 give 0."""
    m = _c(month)
    return (
        F.when(m <= 3, F.lit(1))
        .when(m <= 6, F.lit(2))
        .when(m <= 9, F.lit(3))
        .when(m <= 12, F.lit(4))
        .when(m.isNotNull(), F.lit(0))
        .cast("int")
    )


def month_in_quarter(month: ColumnOrName) -> Column:
    """Position 1..3 of a month within its quarter; 0 for months outside 1..12."""
    m = _c(month)
    return F.when(m.between(1, 12), (m - 1) % 3 + 1).when(m.isNotNull(), F.lit(0)).cast("int")


def quarter_month_key(quarter: ColumnOrName, month_in_q: ColumnOrName) -> Column:
    """Two-character slot: quarter followed by month in quarter ('11'..'43', '01'..'03')."""
    return F.concat(_c(quarter).cast("string"), _c(month_in_q).cast("string"))


def shift_year(year: ColumnOrName, years: int | ColumnOrName = 1) -> Column:
    """Integer year plus an offset; null stays null."""
    n = F.lit(years) if isinstance(years, int) else _c(years)
    return (_c(year) + n).cast("int")
