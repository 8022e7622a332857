"""Chaining of monthly links into price levels and index ratios.

A link is a month-on-month price ratio. Chaining multiplies links from the
start of a block of months; the level of month t is x1 * ... * xt. Index
ratios compare average levels of two blocks:

    level(x, t)    = x1 * ... * xt
    total(x, T)    = level(x, 1) + ... + level(x, T)
    ratio(a, b, T) = level(a, N) * total(b, T) / total(a, T), or 0 when total(a, T) = 0

where a is the earlier block of N months and b the later one. The quarter
index is N = T = 3; the year-to-date index is N = 12, T = 1..12.

Products and sums fold left to right and the bridge multiplies before the
division, so results are reproducible bit for bit across engines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainprice.functions.calendar import ColumnOrName, _c


def link_or_zero(value: ColumnOrName) -> Column:
    """A resolved link, with null and NaN (no usable number) counted as 0.

    The index formulas read a missing month as a zero link, which zeroes the
    chain from that month on.
    """
    v = _c(value)
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def array_product(arr: ColumnOrName) -> Column:
    """Product of all elements of an array of doubles; 1.0 when empty."""
    return F.aggregate(_c(arr), F.lit(1.0), lambda acc, x: acc * x)


def array_sum(arr: ColumnOrName) -> Column:
    """Sum of all elements of an array of doubles; 0.0 when empty."""
    return F.aggregate(_c(arr), F.lit(0.0), lambda acc, x: acc + x)


def _prefix(arr: ColumnOrName, n: int | ColumnOrName) -> Column:
    length = F.lit(n) if isinstance(n, int) else _c(n)
    # slice caps the upper end at the array size; clamp the lower end at 0.
    return F.slice(_c(arr), F.lit(1), F.greatest(length, F.lit(0)))


def prefix_product(arr: ColumnOrName, n: int | ColumnOrName) -> Column:
    """Product of the first n elements (n clamped to 0..size): the level of month n."""
    return array_product(_prefix(arr, n))


def prefix_sum(arr: ColumnOrName, n: int | ColumnOrName) -> Column:
    """Sum of the first n elements (n clamped to 0..size)."""
    return array_sum(_prefix(arr, n))


def running_products(links: Sequence[ColumnOrName]) -> list[Column]:
    """level(x, t) for t = 1..len(links), each folded left to right."""
    out: list[Column] = []
    acc: Column | None = None
    for x in links:
        acc = _c(x) if acc is None else acc * _c(x)
        out.append(acc)
    return out


def running_sums(values: Sequence[ColumnOrName]) -> list[Column]:
    """Prefix sums, folded left to right."""
    out: list[Column] = []
    acc: Column | None = None
    for x in values:
        acc = _c(x) if acc is None else acc + _c(x)
        out.append(acc)
    return out


def ytd_ratio(bridge: ColumnOrName, current_total: ColumnOrName, previous_total: ColumnOrName) -> Column:
    """bridge * current_total / previous_total, or 0 when previous_total is 0."""
    prev = _c(previous_total)
    return F.when(prev == 0, F.lit(0.0)).otherwise((_c(bridge) * _c(current_total)) / prev)


def quarter_ratio(
    a1: ColumnOrName,
    a2: ColumnOrName,
    a3: ColumnOrName,
    b1: ColumnOrName,
    b2: ColumnOrName,
    b3: ColumnOrName,
) -> Column:
    """Quarter index from the previous quarter's links a and this quarter's links b.

    a1*a2*a3 * (b1 + b1*b2 + b1*b2*b3) / (a1 + a1*a2 + a1*a2*a3), or 0 when the
    denominator is 0.
    """
    la = running_products([a1, a2, a3])
    lb = running_products([b1, b2, b3])
    den = running_sums(la)[-1]
    num = la[-1] * running_sums(lb)[-1]
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)
