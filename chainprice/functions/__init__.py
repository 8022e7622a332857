"""Column expressions: calendar keys, link chaining and index ratios."""

from chainprice.functions.calendar import (
    month_in_quarter,
    quarter_month_key,
    quarter_of_month,
    shift_year,
    year_month_key,
)
from chainprice.functions.chain import (
    array_product,
    array_sum,
    link_or_zero,
    prefix_product,
    prefix_sum,
    quarter_ratio,
    running_products,
    running_sums,
    ytd_ratio,
)

__all__ = [
    "array_product",
    "array_sum",
    "link_or_zero",
    "month_in_quarter",
    "prefix_product",
    "prefix_sum",
    "quarter_month_key",
    "quarter_of_month",
    "quarter_ratio",
    "running_products",
    "running_sums",
    "shift_year",
    "year_month_key",
    "ytd_ratio",
]
