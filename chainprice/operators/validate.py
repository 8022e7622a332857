"""Validation of delivered links: why a row cannot be used, and usable rows as ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A link is a ratio such as 1.004; values outside this open range are not
# ratios (a percentage such as 100.4, a sign error or a zero).
RATIO_LOW = 0.0
RATIO_HIGH = 10.0


def link_problem(key_columns: Sequence[str], month: str = "month", value: str = "index") -> Column:
    """'missing_key', 'bad_month', 'missing_index' or 'not_ratio', the first that applies; null if good."""
    missing_key = F.lit(False)
    for c in key_columns:
        missing_key = missing_key | F.col(c).isNull()
    m, v = F.col(month), F.col(value)
    return (
        F.when(missing_key, F.lit("missing_key"))
        .when(~m.between(1, 12), F.lit("bad_month"))
        .when(v.isNull() | F.isnan(v), F.lit("missing_index"))
        .when((v <= RATIO_LOW) | (v >= RATIO_HIGH), F.lit("not_ratio"))
    )


def as_ratios(df: DataFrame, value: str = "index") -> DataFrame:
    """Rows with a known period and a finite positive link; links sent as percentages become ratios."""
    v = F.col(value)
    known = F.col("year").isNotNull() & F.col("month").between(1, 12) & (v > 0) & (v < float("inf"))
    return df.where(known).withColumn(value, F.when(v >= RATIO_HIGH, v / 100).otherwise(v))
