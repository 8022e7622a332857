"""Reshaping and console reporting of index results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """Long rows: one per input row and column, numbered 1..len(columns) in ``name``."""
    cells = F.array(*[F.struct(F.lit(i).alias(name), F.col(c).alias("value")) for i, c in enumerate(columns, 1)])
    return df.select(*ids, F.inline(cells))


def first_rows(result: DataFrame, n: int, order: Sequence[str] = ("country", "year")) -> DataFrame:
    """The first n rows ordered ascending, nulls first; text in binary (code point) order.

    Spark plans order-then-limit as a top-k per partition plus a final merge,
    so no full sort of the result happens.
    """
    return result.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def console_report(source: DataFrame, result: DataFrame, n: int) -> DataFrame:
    """Print the input schema and the first n result rows; return those rows."""
    source.printSchema()
    rows = first_rows(result, n)
    rows.show(n, truncate=False)
    return rows
