"""Positions of rows within groups, without gathering a group in one task.

A group's rows are dealt into cells by a hash. The cells are counted, a running
total over those counts says where each cell begins, and rows are numbered
within their cell. A group holding most of a table is so spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a cell of a group of n rows: about this many times the root of n.
ROWS_PER_ROOT = 8


def cell_of(spread: Column, group_rows: Column) -> Column:
    """The cell of a row, for a group of so many rows; small groups have one cell."""
    cells = F.greatest(F.ceil(F.sqrt(group_rows) / ROWS_PER_ROOT), F.lit(1))
    return F.pmod(F.xxhash64(spread), cells.cast("bigint"))


def with_position(rows: DataFrame, group: Sequence[str], cell: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the row's place in its group, gapless from 0, ordered by cell and then ``order``.

    Null groups count as groups. ``rows`` is evaluated twice and must give the
    same rows both times.
    """
    sizes = rows.groupBy(*group, cell).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(c).alias(f"__{c}") for c in (*group, cell)],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
    )
    within = F.row_number().over(Window.partitionBy(*group, cell).orderBy(*order))
    same = F.lit(True)
    for c in (*group, cell):
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    numbered = rows.withColumn("__within", within).join(starts, same)
    return numbered.withColumn(name, F.col("__start") + F.col("__within") - 1).drop(
        "__start", "__within", *[f"__{c}" for c in (*group, cell)]
    )
