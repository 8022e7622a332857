"""Joins with keys that may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread.
SALTS = 16


def spread_join(rows: DataFrame, labels: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join ``labels``, with one row for each key, to rows of which one key may hold very many.

    The rows of a key are dealt out by a hash of the column ``by``. How many rows the
    result has is as without; only ``labels`` is copied.
    """
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(by), F.lit(SALTS)).cast("int"))
    copies = labels.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "__salt"], how).drop("__salt")
