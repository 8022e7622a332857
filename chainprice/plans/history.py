"""The stored history of published values: what was in force when.

Every step stores the publications among its rows: one for each key and time of
publication, with the largest value published then. Versions follow from all
publications together, so the order, size and repetition of batches don't matter,
and a publication that arrives late finds its place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainprice.operators.resolve import latest_links, together
from chainprice.plans.panel import CurrentValuePanel


class ValueHistory(CurrentValuePanel):
    """All publications of each key; ``table`` returns them, ``versions`` and ``as_of`` what follows from them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        value: str = "index",
        published_at: str = "published_at",
    ):
        super().__init__(spark, root, keys, value, published_at)

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys, self.published_at).agg(F.max(self.value).alias(self.value)).select(*self._cols())

    def _publications(self) -> DataFrame:
        """``table``, with all publications of a key in one task, so that windows over keys need no other shuffle."""
        stored = self._stored().read(self.ledger.refresh().steps()).select(*self._cols())
        return self._reduce(together(stored, self.keys))

    def versions(self) -> DataFrame:
        """Every value with the time from which and until which it was in force.

        Publications that repeat the value before them belong to its version; null equals
        null here, and NaN equals NaN. The last version of a key has no end.
        """
        in_time = Window.partitionBy(*self.keys).orderBy(self.published_at)
        value, count = F.col(self.value), F.row_number().over(in_time)
        repeats = (F.col("_count") > 1) & value.eqNullSafe(F.lag(value).over(in_time))
        first = self._publications().withColumn("_count", count).withColumn("_last", F.count(F.lit(1)).over(Window.partitionBy(*self.keys)))
        first = first.withColumn("_repeats", repeats).where("not _repeats")
        next_count = F.coalesce(F.lead("_count").over(in_time), F.col("_last") + 1)
        return first.select(
            *self.keys,
            self.value,
            F.col(self.published_at).alias("valid_from"),
            F.lead(self.published_at).over(in_time).alias("valid_to"),
            (next_count - F.col("_count")).alias("publications"),
        )

    def as_of(self, time: dt.datetime) -> DataFrame:
        """The value of each key as it was known at that time."""
        known = self.table().where(F.col(self.published_at) <= F.lit(time).cast("timestamp_ntz"))
        return latest_links(known, self.keys, self.value, self.published_at, count_as=None)
