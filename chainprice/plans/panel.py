"""A current-value panel: one stored row per key, later publications replacing earlier ones.

Each step stores the latest publication per key among its own rows (greatest
publication time, ties to the largest value, NaN above numbers, null below), and
the panel is the same choice over all committed steps. That choice is idempotent
and order-free, so applying a batch twice, or several pending batches in one
step, gives the same panel as applying each once in date order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainprice.operators.resolve import latest_links
from chainprice.plans.incremental import BatchedTable
from chainprice.sources.store import StepTable


class CurrentValuePanel(BatchedTable):
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        value: str = "index",
        published_at: str = "published_at",
    ):
        super().__init__(spark, root, published_at)
        self.keys = tuple(keys)
        self.value = value

    def _cols(self) -> list[str]:
        return [*self.keys, self.value, self.published_at]

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return latest_links(rows, keys=self.keys, value=self.value, published_at=self.published_at, count_as=None)

    def _stored(self) -> StepTable:
        known = {"year": "int", "month": "int", self.value: "double", self.published_at: "timestamp_ntz"}
        schema = T.StructType.fromDDL(", ".join(f"`{c}` {known.get(c, 'string')}" for c in self._cols()))
        return StepTable(self.spark, f"{self.root}/panel", schema)

    def write_step(self, rows: DataFrame, step: str) -> None:
        self._stored().write(self.ledger.number(step), self._reduce(rows.select(*self._cols())))

    def merge_steps(self, steps: list[int], number: int) -> None:
        self._stored().write(number, self._reduce(self._stored().read(steps).select(*self._cols())))

    def table(self) -> DataFrame:
        return self._reduce(self._stored().read(self.ledger.refresh().steps()).select(*self._cols()))
