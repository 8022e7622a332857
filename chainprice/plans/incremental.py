"""Index tables kept current as batches of item links arrive.

A maintained index lives in one folder with three stored tables:

* ``links``: every applied row, by the step that applied it.
* ``result``: index rows, by the step that computed them; the last one counts.
* ``ledger``: which batches (publication dates) each step applied, recorded
  before the step writes and committed after (see ``BatchLedger``).

A row of year y can change only the index rows of its series for years y
and y + 1, which read links of y - 1 .. y + 1. A step therefore reads the
stored links of those years for the step's series only, recomputes the
affected (series, year) rows with the same plan as the full calculation, and
stores just these. The result after any sequence of steps equals the full
calculation over all rows applied so far, and merging several pending batches
into one step gives the same state as applying them one after another.

After every ``MERGE_WIDTH`` steps, their stored rows are merged into one folder (see
``BatchLedger``), so a table that has taken thousands of steps still opens few.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainprice.plans import indices
from chainprice.sources.ledger import BatchLedger, step_label
from chainprice.sources.store import StepTable
from chainprice.sources.tables import work_root

SERIES = ("country", "item")
#: Stored steps that are merged into one.
MERGE_WIDTH = 10
INDEX_PLANS: dict[str, Callable[..., DataFrame]] = {
    "quarter": indices.quarter_index,
    "ytd": indices.ytd_index,
}


def publication_date(published_at: str = "published_at") -> Column:
    """The batch of a row: the calendar date of its publication, as yyyy-MM-dd text."""
    return F.date_format(F.to_date(F.col(published_at)), "yyyy-MM-dd")


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


class BatchedTable:
    """Common batch bookkeeping: pending batches, resuming unfinished steps, applying and merging steps."""

    def __init__(self, spark: SparkSession, root: str, published_at: str = "published_at"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.published_at = published_at
        self.ledger = BatchLedger(spark, f"{self.root}/ledger")
        work_root(spark)  # checkpoints cut the lineage between steps

    def batch_of(self) -> Column:
        return publication_date(self.published_at)

    def pending(self, rows: DataFrame) -> list[str]:
        """Batches present in ``rows`` and not yet committed, in ascending order."""
        seen = {r[0] for r in rows.select(self.batch_of().alias("b")).distinct().collect()}
        return sorted(seen - self.ledger.refresh().committed())

    def resume(self, rows: DataFrame) -> None:
        """Re-run every step that started but did not commit, with exactly its batches."""
        for step, batches in sorted(self.ledger.unfinished().items()):
            self._run_step(rows, step, batches)

    def apply(self, rows: DataFrame, batches: list[str]) -> None:
        """Apply the given batches of ``rows`` as one step; committed batches are skipped."""
        todo = sorted(set(batches) - self.ledger.committed())
        if todo:
            self._run_step(rows, step_label(todo), todo)

    def apply_micro_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one streaming micro-batch as a step of its own.

        A micro-batch replayed after a failure carries the same id and rows;
        a committed one is skipped, an uncommitted one replaces its own rows,
        so the stored tables count every row exactly once.
        """
        step = f"micro-{batch_id:012d}"
        if step not in self.ledger.committed():
            self.ledger.begin(step, [step])
            self.write_step(rows, step)
            self.ledger.commit(step, [step])
            self.merge()

    def _run_step(self, rows: DataFrame, step: str, batches: list[str]) -> None:
        self.ledger.begin(step, batches)
        # The range reaches the scan, which skips the files and row groups of other days.
        time = rows.schema[self.published_at].dataType
        first, last = F.lit(batches[0]).cast(time), F.date_add(F.lit(batches[-1]), 1).cast(time)
        days = rows.where((F.col(self.published_at) >= first) & (F.col(self.published_at) < last))
        self.write_step(days.where(self.batch_of().isin(batches)), step)
        self.ledger.commit(step, batches)
        self.merge()

    def merge(self, width: int = MERGE_WIDTH) -> None:
        """Merge the stored rows of the last steps, as long as ``width`` of the same size are there.

        A merge counts once it is complete; until then, readers see the steps it merges.
        """
        while steps := self.ledger.due_for_merge(width):
            number = self.ledger.next_number()
            self.merge_steps(steps, number)
            self.ledger.commit_merge(number, steps)

    def write_step(self, rows: DataFrame, step: str) -> None:
        raise NotImplementedError

    def merge_steps(self, steps: list[int], number: int) -> None:
        """Store what readers need of the given steps under a new number."""
        raise NotImplementedError


class MaintainedIndex(BatchedTable):
    """A per-series index table (quarter or year-to-date) maintained step by step."""

    def __init__(self, spark: SparkSession, root: str, kind: str, keys: Sequence[str] = SERIES):
        super().__init__(spark, root)
        self.kind = kind
        self.keys = tuple(keys)
        self.plan = INDEX_PLANS[kind]

    def write_step(self, rows: DataFrame, step: str) -> None:
        number = self.ledger.number(step)
        links = StepTable(self.spark, f"{self.root}/links", rows.schema)
        links.write(number, rows)
        if not self.ledger.steps():  # the first step changes all there is
            self._results().write(number, self.plan(links.read([number]).drop("step"), keys=self.keys))
            return
        # Recompute the (series, year) rows the step can change.
        k, y = list(self.keys), F.col("year")
        affected = rows.select(*k, y).unionByName(rows.select(*k, (y + 1).alias("year"))).distinct().checkpoint()
        span = affected.agg(F.min("year"), F.max("year")).first()
        near = y.isNull() if span[0] is None else y.isNull() | y.between(span[0] - 1, span[1])
        stored = links.read(self.ledger.steps() | {number}).where(near).drop("step")
        series = affected.select(*k).distinct()
        series_rows = stored.join(series, null_safe_on(stored, series, k), "left_semi")
        fresh = self.plan(series_rows, keys=self.keys)
        fresh = fresh.join(affected, null_safe_on(fresh, affected, [*k, "year"]), "left_semi")
        self._results().write(number, fresh)

    def merge_steps(self, steps: list[int], number: int) -> None:
        schema = self.spark.read.parquet(f"{self.root}/links/step={steps[-1]}").schema
        links = StepTable(self.spark, f"{self.root}/links", schema)
        links.write(number, links.read(steps))
        results = self._results()
        results.write(number, results.newest([*self.keys, "year"], steps))

    def _results(self) -> StepTable:
        keys = ", ".join(f"`{k}` string" for k in self.keys)
        columns = {"quarter": ("year int", keys, *indices.QUARTERS), "ytd": (keys, "year int", *indices.YTD_MONTHS)}
        schema = ", ".join(c if " " in c else f"{c} double" for c in columns[self.kind])
        return StepTable(self.spark, f"{self.root}/result", T.StructType.fromDDL(schema))

    def result(self) -> DataFrame:
        """The stored index, with the columns of the full calculation."""
        return self._results().newest([*self.keys, "year"], self.ledger.refresh().steps())
