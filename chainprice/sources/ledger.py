"""A write-ahead ledger of applied batches, for jobs that update stored tables step by step.

A step applies one or more batches (publication dates) at once. Before it
writes anything, the ledger records its label, number and batches as started;
after its last write, as committed. A job that restarts first repeats any step
that was started but not committed, under the same number, then goes on with
the batches not yet committed. Each record is a folder of its own that is
written once, as one file, so it is there as a whole or not at all.

The latest steps can be merged into one. A merge takes a new number, writes the
merged rows under it, and then records the whole ledger anew, with the batches
of the merged steps under the new number. That record makes the merge count.
Readers begin at the last such record, so they open few folders however many
steps there have been. A merge that stopped before leaves rows that nobody reads.

A ledger has one writer at a time. It reads the records once and keeps them up to
date as it writes; ``refresh`` reads them again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from chainprice.sources.store import folder_numbers

_SCHEMA = "number bigint, label string, batch string, committed boolean, merges int"


class Record(NamedTuple):
    """The state of a batch. ``merges`` is how often its step's rows have been merged."""

    number: int
    label: str
    batch: str | None
    committed: bool
    merges: int = 0


class BatchLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: list[Record] | None = None

    def refresh(self) -> BatchLedger:
        """Forget what was read, so that steps of other processes are seen."""
        self._known = None
        return self

    def _rows(self) -> list[Record]:
        """One row for each batch and state: as many as there are publication dates."""
        if self._known is None:
            merged = folder_numbers(self.spark, f"{self.path}/merged")[-1:]
            folders = [f"{self.path}/merged/{number}" for number in merged]
            for state in ("started", "committed"):
                numbers = folder_numbers(self.spark, f"{self.path}/{state}")
                folders += [f"{self.path}/{state}/{number}" for number in numbers if [number] > merged]
            rows = self.spark.read.schema(_SCHEMA).parquet(*folders).collect() if folders else []
            self._known = [Record(*row[:4], row.merges or 0) for row in rows]
        return self._known

    def steps(self) -> set[int]:
        """Numbers of the committed steps that hold all rows."""
        return {r.number for r in self._rows() if r.committed}

    def committed(self) -> set[str]:
        return {r.batch for r in self._rows() if r.committed}

    def unfinished(self) -> dict[str, list[str]]:
        """Steps started but not committed, in order, with their batches."""
        rows = self._rows()
        done = {r.number for r in rows if r.committed}
        found: dict[str, list[str]] = {}
        for r in sorted((r for r in rows if r.number not in done), key=lambda r: (r.number, r.batch)):
            found.setdefault(r.label, []).append(r.batch)
        return found

    def number(self, label: str) -> int:
        """The number of the latest step of that label."""
        return max(r.number for r in self._rows() if r.label == label)

    def next_number(self) -> int:
        return max((r.number for r in self._rows()), default=0) + 1

    def begin(self, label: str, batches: list[str]) -> int:
        """Record a step as started and return its number; an unfinished one keeps its own."""
        if label not in self.unfinished():
            number = self.next_number()
            self._write("started", number, [Record(number, label, b, False) for b in batches])
        return self.number(label)

    def commit(self, label: str, batches: list[str]) -> None:
        number = self.number(label)
        self._write("committed", number, [Record(number, label, b, True) for b in batches])

    def due_for_merge(self, width: int) -> list[int]:
        """The last steps, if ``width`` of them or more have been merged equally often; none while a step is unfinished.

        So each row is rewritten once for every power of ``width`` that the number of
        steps reaches, and fewer than ``width`` steps of each power remain.
        """
        merges = {r.number: r.merges for r in self._rows() if r.committed}
        last = sorted(merges, reverse=True)
        alike = [n for i, n in enumerate(last) if all(merges[m] == merges[last[0]] for m in last[: i + 1])]
        return sorted(alike) if len(alike) >= width and not self.unfinished() else []

    def commit_merge(self, number: int, steps: list[int]) -> None:
        """Let the rows stored under ``number`` stand for those of the given steps."""
        rows = [r for r in self._rows() if r.committed]
        merges = 1 + max(r.merges for r in rows if r.number in steps)
        now = [Record(number, "merge", r.batch, True, merges) if r.number in steps else r for r in rows]
        self._write("merged", number, now)
        self._known = now

    def _write(self, state: str, number: int, records: list[Record]) -> None:
        rows = self.spark.createDataFrame(records, _SCHEMA)
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{state}/{number}")
        self._known = self._rows() + records


def step_label(batches: list[str]) -> str:
    """A label for a step: its first and last batch."""
    return f"{batches[0]}~{batches[-1]}"
