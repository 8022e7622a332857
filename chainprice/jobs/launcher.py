"""Launching index runs on request.

A run reads price links from JSON Lines at a given location, computes the
quarter index and reports it. Requests name three locations (price links,
currency rates, trade turnover); all three must exist before anything is
read, though only the price links feed the quarter index. All launchers of a
process share one queue: runs execute one at a time, in the order submitted. The
returned future completes when the run has finished, which is the requester's
completion signal.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from chainprice.plans import indices, reports
from chainprice.sources import read_price_json
from chainprice.sources.store import path_exists

_QUEUE = ThreadPoolExecutor(max_workers=1, thread_name_prefix="index-run")


class IndexRunLauncher:
    """Submits index runs on one session to the queue that all launchers share."""

    def __init__(self, spark: SparkSession, report_rows: int = 100):
        self.spark = spark
        self.report_rows = report_rows

    def _check(self, prices: str, rates: str, turnover: str) -> None:
        for label, path in (("price links", prices), ("currency rates", rates), ("trade turnover", turnover)):
            if not path or not path_exists(self.spark, path):
                raise FileNotFoundError(f"{label} location does not exist: {path!r}")

    def _run(self, prices: str) -> DataFrame:
        links = read_price_json(self.spark, prices)
        result = indices.quarter_index(links)
        reports.console_report(links, result, self.report_rows)
        return result

    def submit(self, prices: str, rates: str, turnover: str) -> Future:
        """Queue a run; fails at once, before reading, when a location is missing."""
        self._check(prices, rates, turnover)
        return _QUEUE.submit(self._run, prices)
