"""Index runs queue one at a time, whoever submits them."""

import threading
import time

from chainprice.jobs.launcher import IndexRunLauncher
from chainprice.plans import reports
from chainprice.sources import write_price_json


def test_runs_of_different_launchers_do_not_overlap(spark, tmp_path, monkeypatch):
    prices = str(tmp_path / "prices")
    schema = "country string, year int, month int, monthName string, index double"
    write_price_json(spark.createDataFrame([("Aland", 2020, 1, "Jan", 1.5)], schema), prices)
    running, seen, lock = [], [], threading.Lock()

    def report(source, result, n):
        with lock:
            running.append(1)
            seen.append(len(running))
        time.sleep(0.3)
        with lock:
            running.pop()

    monkeypatch.setattr(reports, "console_report", report)
    runs = [IndexRunLauncher(spark).submit(prices, prices, prices) for _ in range(3)]
    assert all(run.result().columns == ["year", "country", "q1", "q2", "q3", "q4"] for run in runs)
    assert seen == [1, 1, 1]


def test_report_prints_the_schema_and_the_first_rows(spark, capsys):
    rows = spark.createDataFrame([("Bland", 2021), ("Aland", 2020), ("Aland", 2019)], "country string, year int")
    shown = reports.console_report(rows, rows, 2)
    printed = capsys.readouterr().out
    assert shown.count() == 2
    assert "country: string" in printed and "|Aland" in printed and "|Bland" not in printed
