"""Multiset comparison of a Spark result with rows from DuckDB or from Python.

Exact fields must match exactly; floating-point fields match within a
relative tolerance, since sums of many values may differ in the last bits
between engines that add in different orders.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

TABLES = [
    "price_index_by_month",
    "item_links",
    "code_changes",
    "currency_rates",
    "trade_turnover",
    "economies",
]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _exact(v):
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _floats(v) -> list[float]:
    if isinstance(v, float):
        return [v]
    if isinstance(v, (list, tuple)):
        return [f for x in v for f in _floats(x)]
    return []


def _sort_key(fs: list[float]):
    return tuple((1, 0.0) if math.isnan(f) else (0, f) for f in fs)


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-300)


def assert_same_rows(spark_rows, other_rows, rel: float = 1e-9) -> None:
    groups: dict = defaultdict(lambda: ([], []))
    for r in spark_rows:
        groups[_exact(tuple(r))][0].append(_floats(tuple(r)))
    for r in other_rows:
        groups[_exact(tuple(r))][1].append(_floats(tuple(r)))
    bad = []
    for key, (left, right) in groups.items():
        if len(left) != len(right):
            bad.append((key, len(left), len(right)))
            continue
        for a, b in zip(sorted(left, key=_sort_key), sorted(right, key=_sort_key)):
            if not all(_close(x, y, rel) for x, y in zip(a, b)):
                bad.append((key, a, b))
                break
    assert not bad, f"{len(bad)} differing row groups, e.g. {bad[:3]}"
