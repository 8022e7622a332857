"""Small hand-worked cases of both indices, one series per case, all in one table.

Base: one series with all 24 months of 2018 and 2019, every link 1.0. Expected
values for 2019 follow from the index formulas by hand.
"""

import math

import pytest

from chainprice.plans import indices

SCHEMA = "country string, year int, month int, index double"


def base(case, link=1.0, years=(2018, 2019), skip=()):
    return [(case, y, m, link) for y in years for m in range(1, 13) if (y, m) not in skip]


def cases():
    rows = []
    rows += base("flat")
    rows += base("growth", 1.01)
    rows += [r if (r[1], r[2]) != (2019, 2) else ("step", 2019, 2, 2.0) for r in base("step")]
    rows += base("dup") + [("dup", 2019, 1, 3.0)]
    rows += base("gap_cur", skip={(2019, 5)})
    rows += base("gap_prev", skip={(2018, 7)})
    rows += base("partial", skip={(2019, m) for m in range(9, 13)})
    rows += base("skip", years=(2016, 2019))
    rows += base("nan") + [("nan", 2019, 2, None), ("nan", 2019, 3, float("nan"))]
    rows += [("m13", 2019, 0, 5.0), ("m13", 2019, 13, 5.0)]
    rows += base("neg") + [("neg", 2019, -1, 3.0)]
    return rows


PQ_2019 = {
    "flat": [1, 1, 1, 1],
    "growth": [1.01**3] * 4,
    "step": [5 / 3, 6 / 5, 1, 1],
    "dup": [1, 1, 1, 1],
    "gap_cur": [1, 1 / 3, 0, 1],
    "gap_prev": [1, 1, 1, 1],
    "partial": [1, 1, 2 / 3, 0],
    "skip": [0, 1, 1, 1],
    "nan": [1, 1, 1, 1],
    "m13": [0, 0, 0, 0],
    "neg": [1, 1, 1, 1],
}

PT_2019 = {
    "flat": lambda t: 1,
    "growth": lambda t: 1.01**12,
    "step": lambda t: (2 * t - 1) / t,
    "dup": lambda t: 2,
    "gap_cur": lambda t: min(t, 4) / t,
    "gap_prev": lambda t: 0,
    "partial": lambda t: min(t, 8) / t,
    "skip": lambda t: 0,
    "nan": lambda t: min(t, 2) / t,
    "m13": lambda t: 0,
    "neg": lambda t: 1,
}


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(cases(), SCHEMA)


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


def test_quarter_index_cases(panel):
    got = {(r["country"], r["year"]): [r[f"q{k}"] for k in range(1, 5)] for r in indices.quarter_index(panel).collect()}
    for case, expected in PQ_2019.items():
        assert all(close(a, b) for a, b in zip(got[(case, 2019)], expected)), (case, got[(case, 2019)])
    assert got[("flat", 2018)] == [0, 1, 1, 1]
    assert got[("flat", 2020)] == [0, 0, 0, 0]
    assert got[("gap_prev", 2018)] == [0, 1, 0, 0]
    assert ("partial", 2020) not in got
    assert sorted(y for c, y in got if c == "skip") == [2016, 2017, 2019, 2020]
    assert sorted(y for c, y in got if c == "m13") == [2019]


def test_ytd_index_cases(panel):
    got = {(r["country"], r["year"]): [r[f"pt{t}"] for t in range(1, 13)] for r in indices.ytd_index(panel).collect()}
    for case, expected in PT_2019.items():
        values = got[(case, 2019)]
        assert all(close(values[t - 1], expected(t)) for t in range(1, 13)), (case, values)
    assert all(v == 0 for v in got[("flat", 2018)] + got[("flat", 2020)])
    assert all(close(got[("neg", 2020)][t - 1], 3 / t) for t in range(1, 13))
    assert sorted(y for c, y in got if c == "m13") == [2019, 2020]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], SCHEMA)
    pq, pt = indices.quarter_index(empty), indices.ytd_index(empty)
    assert pq.columns == ["year", "country", "q1", "q2", "q3", "q4"] and pq.count() == 0
    assert pt.columns == ["country", "year"] + [f"pt{t}" for t in range(1, 13)] and pt.count() == 0


def test_first_half_only(spark):
    rows = [("h", 2019, m, 1.0) for m in range(1, 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    pq = {r["year"]: [r[f"q{k}"] for k in range(1, 5)] for r in indices.quarter_index(df).collect()}
    assert pq == {2019: [0, 1, 0, 0]}
    pt = {r["year"]: [r[f"pt{t}"] for t in range(1, 13)] for r in indices.ytd_index(df).collect()}
    assert set(pt) == {2019, 2020} and all(v == 0 for vs in pt.values() for v in vs)


def test_null_month_and_null_year(spark):
    rows = base("e") + [("e", 2019, None, 7.0), ("e", None, 1, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    pq = {r["year"]: [r[f"q{k}"] for k in range(1, 5)] for r in indices.quarter_index(df).collect()}
    assert pq[2019] == [1, 1, 1, 1]
    assert pq[None] == [0, 0, 0, 0]


def test_series_do_not_interact(spark, panel):
    alone = spark.createDataFrame(base("growth", 1.01), SCHEMA)
    together = indices.quarter_index(panel).where("country = 'growth'").collect()
    assert sorted(map(tuple, together)) == sorted(map(tuple, indices.quarter_index(alone).collect()))
