"""Column functions and their SQL registrations agree, including edge arguments."""

from pyspark.sql import functions as F

from chainprice.functions import (
    array_product,
    array_sum,
    month_in_quarter,
    prefix_product,
    prefix_sum,
    quarter_of_month,
    quarter_ratio,
    shift_year,
    year_month_key,
    ytd_ratio,
)
from chainprice.functions.sql import register_index_functions


def test_calendar_functions_match_sql(spark):
    register_index_functions(spark)
    months = [None, -12, -1, 0, 1, 2, 3, 4, 6, 7, 9, 10, 12, 13, 14]
    df = spark.createDataFrame([(2019, m) for m in months] + [(None, 3)], "year int, month int")
    cols = df.select(
        year_month_key("year", "month").alias("a"),
        quarter_of_month("month").alias("b"),
        month_in_quarter("month").alias("c"),
        shift_year("year").alias("d"),
    )
    sql = spark.sql(
        "SELECT yearmo(year, month) AS a, quart(month) AS b, monthquart(month) AS c, next_year(year) AS d FROM {df}",
        df=df,
    )
    assert sorted(map(tuple, cols.collect()), key=repr) == sorted(map(tuple, sql.collect()), key=repr)
    got = {r["month"]: (r["q"], r["k"], r["ym"]) for r in df.where("year = 2019").select(
        "month", quarter_of_month("month").alias("q"), month_in_quarter("month").alias("k"),
        year_month_key("year", "month").alias("ym")).collect()}
    assert got[3] == (1, 3, "201903") and got[-1] == (1, 0, "20190-1") and got[13] == (0, 0, "201913")
    assert got[None] == (None, None, None) and got[0] == (1, 0, "201900")



def test_array_functions_match_sql(spark):
    register_index_functions(spark)
    df = spark.createDataFrame([([2.0, 3.0, 4.0], n) for n in (-1, 0, 2, 5)] + [([], 1)], "a array<double>, n int")
    cols = df.select("n", prefix_product("a", F.col("n")).alias("p"), prefix_sum("a", F.col("n")).alias("s"),
                     array_product("a").alias("ap"), array_sum("a").alias("as"))
    sql = spark.sql("SELECT n, prefix_product(a, n) AS p, prefix_sum(a, n) AS s, array_product(a) AS ap, "
                    "array_sum(a) AS as FROM {df}", df=df)
    assert sorted(map(tuple, cols.collect())) == sorted(map(tuple, sql.collect()))
    got = {(r["n"], r["ap"]): (r["p"], r["s"]) for r in cols.collect()}
    assert got[(-1, 24.0)] == (1.0, 0.0) and got[(0, 24.0)] == (1.0, 0.0)
    assert got[(2, 24.0)] == (6.0, 5.0) and got[(5, 24.0)] == (24.0, 9.0)
    assert got[(1, 1.0)] == (1.0, 0.0)


def test_ratio_functions_match_sql(spark):
    register_index_functions(spark)
    rows = [(1.0, 1.0, 1.0, 1.01, 1.02, 0.99), (0.0, 2.0, 2.0, 1.0, 1.0, 1.0), (1.1, 0.9, 1.2, 0.0, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "a1 double, a2 double, a3 double, b1 double, b2 double, b3 double")
    cols = df.select(quarter_ratio(*df.columns).alias("q"), ytd_ratio("a1", "b1", "a2").alias("t"))
    sql = spark.sql("SELECT quarter_ratio(a1, a2, a3, b1, b2, b3) AS q, ytd_ratio(a1, b1, a2) AS t FROM {df}", df=df)
    assert cols.collect() == sql.collect()
    assert cols.collect()[1]["q"] == 0.0
