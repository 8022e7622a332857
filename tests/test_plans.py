"""Both indices plan as one scan, one exchange and native expressions only."""

from chainprice.plans import indices

SCHEMA = "country string, year int, month int, index double"


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_plans_are_one_scan_one_exchange(spark, tmp_path):
    path = str(tmp_path / "links")
    spark.createDataFrame([("a", 2019, m, 1.0) for m in range(1, 13)], SCHEMA).write.parquet(path)
    links = spark.read.parquet(path)
    for plan in (indices.quarter_index(links), indices.ytd_index(links)):
        text = physical(plan)
        assert text.count("FileScan parquet") == 1, text
        assert text.count("Exchange hashpartitioning") == 1, text
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text, text


def test_scan_reads_only_needed_columns(spark, tmp_path):
    path = str(tmp_path / "wide")
    wide = "country string, year int, month int, monthName string, index double, note string"
    spark.createDataFrame([("a", 2019, 1, "Jan", 1.0, "note")], wide).write.parquet(path)
    text = physical(indices.quarter_index(spark.read.parquet(path)))
    assert "ReadSchema: struct<country:string,year:int,month:int,index:double>" in text, text
