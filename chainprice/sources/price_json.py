"""Monthly price links delivered as JSON Lines.

The feed is one JSON object per line with five fields. Reading always
applies the declared schema: a missing field or a field of the wrong type is
null, unknown fields are ignored, and a line that is not JSON becomes a row
of nulls, so a bad line never stops a run and every line stays one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The declared schema of a delivered price link.
PRICE_LINK_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("monthName", T.StringType()),
        T.StructField("index", T.DoubleType()),
    ]
)


def read_price_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines price links with the declared schema, tolerating bad lines.

    PERMISSIVE mode keeps every line; NaN literals are accepted so that a NaN
    written by the feed reads back as NaN. The reader would turn a number or an
    object into text, so text fields are read with their types first.
    """
    texts = [f.name for f in PRICE_LINK_SCHEMA.fields if f.dataType == T.StringType()]
    typed = [T.StructField(f.name, T.VariantType() if f.name in texts else f.dataType) for f in PRICE_LINK_SCHEMA.fields]
    rows = (
        spark.read.schema(T.StructType(typed))
        .option("mode", "PERMISSIVE")
        .option("allowNonNumericNumbers", "true")
        .json(path)
    )
    text = lambda c: F.when(F.schema_of_variant(c) == "STRING", F.variant_get(c, "$", "string"))
    return rows.withColumns({c: text(c) for c in texts})


def conform_price_links(df: DataFrame) -> DataFrame:
    """Project any table holding price links onto the declared five columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICE_LINK_SCHEMA.fields])


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """Read price links stored as Parquet, conformed to the declared schema."""
    return conform_price_links(spark.read.parquet(path))


def write_price_json(df: DataFrame, path: str) -> None:
    """Write price links as JSON Lines files, one object per row, null fields left out.

    NaN is written as the bare token NaN, which the reader accepts back.
    """
    conform_price_links(df).write.mode("overwrite").option("ignoreNullFields", "true").json(path)
