"""The index calculation's functions, callable by name from SQL.

Each is registered as a temporary SQL function whose body is a native
expression, so Spark inlines it into the plan: calls run inside generated
code with no Python and no serialization, unlike registered Python UDFs.
The bodies state the same rules as the column functions in
``chainprice.functions.calendar`` and ``chainprice.functions.chain``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, return type, body)
INDEX_FUNCTIONS: dict[str, tuple[str, str, str]] = {
    "yearmo": (
        "year INT, month INT",
        "STRING",
        "concat(CAST(year AS STRING), CASE WHEN month < 10 THEN '0' ELSE '' END, CAST(month AS STRING))",
    ),
    "quart": (
        "month INT",
        "INT",
        "CASE WHEN month <= 3 THEN 1 WHEN month <= 6 THEN 2 WHEN month <= 9 THEN 3 "
        "WHEN month <= 12 THEN 4 WHEN month IS NOT NULL THEN 0 END",
    ),
    "monthquart": (
        "month INT",
        "INT",
        "CASE WHEN month BETWEEN 1 AND 12 THEN (month - 1) % 3 + 1 WHEN month IS NOT NULL THEN 0 END",
    ),
    "next_year": ("year INT", "INT", "year + 1"),
    "array_product": ("links ARRAY<DOUBLE>", "DOUBLE", "aggregate(links, 1.0D, (acc, x) -> acc * x)"),
    "array_sum": ("links ARRAY<DOUBLE>", "DOUBLE", "aggregate(links, 0.0D, (acc, x) -> acc + x)"),
    "prefix_product": (
        "links ARRAY<DOUBLE>, n INT",
        "DOUBLE",
        "aggregate(slice(links, 1, greatest(n, 0)), 1.0D, (acc, x) -> acc * x)",
    ),
    "prefix_sum": (
        "links ARRAY<DOUBLE>, n INT",
        "DOUBLE",
        "aggregate(slice(links, 1, greatest(n, 0)), 0.0D, (acc, x) -> acc + x)",
    ),
    "quarter_ratio": (
        "a1 DOUBLE, a2 DOUBLE, a3 DOUBLE, b1 DOUBLE, b2 DOUBLE, b3 DOUBLE",
        "DOUBLE",
        "CASE WHEN a1 + a1 * a2 + a1 * a2 * a3 = 0 THEN 0.0D "
        "ELSE a1 * a2 * a3 * (b1 + b1 * b2 + b1 * b2 * b3) / (a1 + a1 * a2 + a1 * a2 * a3) END",
    ),
    "ytd_ratio": (
        "bridge DOUBLE, current_total DOUBLE, previous_total DOUBLE",
        "DOUBLE",
        "CASE WHEN previous_total = 0 THEN 0.0D ELSE bridge * current_total / previous_total END",
    ),
}


def register_index_functions(spark: SparkSession) -> list[str]:
    """Register the ten functions for SQL in this session; returns their names."""
    for name, (params, returns, body) in INDEX_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(INDEX_FUNCTIONS)
