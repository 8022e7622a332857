"""Allow and block rules for the URLs of pages.

A rule names a host and the beginning of a path. It fits that host and all its
subdomains, on every path that begins so. Each URL is expanded into expressions
of a host suffix and a path prefix, one for each shape (labels in the host,
characters in the path) that some rule has. The expressions meet the rules in
an equi-join on the first 32 bits of their SHA-256 digest; the full digests are
then compared, and of the rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join uses.
PREFIX = 8


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(
    pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """Return page_id, url, host, path, rule and verdict for every page; other columns are left out.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).
    Rule hosts are given in lower case, paths begin with ``/``. The longest rule
    that fits decides; of two equal ones, ``block`` does. Without a fitting rule
    the rule is null and the verdict is ``default``. A null url, or one without
    ``://``, has an empty host and path. Rows that repeat are returned as often.
    """
    labels = F.size(F.split("host", r"\."))
    # As many rows as there are different shapes: bounded by the longest rule, not by the number of rules.
    shapes = [tuple(r) for r in rules.select(labels, F.length("path")).distinct().collect()]
    rule = F.concat("host", "path")
    listed = rules.select(
        F.substring(_digest(rule), 1, PREFIX).alias("__prefix"),
        _digest(rule).alias("__rule_digest"),
        F.struct(
            F.length(rule).alias("length"), (F.col("verdict") == "block").alias("blocks"), rule.alias("rule"), "verdict"
        ).alias("__found"),
    )
    expressions = [
        F.when(
            (labels >= n) & (F.length("path") >= size),
            F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size)),
        )
        for n, size in shapes
    ]
    urls = pages.groupBy(page_id, url).agg(F.count(F.lit(1)).alias("__times"))
    urls = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    expanded = urls.withColumn(
        "__expression", F.explode_outer(F.array_compact(F.array(*expressions)).cast("array<string>"))
    ).withColumn("__digest", _digest(F.col("__expression")))
    fits = (F.substring("__digest", 1, PREFIX) == F.col("__prefix")) & (F.col("__digest") == F.col("__rule_digest"))
    judged = (
        expanded.join(listed, fits, "left")
        .groupBy(page_id, url, "host", "path", "__times")
        .agg(F.max("__found").alias("__found"))
    )
    return judged.withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(
        page_id,
        url,
        "host",
        "path",
        F.col("__found.rule").alias("rule"),
        F.coalesce("__found.verdict", F.lit(default)).alias("verdict"),
    )
