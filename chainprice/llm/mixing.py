"""Mixing sources to target weights by systematic sampling.

A source's target says how many words the mix takes from it. Every document of
the source is expected in the mix target / size times. The expected copies are
summed along the source, one random offset per source is added, and a document
is taken once for each whole number that its share of the sum crosses. So a
document's copies differ from its expected copies by less than one, and so does
every stretch of documents. Documents run by size, up and down in turn, which
keeps the words taken near the target too.

Only built-in column functions run. A source is numbered in cells, never in one
task, so one source may hold most of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainprice.llm.numbering import cell_of, with_position

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def source_targets(
    sizes: DataFrame, source: str = "source", weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Each source's target: its part by weight of ``share`` times all sizes, at most ``most`` times its own size.

    ``sizes`` has one row per source with its ``source_size``. Sources take the
    weights in turn, by code point with null last. What a source can't take is
    shared among the others by weight. In the end every source that isn't full
    has the same target per weight. With the sources sorted by the target per
    weight at which each is full, the level left for a source and those after it
    rises up to the first source that isn't full, and falls from there on.
    """
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    by_level = Window.orderBy(F.col("__cap") / F.col("__weight"), F.col(source).asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("__rank") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("__rank", F.row_number().over(by_name) - 1)
        .withColumns({"__weight": weight, "__cap": most * F.col("source_size")})
        .withColumns(
            {
                "__left": share * F.sum("source_size").over(everything)
                - F.coalesce(F.sum("__cap").over(before), F.lit(0.0)),
                "__weights": F.sum("__weight").over(everything) - F.coalesce(F.sum("__weight").over(before), F.lit(0.0)),
            }
        )
        .withColumn("__level", F.col("__left") / F.col("__weights"))
        .withColumn("target", F.least("__cap", F.col("__weight") * F.max("__level").over(everything)))
        .select(source, "source_size", "target", "source_rows")
    )


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add size (words), source_size, target (the source's) and copies (how often the mix takes the document).

    Null and empty texts have size 0 and weigh nothing. Documents without a
    source form one. Rows that repeat are separate documents. The same rows and
    seed give the same mix. Columns of the documents with the names of those added, or
    named source_rows, are replaced.
    """
    docs = docs.drop("size", "source_size", "source_rows", "target", "copies")
    sized = docs.withColumn("size", F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("bigint"))
    sizes = sized.groupBy(source).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows")
    )
    targets = source_targets(sizes, source, weights, share, most).withColumnRenamed(source, "__source")
    rows = sized.join(targets, F.col(source).eqNullSafe(F.col("__source"))).withColumn(
        "__cell", cell_of(F.col(doc_id), F.col("source_rows"))
    )
    up_or_down = F.when(F.col("__cell") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    placed = with_position(rows, ["__source"], "__cell", [up_or_down, F.col(doc_id), F.xxhash64(text)], "__place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.col("__source"), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = lambda place: F.floor(offset + rate * place)
    return placed.withColumn(
        "copies", (crossed(F.col("__place") + 1) - crossed(F.col("__place"))).cast("bigint")
    ).drop("__place", "__cell", "__source", "source_rows")
