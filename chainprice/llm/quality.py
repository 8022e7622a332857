"""Quality rules over texts, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy is only a mask over those bits: a new
version of a policy, or the question what a rule contributes, needs no second
look at the texts. Only built-in column functions run, and nothing is shuffled.

Words are runs of characters other than the six ASCII white-space characters;
a null text has none.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule is true where a document fails it. The order gives the bit.
RULES: Mapping[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
}

#: A policy rejects a document that fails any rule it names. Published versions stay as they are.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "short_words", "long_words", "symbols", "repeated_lines"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that the text holds twice or more.

    Windows are compared by a 64-bit hash. Only a text in which some hash
    repeats is searched for the places; sorting brings equal windows together.
    """

    def with_next(h: Column, step: int) -> Column:
        return _let(h, lambda of: F.transform(of, lambda x, i: F.xxhash64(x, F.get(of, i + step))))

    def hashes(w: Column) -> Column:
        one = F.transform(w, lambda x: F.xxhash64(x))
        eight = with_next(with_next(with_next(one, 1), 2), 4)
        return F.slice(eight, 1, F.greatest(F.size(w) - WINDOW + 1, F.lit(0)))

    def places(sorted_windows: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(sorted_windows, i - 1)["h"]) | (
            x["h"] == F.get(sorted_windows, i + 1)["h"]
        )
        found = F.filter(sorted_windows, lambda x, i: F.coalesce(same(x, i), F.lit(False)))
        return F.array_sort(F.transform(found, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, x: total + x)

    def count(h: Column) -> Column:
        pairs = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(
            _let(_let(F.sort_array(pairs), places), covered)
        )

    return _let(_let(words, hashes), count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements as columns; columns of those names are replaced.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (of these, equal to an earlier one) and n_repeat_words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    in_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("repeated")
        ),
    )
    in_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    measured = docs.withColumns({"__words": in_words, "__lines": in_lines})
    return measured.withColumns(
        {
            "n_words": F.col("__words.n").cast("bigint"),
            "word_chars": F.col("__words.chars").cast("bigint"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("bigint"),
            "n_lines": F.col("__lines.n").cast("bigint"),
            "n_dup_lines": (F.col("__lines.n") - F.col("__lines.different")).cast("bigint"),
            "n_repeat_words": F.col("__words.repeated"),
        }
    ).drop("__words", "__lines")


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure every document and add ``failed``, whose bit i is set where rule i fails."""
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed", failed.cast("bigint"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes, in one pass over the ledger.

    Returns rule, n_failed (documents that fail it) and n_only (documents that
    the policy would keep without it). An empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    hit = F.col("failed").bitwiseAND(F.lit(mask))
    counts = []
    for i, rule in enumerate(RULES):
        if mask >> i & 1:
            fails = hit.bitwiseAND(F.lit(1 << i)) != 0
            counts.append(
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.count_if(fails).alias("n_failed"),
                    F.count_if(hit == F.lit(1 << i)).alias("n_only"),
                )
            )
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def quality_verdicts(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``: the policy's verdict, never kept where the base rules fail."""
    ledger = rule_ledger(docs, text)
    return ledger.withColumns({"base_failed": ~passes("base"), "kept": passes("base") & passes(policy)})
