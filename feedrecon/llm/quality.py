"""Reject documents by quality rules, with built-in functions only.

The rules form a short-circuit cascade. What each costs and how many documents it
rejects is measured on a small sample; the rules then run in order of rejections
per cost, and a document that one rejects is not put to those after it. The order
changes how long the work takes, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.spans import let
from feedrecon.llm.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 2000  # documents that costs and selectivities are measured on
MIN_WORDS = 50


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more."""
    def count(hashes: Column) -> Column:
        # Sorted, equal windows are neighbours; their places then cover 1 to 3 new words each.
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(
            p, lambda x, i: F.get(p, i - 1)["h"].eqNullSafe(x["h"]) | F.get(p, i + 1)["h"].eqNullSafe(x["h"])))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")))["n"]

    hashes = let(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                                              lambda x, i: F.xxhash64(x, w[i + 1], w[i + 2])))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(h)).otherwise(0)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """struct<n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words> of a text; zeros for null."""
    return let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbol_count(text).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def _words(text: Column) -> Column:
    """The number of words, without making them."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "++")), F.lit(0))


# Each rule tells of a text whether it rejects it. Prose stays well inside the
# limits: a symbol in five words, two fifths of letters in capitals,
# three tenths of the text in lines that came before.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda t: _words(t) < MIN_WORDS,
    "repeats_itself": lambda t: let(words_of(t), lambda w: repeated_words(w) * 100 > F.size(w) * 50),
    "symbols": lambda t: symbol_count(t) * 10 > _words(t) * 2,
    "capitals": lambda t: F.regexp_count(t, F.lit(r"\p{Lu}")) * 10 > F.regexp_count(t, F.lit(r"\p{L}")) * 4,
    "repeated_lines": lambda t: F.length(F.array_join(F.array_distinct(F.split(t, "\n")), "\n")) * 10 < F.length(t) * 7,
    "word_length": lambda t: ~F.length(t).between(_words(t) * 3, _words(t) * 13),
}
# Decided by the measures above; the rest is the cascade's own.
BASE_RULES = ("too_short", "repeats_itself")


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Column], Column]] | None = None,
                text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by rejections per second on the first ``sample_rows`` documents, most first."""
    rules = RULES if rules is None else rules
    sample = docs.select(F.col(text).alias("text")).limit(sample_rows).persist()
    try:
        sample.count()

        def run(rule: Callable[[Column], Column]) -> tuple[int, float]:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule(F.col("text")))).first()[0]
            return rejected, time.perf_counter() - began

        overhead = min(run(lambda t: t.isNull())[1] for _ in range(2))
        worth = {}
        for name, rule in rules.items():
            rejected, seconds = min((run(rule) for _ in range(2)), key=lambda r: r[1])
            worth[name] = rejected / max(seconds - overhead, 1e-3)
        return sorted(rules, key=lambda name: -worth[name])
    finally:
        sample.unpersist()


def verdict(text: Column, order: list[str]) -> Column:
    """The first rule in ``order`` that rejects the text, or null where none does."""
    t = F.coalesce(text, F.lit(""))
    return reduce(lambda case, name: case.when(RULES[name](t), F.lit(name)), order[1:],
                  F.when(RULES[order[0]](t), F.lit(order[0])))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, columns unchanged.

    A null or empty text is too short. Repeated rows share their verdict.
    """
    return docs.where(verdict(F.col(text), order_rules(docs, text=text)).isNull())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether they fail it, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    own = {name: rule for name, rule in RULES.items() if name not in BASE_RULES}
    failed = (F.col("m.n_words") < MIN_WORDS) | (F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * 50)
    return docs.withColumn("m", measures(F.col("text"))).select(
        "doc_id", "m.*", failed.alias("base_failed"),
        F.when(failed, False).otherwise(verdict(F.col("text"), order_rules(docs, own)).isNull()).alias("kept"))
