"""Audit how document filters interact: what each removes, at any place in any order.

A document's failures are a set of filters, so the documents of a part come down to one
count per such set: 32 for five filters, whatever their number. What a coalition of
filters removes together follows from these counts, and a step of an order removes the
difference between two coalitions. A filter's fair share is its Shapley value: by Hart
and Mas-Colell, the potential of the game with all filters minus that without it, and
potentials follow from smaller coalitions to larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrecon.llm.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
FOLLOWING_BYTES = bytes(range(0x80, 0xC0))  # of a code point in UTF-8, after its first

# A document fails the filter at place i of FILTERS where bit i of its failures is set.
FILTERS = "ABCDE"  # short, repeats words, capitals, symbols, copy of an earlier text
COPY = 1 << FILTERS.index("E")

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
RESULT = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}"


def own_failures(text: bytes) -> int:
    """The filters that a text in UTF-8 fails by itself, as bits."""
    words = text.split()  # of bytes: at blanks and \x09-\x0D only
    count = lambda some: len(text) - len(text.translate(None, some))
    failed = (len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * count(CAPITALS) > MOST_CAPITALS_PERCENT * (len(text) - count(FOLLOWING_BYTES)),
              count(SYMBOLS) > 0)
    return sum(fails << place for place, fails in enumerate(failed))


def _tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's own failures and its digest in place of the text."""
    for batch in batches:
        failed, prints = [], []
        for value in batch.column(2):
            text = value.as_py()
            failed.append(own_failures(text))
            prints.append(hashlib.sha256(text).digest())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(failed, pa.int32()), pa.array(prints, pa.binary())],
                                         ["doc_id", "part", "failed", "print"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents per part and set of failures, and how many are labelled so."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    tested = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).mapInArrow(
        _tested, "doc_id long, part string, failed int, print binary")
    marks = labels.groupBy("doc_id").agg(*(
        F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")))
    kind = ["print", "part", "failed", "quality", "toxic"]
    # Equal texts are counted before they meet, so a text of any number of copies is few rows.
    rows = tested.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    copies = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("print"))
    fresh = F.col("n_unnamed") + F.when(is_first, F.col("n_first")).otherwise(0)
    split = copies.withColumn("fresh", fresh).select(*kind, F.inline(F.array(
        F.struct(F.col("fresh").alias("docs"), F.lit(0).alias("copy")),
        F.struct((F.col("n") - F.col("fresh")).alias("docs"), F.lit(COPY).alias("copy")))))
    of = lambda c: F.sum(F.when(F.col(c), F.col("docs")).otherwise(0))
    return split.where("docs > 0").groupBy("part", F.col("failed").bitwiseOR(F.col("copy")).alias("failed")).agg(
        F.sum("docs").alias("n"), of("quality").alias("good"), of("toxic").alias("toxic"))


def removed_by_coalition(counts: dict[int, int], filters: int) -> list[int]:
    """For each set of filters, as bits, how many documents fail any of them."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << filters)]


def shapley_sums(worth: list[int], filters: int) -> list[int]:
    """Each filter's removals summed over all orders, from the potentials of all coalitions.

    A potential is held times the factorial of its coalition's size, a whole number.
    """
    potential = [0] * len(worth)
    for coalition in range(1, len(worth)):  # smaller coalitions have smaller numbers
        without = [coalition ^ 1 << i for i in range(filters) if coalition >> i & 1]
        potential[coalition] = factorial(len(without) - 1) * worth[coalition] + sum(potential[c] for c in without)
    return [potential[-1] - filters * potential[len(worth) - 1 ^ 1 << i] for i in range(filters)]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part; ``counts`` has a row per set of failures."""
    size = len(FILTERS)
    n, good, toxic = (dict(zip(counts["failed"], counts[c])) for c in ("n", "good", "toxic"))
    removed, good_lost, toxic_lost = (removed_by_coalition(c, size) for c in (n, good, toxic))
    shapley, total = shapley_sums(removed, size), sum(n.values())
    rows = []
    for order in permutations(range(size)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((counts["part"].iloc[0], "".join(FILTERS[j] for j in order), step, total - removed[after], here,
                         removed[1 << i] - here, n.get(1 << i, 0), good_lost[after] - good_lost[before],
                         toxic_lost[after] - toxic_lost[before], shapley[i]))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per lang of ``docs``, order of the five filters and step: what the step's filter does there.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic. A null
    text is empty, and a null lang is the part of the empty one. Rows that repeat a
    doc_id all count; they are copies only of smaller ids, and a row without a doc_id is
    a copy of nothing and has no labels. Of repeated labels one that is 1 decides. No
    documents give no rows.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit_part, RESULT)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of ``folder``."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
