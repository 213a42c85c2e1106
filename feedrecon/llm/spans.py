"""Find spans of a text by regular expression, with built-in functions only.

A span counts code points, from 0, its end excluded. Spark returns matches, but
not their places; the texts between the matches, which ``split`` gives, add up to
them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
RUN = 500
PART_CHARS = 1000
SPAN_TYPE = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each place of ``values``, integers, all values before it added up, from ``zero`` on.

    Appending to an array copies it, so totals are made for blocks of RUN values, from the
    total of the blocks before.
    """
    def totals(some: Column, begin: Column) -> Column:
        known = lambda total: F.coalesce(total, F.lit(0))  # says that a total is never null
        none = F.struct(known(begin).alias("total"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(some, none, lambda seen, v: F.struct(
            known(add(seen["total"], v)).alias("total"), F.concat(seen["before"], F.array(seen["total"])).alias("before")))["before"]

    blocks = let(values, lambda v: F.transform(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(RUN)),
                                               lambda at: F.slice(v, at, F.lit(RUN))))
    return let(blocks, lambda some: let(
        totals(F.transform(some, lambda block: F.aggregate(block, zero, lambda a, b: add(a, b))), zero),
        lambda begin: F.flatten(F.transform(some, lambda block, i: totals(block, begin[i])))))


def find_spans(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost matches of ``pattern`` that do not overlap, in order, if ``valid`` says so of their values.

    Each has its start, end and value and up to CONTEXT_CHARS characters of text on
    either side, as far as the neighbouring match. A null text has none. ``pattern``
    must not match the empty text. The time grows with the text, however many matches it
    has.
    """
    def located(hits: Column, gaps: Column) -> Column:
        lengths = F.transform(hits, lambda hit, i: F.length(gaps[i]) + F.length(hit))
        places = F.transform(running(lengths, F.lit(0), lambda a, b: a + b), lambda before, i: F.struct(
            i.alias("i"), (before + F.length(gaps[i])).alias("start")))
        if valid is not None:
            places = F.filter(places, lambda p: valid(hits[p["i"]]))
        return F.transform(places, lambda p: F.struct(
            p["start"].alias("start"), (p["start"] + F.length(hits[p["i"]])).alias("end"), hits[p["i"]].alias("value"),
            F.right(gaps[p["i"]], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[p["i"] + 1], F.lit(CONTEXT_CHARS)).alias("after")))

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, let(F.split(text, pattern, -1), lambda gaps: located(hits, gaps))
    ).otherwise(F.array().cast(SPAN_TYPE)))


def replace_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with ``mark`` of each span (in order of start) in its place.

    A span that starts inside an earlier one gets no mark of its own.
    """
    def replaced(some: Column, parts: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            # From the few parts of the text that it lies in, since counting characters starts at the front.
            first = F.floor(start / PART_CHARS).cast("int")
            within = F.slice(parts, first + 1, F.floor(end / PART_CHARS).cast("int") - first + 1)
            return F.substring(F.array_join(within, ""), start - first * PART_CHARS + 1, end - start)

        done = running(F.transform(some, lambda s: s["end"]), F.lit(0), F.greatest)
        marked = let(done, lambda to: F.transform(some, lambda s, i: F.when(
            s["start"] >= to[i], F.concat(part(to[i], s["start"]), mark(s))).otherwise("")))
        return F.concat(F.array_join(marked, ""), part(F.array_max(F.transform(some, lambda s: s["end"])), F.length(text)))

    return F.when(F.size(spans) > 0, let(spans, lambda some: let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0)), lambda parts: replaced(some, parts)
    ))).otherwise(text)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
