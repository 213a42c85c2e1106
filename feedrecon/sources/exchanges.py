"""Read the paged feed from recorded HTTP exchanges instead of the network.

Each answer is read where it lies and reduced to its state and its next link. The
links are followed by pointer jumping: every round doubles the number of pages a
pointer skips, so a call of n pages takes about log2(n) joins over small rows, and no
task ever holds a whole call. Only then are the bodies of the pages reached read.
"""

from __future__ import annotations

import json
import urllib.parse
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from feedrecon.functions.scalars import effective_year
from feedrecon.session import shared_dir
from feedrecon.sinks.warehouse import Warehouse
from feedrecon.sources.files import RECORD_STRUCT
from feedrecon.sources.paged import FailedCall, next_link, page_records, request_query

PAGE = ["call_id", "url"]


def _read_answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per exchange: its url's query in a fixed order, the next link, and why it is no page."""
    for exchanges in batches:
        rows = []
        for e in exchanges.itertuples(index=False):
            query = json.dumps(sorted(urllib.parse.parse_qsl(urllib.parse.urlparse(e.url).query, keep_blank_values=True)))
            following = failure = None
            try:
                if e.status != 200:
                    raise FailedCall(f"status {e.status} for {e.url}")
                page_records(e.url, e.body)
                following = next_link((h["name"] or "", h["value"]) for h in (e.headers if e.headers is not None else ()))
            except FailedCall as problem:
                failure = str(problem)
            rows.append((e.call_id, e.url, e.exchange_id, query, following, failure))
        yield pd.DataFrame(rows, columns=[*PAGE, "exchange_id", "query", "next", "failure"])


@F.udf(StringType())
def _first_query(start, end, regions):
    """The query of a call's first page, in the same fixed order."""
    return json.dumps(sorted(request_query(start, end, regions)))


@F.pandas_udf(StringType())
def _records(urls: pd.Series, bodies: pd.Series) -> pd.Series:
    return pd.Series([json.dumps(page_records(u, b)) for u, b in zip(urls, bodies)], dtype=object)


def reached_pages(firsts: DataFrame, links: DataFrame, store: Warehouse) -> DataFrame:
    """Pages on the chains of ``links`` (call_id, url, next) from ``firsts`` (call_id, url), numbered from 1.

    A chain that leads back to one of its pages is given up: that page appears under two numbers.
    """
    reached, jumps, step = firsts.withColumn("page", F.lit(1).cast("long")), links.where("next is not null"), 1
    while True:
        store.replace(f"jumps_{step}", jumps)
        store.replace(f"reached_{step}", reached)
        jumps, reached = store.read(f"jumps_{step}"), store.read(f"reached_{step}")
        circular = reached.groupBy(*PAGE).agg(F.count("*").alias("n")).where("n > 1").select("call_id").distinct()
        further = reached.join(circular, "call_id", "left_anti").join(jumps, PAGE).select(
            "call_id", F.col("next").alias("url"), (F.col("page") + step).alias("page"))
        if further.isEmpty():
            return reached
        reached = reached.unionByName(further)
        jumps = jumps.join(jumps.select("call_id", F.col("url").alias("next"), F.col("next").alias("after")),
                           ["call_id", "next"]).select(*PAGE, F.col("after").alias("next"))
        step *= 2


def fetch_recorded(calls: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Every call's pages: call_id, page and records (JSON), or the reason of its failure.

    Where a call asked for one url twice, the exchange with the larger id counts.
    """
    store = Warehouse(calls.sparkSession, shared_dir(calls.sparkSession, "page_links"))
    read = exchanges.where("url is not null").select(*PAGE, "exchange_id", "status", "headers", "body").mapInPandas(
        _read_answers, "call_id long, url string, exchange_id long, query string, next string, failure string")
    store.replace("answers", read.groupBy(*PAGE).agg(F.max(F.struct("exchange_id", "query", "next", "failure")).alias("a"))
                  .select(*PAGE, "a.*"))
    answers = store.read("answers")

    years = [effective_year(c, "called_at") for c in ("start_year", "end_year")]
    asked = calls.select("call_id", _first_query(*years, "regions").alias("query"))
    firsts = asked.join(answers, ["call_id", "query"]).groupBy("call_id").agg(F.min_by("url", "exchange_id").alias("url"))
    pages = reached_pages(firsts, answers.select(*PAGE, "next"), store).join(answers, PAGE, "left")

    problem = (F.when(F.col("exchange_id").isNull(), F.concat(F.lit("no answer to "), "url"))
               .when(F.col("times") > 1, F.concat(F.lit("the links lead back to "), "url")).otherwise(F.col("failure")))
    # One row per url, so that no window or group holds a call.
    states = pages.groupBy(*PAGE, "exchange_id", "failure").agg(
        F.min("page").alias("page"), F.count("*").alias("times")).withColumn("problem", problem)
    judged = states.groupBy("call_id").agg(F.min_by("problem", F.when(F.col("problem").isNotNull(), F.col("page"))).alias("failure"))
    failed = calls.select("call_id").join(judged.withColumn("begun", F.lit(True)), "call_id", "left").select(
        "call_id", F.when(F.col("begun"), F.col("failure")).otherwise(F.lit("no first page")).alias("failure")).where(
        "failure is not null")
    store.replace("failed", failed)
    failed = store.read("failed")
    good = states.join(failed, "call_id", "left_anti").select("call_id", "exchange_id", "page")
    found = good.join(exchanges.select("call_id", "exchange_id", "url", "body"), ["call_id", "exchange_id"]).select(
        "call_id", "page", _records("url", "body").alias("records"), F.lit(None).cast("string").alias("failure"))
    return found.unionByName(failed, allowMissingColumns=True)


def recorded_records(pages: DataFrame) -> DataFrame:
    """One row per record of the calls that succeeded."""
    return pages.where("failure is null").select(
        "call_id", "page", F.inline(F.from_json("records", ArrayType(RECORD_STRUCT))))
