"""Replay loads in other orders of arrival, to show that the fact tables do not depend on it.

A fact's key is staged by a load at most once. So the replay runs per key: it takes the
key's staged rows in an order of arrival and applies the upsert rule to one after the
other, all keys in parallel. A list holds no more rows than there are loads.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.plans import cw, fao
from feedrecon.sinks.warehouse import Warehouse
from feedrecon.sources.tables import CW_DATA, FAO_DATA

log = logging.getLogger(__name__)

NEWEST_FIRST = "newest first"


def _arrivals(loads: Column, order: int | str) -> Column:
    """A key's staged rows as they arrive: newest first, or in an order drawn from a seed, the same for every key."""
    if order == NEWEST_FIRST:
        return F.reverse(F.array_sort(loads))
    drawn = F.transform(loads, lambda load: F.struct(F.xxhash64(F.lit(order), load["age"]).alias("turn"), load.alias("load")))
    return F.transform(F.array_sort(drawn), lambda d: d["load"])


def _apply(facts: Column, load: Column) -> Column:
    """The upsert rule: the newer load's values stand, and what a match keeps comes from the oldest."""
    older, newer = load["age"] < facts["since"], load["age"] > facts["age"]
    pick = lambda new, field, old: F.when(new, load[field]).otherwise(facts[old]).alias(old)
    return F.struct(pick(newer, "age", "age"), pick(newer, "values", "values"), pick(older, "age", "since"),
                    pick(older, "kept", "kept"))


def replayed(staged: DataFrame, key: Sequence[str], age: Sequence[str], values: Sequence[str], kept: Sequence[str],
             orders: Sequence[int | str]) -> DataFrame:
    """Per key, the facts after the last arrival under each of ``orders`` (array ``facts``).

    ``age`` orders loads from the oldest, ``kept`` names the columns that a match leaves as stored.
    """
    named = lambda columns: F.struct(*(F.col(c) for c in columns)) if columns else F.lit(True)
    load = F.struct(named(age).alias("age"), named(values).alias("values"), named(kept).alias("kept"))
    loads = staged.groupBy(*key).agg(F.collect_list(load).alias("loads"))

    def outcome(order: int | str) -> Column:
        arrivals = _arrivals(F.col("loads"), order)
        first = arrivals[0]
        start = F.struct(first["age"].alias("age"), first["values"].alias("values"), first["age"].alias("since"),
                         first["kept"].alias("kept"))
        return F.aggregate(arrivals, start, _apply, lambda facts: F.struct(facts["values"].alias("values"), facts["kept"].alias("kept")))

    return loads.select(*key, F.array(*(outcome(o) for o in orders)).alias("facts"))


def load_order_replay(warehouse: Warehouse, files: fao.PreparedFiles, requests: cw.PreparedRequests,
                      seed: int = 1, orders: int = 3) -> DataFrame:
    """Replay all accepted loads in ``orders`` drawn orders and newest first; returns the facts of the first.

    Keys whose facts differ between orders are stored as ``replay_differences``, and
    rejected loads, which change nothing, as ``replay_rejected``.
    """
    drawn = [*range(seed, seed + orders), NEWEST_FIRST]
    tables = {
        "fao_data": (replayed(fao.staged_rows(files), fao.FACT_KEY, ["upload_timestamp_utc", "file_name"], fao.FACT_VALUES, [],
                              drawn), FAO_DATA),
        "cw_data": (replayed(cw.staged_rows(requests), cw.FACT_KEY, cw.REQUEST_ORDER, cw.UPDATED_ON_MATCH, cw.KEPT_ON_MATCH,
                             drawn), CW_DATA)}
    rejected = files.decisions.select(F.col("file_name").alias("load"), "status", "reason").unionByName(
        requests.decisions.select(F.col("request_id").cast("string").alias("load"), "status", "reason")).where("reason is not null")
    warehouse.replace("replay_rejected", rejected)
    result = differing = None
    for name, (outcomes, schema) in tables.items():
        warehouse.replace(f"replayed_{name}", outcomes)
        outcomes = warehouse.read(f"replayed_{name}")
        unlike = outcomes.where(F.size(F.array_distinct("facts")) > 1).select(
            F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("facts"))
        facts = outcomes.withColumn("fact", F.col("facts")[0])
        columns = [c for c in outcomes.columns if c != "facts"]
        has_kept = name == "cw_data"
        facts = facts.select(*columns, "fact.values.*", *(["fact.kept.*"] if has_kept else [])).select(
            F.lit(name).alias("table_name"), *schema.fieldNames())
        result = facts if result is None else result.unionByName(facts, allowMissingColumns=True)
        differing = unlike if differing is None else differing.unionByName(unlike)
    warehouse.replace("replay_differences", differing)
    n = warehouse.read("replay_differences").count()
    if n:
        log.error("%d facts depend on the order of arrival; see the table replay_differences", n)
    return result.select("table_name", "area_code", "item_code", "id", "year", "iso_code3", "sector", "unit", "value", "flag",
                         "note", "upload_timestamp_utc")


# Reference SQL (DuckDB dialect) over the views fao_data and cw_data: what loading in order gives.
LOAD_ORDER_REPLAY_SQL = """
SELECT 'fao_data' AS table_name, area_code, item_code, NULL AS id, year, NULL AS iso_code3, NULL AS sector, unit, value, flag,
       note, upload_timestamp_utc
FROM fao_data
UNION ALL
SELECT 'cw_data', NULL, NULL, id, year, iso_code3, sector, unit, value, NULL, NULL, upload_timestamp_utc FROM cw_data
"""
