"""The lines and records that got a file or request rejected, kept to be corrected and sent again."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.plans import codes as C
from feedrecon.plans import cw, fao
from feedrecon.sinks.warehouse import Warehouse

ENTRY_PAYLOAD = ["iso_code3", "sector", "unit", "value"]


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Distinct kept lines at fault, with all their columns and the ``reason``.

    Keys that occur twice are found by counting key columns, so the lines themselves
    are never grouped.
    """
    missing = reduce(or_, (F.col(c).isNull() for c in fao.REQUIRED))
    complete = lines.where(~missing).alias("line")
    repeated = complete.groupBy(*fao.LINE_KEY).agg(F.count("*").alias("n")).where("n > 1").alias("key")
    same = reduce(and_, (F.col(f"line.{c}").eqNullSafe(F.col(f"key.{c}")) for c in fao.LINE_KEY))  # no element is one, too
    return lines.where(missing).withColumn("reason", F.lit(C.REASON_MISSING)).unionByName(
        complete.join(repeated, same, "left_semi").withColumn("reason", F.lit(C.REASON_REPEATED)))


def faulty_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct kept records at fault, with all their columns, the entry at fault (``year``, ``value``) and the ``reason``.

    A record that lacks a field of its own or has no entries is at fault as a whole: its
    ``year`` and ``value`` are NULL.
    """
    kept = cw.kept_records(records)
    nameless = F.col("iso_code3").isNull() | F.col("sector").isNull()
    whole = kept.where(nameless | F.col("emissions").isNull() | (F.size("emissions") == 0)).withColumns(
        {"year": F.lit(None).cast("long"), "value": F.lit(None).cast("double")})
    entries = kept.select("*", F.explode("emissions").alias("entry")).select(
        *kept.columns, F.col("entry.year").alias("year"), F.col("entry.value").alias("value"))
    gap = F.col("year").isNull() | F.col("value").isNull()
    ranges = cw.request_ranges(requests)
    complete = entries.where(~gap & ~nameless).join(ranges, "request_id").where("year between from_year and to_year").select(
        *entries.columns)
    key, payload = ["request_id", "id", "year"], F.struct(*ENTRY_PAYLOAD)
    repeated = complete.groupBy(*key).agg(F.min(payload).alias("low"), F.max(payload).alias("high")).where(
        ~F.col("low").eqNullSafe(F.col("high"))).select(*key)
    return whole.unionByName(entries.where(gap)).withColumn("reason", F.lit(C.REASON_MISSING)).unionByName(
        complete.join(repeated, key, "left_semi").withColumn("reason", F.lit(C.REASON_REPEATED)))


def quarantine(warehouse: Warehouse, lines: DataFrame, records: DataFrame, requests: DataFrame) -> DataFrame:
    """Store the faulty rows of both feeds as ``fao_quarantine`` and ``cw_quarantine``; returns one list of all faults."""
    warehouse.replace("fao_quarantine", faulty_lines(lines))
    warehouse.replace("cw_quarantine", faulty_records(records, requests))
    absent = lambda kind: F.lit(None).cast(kind)
    from_files = warehouse.read("fao_quarantine").select(
        F.lit("fao").alias("feed"), F.col("file_name").alias("load"), "reason", F.col("area_code_m49").alias("area_code"),
        "item_code", "element_code", absent("long").alias("id"), absent("string").alias("iso_code3"),
        absent("string").alias("sector"), "unit", "year", "value")
    from_requests = warehouse.read("cw_quarantine").select(
        F.lit("cw").alias("feed"), F.col("request_id").cast("string").alias("load"), "reason",
        *(absent("long").alias(c) for c in ("area_code", "item_code", "element_code")), "id", "iso_code3", "sector", "unit",
        "year", "value")
    return from_files.unionByName(from_requests).distinct()


# Reference SQL (DuckDB dialect) over the raw tables.
LOAD_QUARANTINE_SQL = f"""
WITH lines AS (
    SELECT DISTINCT *, area_code_m49 IS NULL OR item_code IS NULL OR year IS NULL AS missing
    FROM fao_uploads WHERE domain_code = '{C.FAO_DOMAIN_CODE}' AND source_code = {C.FAO_SOURCE_CODE}
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY missing, file_name, area_code_m49, item_code, element_code, year) AS n FROM lines
), kept AS (
    SELECT DISTINCT request_id, id, iso_code3, country, sector, unit, emissions
    FROM cw_records WHERE data_source = '{C.CW_DATA_SOURCE}' AND gas = '{C.CW_GAS}'
), entries AS (
    SELECT request_id, id, iso_code3, sector, unit, e.year AS year, e.value AS value
    FROM (SELECT *, unnest(emissions) AS e FROM kept)
), complete AS (
    SELECT DISTINCT e.* FROM entries e JOIN cw_requests r USING (request_id)
    WHERE iso_code3 IS NOT NULL AND sector IS NOT NULL AND value IS NOT NULL
      AND year BETWEEN coalesce(start_year, year(requested_at)) AND coalesce(end_year, year(requested_at))
), faults AS (
    SELECT request_id, id, iso_code3, sector, unit, NULL AS year, NULL AS value, '{C.REASON_MISSING}' AS reason
    FROM kept WHERE iso_code3 IS NULL OR sector IS NULL OR coalesce(len(emissions), 0) = 0
    UNION ALL SELECT *, '{C.REASON_MISSING}' FROM entries WHERE year IS NULL OR value IS NULL
    UNION ALL SELECT *, '{C.REASON_REPEATED}' FROM complete QUALIFY count(*) OVER (PARTITION BY request_id, id, year) > 1
)
SELECT DISTINCT 'fao' AS feed, file_name AS load,
       CASE WHEN missing THEN '{C.REASON_MISSING}' ELSE '{C.REASON_REPEATED}' END AS reason, area_code_m49 AS area_code,
       item_code, element_code, NULL AS id, NULL AS iso_code3, NULL AS sector, unit, year, value
FROM judged WHERE missing OR n > 1
UNION ALL
SELECT DISTINCT 'cw', CAST(request_id AS VARCHAR), reason, NULL, NULL, NULL, id, iso_code3, sector, unit, year, value FROM faults
"""
