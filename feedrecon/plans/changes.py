"""Which facts each load inserted or changed.

A load's row for a key is compared with the row that the load before it left there. The
log of these changes tells which countries to refresh after a load, and which file or
request restated a figure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.plans import cw, fao
from feedrecon.sinks.warehouse import Warehouse

LOG = "fact_changes"
SAME_WITHIN = 0.000001  # values less than this apart are one value
COLUMNS = ["feed", "load", "loaded_at", "area_code", "item_code", "id", "year", "country_code", "action", "old_value", "new_value"]


def changes_of(staged: DataFrame, key: Sequence[str], order: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Rows of ``staged`` that bring a new key or change ``value`` or one of ``texts``, with action, old_value and new_value.

    Loads apply in ``order``. Only rows of one key meet, at most one from each load.
    """
    before = lambda c: F.lag(c).over(Window.partitionBy(*key).orderBy(*order))
    old, new = F.col("old_value"), F.col("value")
    changed = F.coalesce(F.abs(old - new) >= SAME_WITHIN, old.isNull() != new.isNull())
    for text in texts:
        changed = changed | ~F.col(text).eqNullSafe(F.col(f"_{text}"))
    return staged.withColumns({"old_value": before("value"), "_known": before(F.lit(True)),
                               **{f"_{text}": before(text) for text in texts}}).withColumn(
        "action", F.when(F.col("_known").isNull(), "insert").when(changed, "update")).where("action is not null").withColumn(
        "new_value", new)


def fact_changes(fao_staged: DataFrame, cw_staged: DataFrame, countries: DataFrame) -> DataFrame:
    """The changes of all accepted files and requests, in the columns COLUMNS."""
    none = F.lit(None).cast("long")
    areas = countries.select(F.col("m49_code").alias("area_code"), F.col("iso_alpha3_code").alias("country_code"))
    files = changes_of(fao_staged, fao.FACT_KEY, ["upload_timestamp_utc", "file_name"], ["unit", "flag", "note"]).join(
        areas, "area_code", "left").withColumns({"feed": F.lit("fao"), "load": F.col("file_name"), "id": none})
    stored_area = F.first("iso_code3").over(Window.partitionBy(*cw.FACT_KEY).orderBy(*cw.REQUEST_ORDER))
    requests = changes_of(cw_staged.withColumn("country_code", stored_area), cw.FACT_KEY, cw.REQUEST_ORDER, ["unit"]).withColumns(
        {"feed": F.lit("cw"), "load": F.col("request_id").cast("string"), "area_code": none, "item_code": none})
    return files.withColumnRenamed("upload_timestamp_utc", "loaded_at").select(*COLUMNS).unionByName(
        requests.withColumnRenamed("upload_timestamp_utc", "loaded_at").select(*COLUMNS))


def log_changes(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Add the changes of loads that the stored log does not have yet; returns the log."""
    if wh.exists(LOG):
        changes = changes.join(wh.read(LOG).select("feed", "load").distinct(), ["feed", "load"], "left_anti")
    wh.append(LOG, changes.select(*COLUMNS))
    return wh.read(LOG)


def changed_countries(log: DataFrame, loads: DataFrame) -> DataFrame:
    """Countries whose facts any of ``loads`` (feed, load) inserted or changed."""
    return log.join(loads, ["feed", "load"], "left_semi").where("country_code is not null").select("country_code").distinct()


# Reference SQL (DuckDB dialect) over the raw tables.
FACT_CHANGES_SQL = f"""
WITH f AS (
    SELECT *, row_number() OVER w AS n, lag(value) OVER w AS old_value, lag(unit) OVER w AS u, lag(flag) OVER w AS fl,
           lag(note) OVER w AS nt
    FROM ({fao.FAO_FILE_TRANSFORM_SQL}) s
    WINDOW w AS (PARTITION BY area_code, item_code, year ORDER BY upload_timestamp_utc, file_name)
), c AS (
    SELECT *, row_number() OVER w AS n, lag(value) OVER w AS old_value, lag(unit) OVER w AS u,
           first_value(iso_code3) OVER w AS country_code
    FROM ({cw.CW_REQUEST_TRANSFORM_SQL}) s
    WINDOW w AS (PARTITION BY id, year ORDER BY upload_timestamp_utc, request_id)
)
SELECT 'fao' AS feed, file_name AS load, upload_timestamp_utc AS loaded_at, area_code, item_code, NULL::BIGINT AS id, year,
       k.iso_alpha3_code AS country_code, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS action, old_value,
       value AS new_value
FROM f LEFT JOIN countries k ON k.m49_code = f.area_code
WHERE n = 1 OR u IS DISTINCT FROM unit OR fl IS DISTINCT FROM flag OR nt IS DISTINCT FROM note
   OR (old_value IS NULL) <> (value IS NULL) OR abs(old_value - value) >= 0.000001
UNION ALL
SELECT 'cw', CAST(request_id AS VARCHAR), upload_timestamp_utc, NULL, NULL, id, year, country_code,
       CASE WHEN n = 1 THEN 'insert' ELSE 'update' END, old_value, value
FROM c
WHERE n = 1 OR u IS DISTINCT FROM unit OR (old_value IS NULL) <> (value IS NULL) OR abs(old_value - value) >= 0.000001
"""
