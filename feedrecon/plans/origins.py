"""Which upload broke a total: roll-up checks followed through the history of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.scalars import DEFAULT_SCALE, STATUS_OK, exact_difference, exact_sum, status_flag
from feedrecon.plans import fao

SUM_KEY = ["area_code", "year", "ipcc_category_code"]


def rollup_failure_origins(staged: DataFrame, fao_items: DataFrame, ipcc_categories: DataFrame,
                           countries: DataFrame) -> DataFrame:
    """Per total that its parts do not match today: the upload since which it fails without a break.

    A staged row is a fact's version from its file until the next file with the same key.
    A check can only change with a file that stages one of its rows, so each sum is taken
    anew after those files alone, from the versions that held then.
    """
    items = fao_items.where("ipcc_category_level in (1, 2) and ipcc_category_code is not null").select(
        "item_code", "ipcc_category_code", "ipcc_category_level")
    listed = ipcc_categories.select("ipcc_category_code").distinct()
    load = F.struct(F.col("upload_timestamp_utc").alias("uploaded_at"), "file_name")
    versions = staged.join(items.join(listed, "ipcc_category_code", "left_semi"), "item_code").select(
        *SUM_KEY, "item_code", "ipcc_category_level", "value", load.alias("since")).withColumn(
        "until", F.lead("since").over(Window.partitionBy(*fao.FACT_KEY).orderBy("since")))
    moments = versions.select(*SUM_KEY, F.col("since").alias("load")).distinct()
    part = F.when(F.col("ipcc_category_level") == 2, F.col("value"))
    total = F.when(F.col("ipcc_category_level") == 1, F.struct("item_code", "value"))
    then = moments.join(versions, SUM_KEY).where("since <= load and (until is null or load < until)").groupBy(*SUM_KEY, "load").agg(
        exact_sum(part).alias("parts"), F.count(part).alias("present"), F.collect_list(total).alias("totals"))
    gap = F.round(exact_difference("value", "parts"), DEFAULT_SCALE)
    checked = then.select("*", F.inline("totals")).withColumn("gap", gap).withColumn("status", status_flag("gap"))

    key = [*SUM_KEY, "item_code"]
    held = F.max(F.when(F.col("status") == STATUS_OK, F.col("load"))).over(Window.partitionBy(*key))
    failing = checked.withColumn("held", held).where("held is null or load > held").groupBy(*key).agg(
        F.min("load").alias("origin"), F.max(F.struct("load", "gap", "present")).alias("now"))
    wanted = items.where("ipcc_category_level = 2").groupBy("ipcc_category_code").agg(F.count("*").alias("wanted"))
    areas = countries.select(F.col("m49_code").alias("area_code"), F.col("iso_alpha3_code").alias("country_code"))
    return failing.join(wanted, "ipcc_category_code", "left").join(areas, "area_code", "left").select(
        "area_code", "country_code", "year", "ipcc_category_code", "item_code", F.col("now.gap").alias("values_difference"),
        "origin.file_name", "origin.uploaded_at", (F.coalesce("wanted", F.lit(0)) - F.col("now.present")).alias("missing_parts"))


# Reference SQL (DuckDB dialect) over the raw tables: the whole check taken anew after every file.
ROLLUP_FAILURE_ORIGINS_SQL = f"""
WITH staged AS ({fao.FAO_FILE_TRANSFORM_SQL}),
files AS (
    SELECT row_number() OVER (ORDER BY upload_timestamp_utc, file_name) AS n, upload_timestamp_utc, file_name
    FROM (SELECT DISTINCT upload_timestamp_utc, file_name FROM staged)
), facts AS (
    SELECT f.n, s.area_code, s.item_code, s.year, s.value, i.ipcc_category_code AS category, i.ipcc_category_level AS level
    FROM files f JOIN files g ON g.n <= f.n JOIN staged s ON s.file_name = g.file_name JOIN fao_items i USING (item_code)
    QUALIFY row_number() OVER (PARTITION BY f.n, s.area_code, s.item_code, s.year ORDER BY g.n DESC) = 1
), parts AS (
    SELECT n, area_code, year, category, sum(CAST(value AS DECIMAL(38,10))) AS parts, count(value) AS present
    FROM facts WHERE level = 2 GROUP BY ALL
), checked AS (
    SELECT t.*, coalesce(present, 0) AS present, round(CAST(value AS DECIMAL(38,10)) - parts, 2) AS gap,
           coalesce(abs(gap) <= 0.02, false) AS ok
    FROM facts t LEFT JOIN parts USING (n, area_code, year, category)
    WHERE level = 1 AND category IN (SELECT ipcc_category_code FROM ipcc_categories)
), since AS (
    SELECT *, coalesce(max(n) FILTER (ok) OVER total, 0) AS held FROM checked WINDOW total AS (PARTITION BY area_code, item_code, year)
), failing AS (
    SELECT area_code, item_code, year, category, min(n) AS n, arg_max(present, n) AS present,
           max(struct_pack(n := n, gap := CAST(gap AS DOUBLE))).gap AS gap
    FROM since WHERE n > held GROUP BY ALL
)
SELECT area_code, iso_alpha3_code AS country_code, year, category AS ipcc_category_code, item_code, gap AS values_difference,
       file_name, upload_timestamp_utc AS uploaded_at,
       (SELECT count(*) FROM fao_items WHERE ipcc_category_level = 2 AND ipcc_category_code = category) - present AS missing_parts
FROM failing JOIN files USING (n) LEFT JOIN countries ON m49_code = area_code
"""
