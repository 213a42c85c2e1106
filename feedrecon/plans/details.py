"""Closer looks at the feeds: categories below level 1, single gases, missing areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrecon.functions.scalars import exact_difference, exact_sum, round_half_away, safe_divide, to_megatonnes
from feedrecon.operators.analysis import share_of_total
from feedrecon.operators.upsert import latest_per_key
from feedrecon.plans import codes as C
from feedrecon.plans.fao import PreparedFiles

# What the kilotonne feed's per-gas measures count, all in CO2 equivalents.
GASES = {7273: "CO2", 724413: "CH4", 724313: "N2O", 717815: "F-gases"}

CATEGORY_KEY = ["country_code", "year", "ipcc_category_code"]


def comparison_by_level_2(fao_data: DataFrame, cw_data: DataFrame, countries: DataFrame, fao_items: DataFrame,
                          cw_sectors: DataFrame) -> DataFrame:
    """Both feeds' reported parts per country, year and category, and what their totals hold beyond them."""
    areas = countries.select(F.col("m49_code").alias("area_code"), F.col("iso_alpha3_code").alias("country_code"))
    level = lambda lookup, key: lookup.where(F.col("ipcc_category_level").isin(1, 2)).select(
        key, "ipcc_category_code", "ipcc_category_level")
    cw = cw_data.join(level(cw_sectors, "sector"), "sector").withColumn("country_code", F.col("iso_code3"))
    fao = fao_data.join(level(fao_items, "item_code"), "item_code").join(areas, "area_code").withColumn(
        "value", to_megatonnes("value"))

    def sums(rows: DataFrame, feed: str) -> DataFrame:
        of = lambda n: F.when(F.col("ipcc_category_level") == n, F.col("value"))
        return (rows.groupBy(*CATEGORY_KEY).agg(
            exact_sum(of(2)).alias(f"{feed}_value"), exact_sum(of(1)).alias("total"),
            F.count_if(F.col("ipcc_category_level") == 2).alias("parts")).where("parts > 0")
            .withColumn(f"{feed}_unallocated", round_half_away(exact_difference("total", f"{feed}_value"), 3))
            .drop("total", "parts"))

    gap = exact_difference("cw_value", "fao_value")
    return sums(cw, "cw").join(sums(fao, "fao"), CATEGORY_KEY).select(
        *CATEGORY_KEY, "cw_value", "fao_value", gap.alias("values_difference"),
        round_half_away(safe_divide(gap, "fao_value"), 4).alias("relative_difference"),
        "cw_unallocated", "fao_unallocated")


def emissions_by_gas(prepared: PreparedFiles) -> DataFrame:
    """Each item's latest emissions per gas, with the gas's share and the total the feed reports."""
    key = ["area_code", "item_code", "year"]
    lines = prepared.accepted().withColumnRenamed("area_code_m49", "area_code").where(
        F.col("element_code").isin(*GASES, C.CO2EQ_ELEMENT))
    latest = latest_per_key(lines, [*key, "element_code"], ["uploaded_at", "file_name"], ["value"])
    total = F.max(F.when(F.col("element_code") == C.CO2EQ_ELEMENT, F.col("value"))).over(Window.partitionBy(*key))
    gas = F.create_map(*(F.lit(x) for pair in GASES.items() for x in pair))[F.col("element_code").cast("int")]
    gases = latest.withColumn("reported_total", total).where(F.col("element_code") != C.CO2EQ_ELEMENT)
    return share_of_total(gases, "value", key, "gas_total").select(
        *key, gas.alias("gas"), "value", "gas_total", "share", "reported_total")


def country_lookup_seed(uploads: DataFrame, records: DataFrame, countries: DataFrame) -> DataFrame:
    """Lookup rows for area codes that ``countries`` lacks, proposed from areas of the same name in the other feed."""
    name = lambda c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))  # all white space, not only blanks
    lines = uploads.where(F.col("area_code_m49").isNotNull()).groupBy(
        F.col("area_code_m49").alias("m49_code"), "area").agg(F.count("*").alias("lines"))
    lines = lines.join(countries.select("m49_code"), "m49_code", "left_anti")
    codes = records.where("iso_code3 is not null and country is not null").select(
        name("country").alias("name"), "iso_code3").distinct()
    found = lines.join(codes, name("area") == F.col("name"), "left").groupBy("m49_code").agg(
        F.count_distinct("iso_code3").alias("candidates"), F.min("iso_code3").alias("code"), F.min("area").alias("country_name"))
    counts = lines.groupBy("m49_code").agg(F.sum("lines").alias("lines"))
    status = F.when(F.col("candidates") == 1, "matched").when(F.col("candidates") > 1, "ambiguous").otherwise("unmatched")
    return found.join(counts, "m49_code").select(
        "m49_code", F.when(F.col("candidates") == 1, F.col("code")).alias("iso_alpha3_code"), "country_name",
        "candidates", status.alias("status"), "lines")


# Reference SQL (DuckDB dialect). The first reads the views fao_data and cw_data
# beside the lookups (see models.over_raw_tables), the others the raw tables.
COMPARISON_BY_LEVEL_2_SQL = """
WITH v AS (
    SELECT 'cw' AS feed, iso_code3 AS country_code, year, ipcc_category_code, ipcc_category_level AS level,
           CAST(value AS DECIMAL(38,10)) AS value
    FROM cw_data JOIN cw_sectors USING (sector)
    UNION ALL
    SELECT 'fao', iso_alpha3_code, year, ipcc_category_code, ipcc_category_level, CAST(value / 1000 AS DECIMAL(38,10))
    FROM fao_data JOIN fao_items USING (item_code) JOIN countries ON m49_code = area_code
), s AS (
    SELECT feed, country_code, year, ipcc_category_code, sum(value) FILTER (level = 2) AS parts,
           sum(value) FILTER (level = 1) AS total
    FROM v WHERE ipcc_category_code IS NOT NULL AND country_code IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (level = 2) > 0
)
SELECT c.country_code, c.year, c.ipcc_category_code, CAST(c.parts AS DOUBLE) AS cw_value,
       CAST(f.parts AS DOUBLE) AS fao_value, CAST(c.parts - f.parts AS DOUBLE) AS values_difference,
       round(CAST(c.parts - f.parts AS DOUBLE) / nullif(CAST(f.parts AS DOUBLE), 0), 4) AS relative_difference,
       CAST(round(c.total - c.parts, 3) AS DOUBLE) AS cw_unallocated,
       CAST(round(f.total - f.parts, 3) AS DOUBLE) AS fao_unallocated
FROM s c JOIN s f USING (country_code, year, ipcc_category_code) WHERE c.feed = 'cw' AND f.feed = 'fao'
"""

EMISSIONS_BY_GAS_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM fao_uploads WHERE domain_code = 'GT' AND source_code = 3050
), bad AS (
    SELECT file_name FROM kept WHERE area_code_m49 IS NULL OR item_code IS NULL OR year IS NULL
    UNION
    SELECT file_name FROM kept GROUP BY file_name, area_code_m49, item_code, element_code, year HAVING count(*) > 1
), latest AS (
    SELECT area_code_m49 AS area_code, item_code, year, element_code, value
    FROM kept WHERE file_name NOT IN (SELECT file_name FROM bad)
    QUALIFY row_number() OVER (PARTITION BY area_code_m49, item_code, year, element_code
                               ORDER BY uploaded_at DESC, file_name DESC) = 1
), gas AS (
    SELECT * FROM latest JOIN (VALUES (7273, 'CO2'), (724413, 'CH4'), (724313, 'N2O'), (717815, 'F-gases'))
        names(element_code, gas) USING (element_code)
), summed AS (
    SELECT *, CAST(sum(CAST(value AS DECIMAL(38,10))) OVER (PARTITION BY area_code, item_code, year) AS DOUBLE) AS gas_total
    FROM gas
)
SELECT s.area_code, s.item_code, s.year, s.gas, s.value, s.gas_total, s.value / nullif(s.gas_total, 0) AS share,
       t.value AS reported_total
FROM summed s LEFT JOIN latest t
    ON (t.area_code, t.item_code, t.year) = (s.area_code, s.item_code, s.year) AND t.element_code = 723113
"""

COUNTRY_LOOKUP_SEED_SQL = """
WITH missing AS (
    SELECT area_code_m49 AS m49_code, area FROM fao_uploads
    WHERE area_code_m49 IS NOT NULL AND area_code_m49 NOT IN (SELECT m49_code FROM countries)
), found AS (
    SELECT m49_code, count(DISTINCT iso_code3) AS candidates, min(iso_code3) AS code
    FROM (SELECT DISTINCT m49_code, lower(trim(area)) AS name FROM missing)
    LEFT JOIN (SELECT DISTINCT lower(trim(country)) AS name, iso_code3 FROM cw_records) USING (name)
    GROUP BY m49_code
)
SELECT m49_code, CASE WHEN candidates = 1 THEN code END AS iso_alpha3_code, min(area) AS country_name, candidates,
       CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status, count(*) AS lines
FROM missing JOIN found USING (m49_code) GROUP BY m49_code, candidates, code
"""
