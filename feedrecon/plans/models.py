"""Comparison models: level-1 rows of each feed, matched pairs, and the
per-country comparisons with trends and ranks.

Dependency order::

    cw_data  + cw_sectors            -> stg_cw_ipcc_level_1  -+
                                                               +-> granular -> aggregated -> comparison -> overview
    fao_data + fao_items + countries -> stg_fao_ipcc_level_1 -+              +-> comparison_granular

Every model is a function of DataFrames returning a lazy DataFrame. Lookups are
broadcast where the optimizer or adaptive execution measures them as small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from feedrecon.functions.scalars import exact_avg, exact_sum, round_half_away, safe_divide, to_megatonnes
from feedrecon.operators.windows import add_trends, dense_rank_desc, running_total
from feedrecon.sinks.catalog import with_relations


@dataclass
class Inputs:
    """The two fact tables and the lookups every model reads."""

    fao_data: DataFrame
    cw_data: DataFrame
    countries: DataFrame
    fao_items: DataFrame
    cw_sectors: DataFrame
    fao_categories: DataFrame | None = None
    ipcc_categories: DataFrame | None = None


def stg_cw_ipcc_level_1(cw_data: DataFrame, cw_sectors: DataFrame) -> DataFrame:
    """Loaded megatonne rows whose sector is a level-1 category (exact text)."""
    level1 = (cw_sectors.where(F.col("ipcc_category_level") == 1)
                         .select("sector", "ipcc_category_code"))
    return cw_data.join(level1, "sector").select("iso_code3", "year", "ipcc_category_code", "value")


def stg_fao_ipcc_level_1(fao_data: DataFrame, fao_items: DataFrame, countries: DataFrame) -> DataFrame:
    """Loaded kilotonne rows of level-1 items, areas as three-letter codes."""
    level1 = (fao_items.where(F.col("ipcc_category_level") == 1)
                         .select("item_code", "ipcc_category_code"))
    areas = countries.select(F.col("m49_code").alias("area_code"), "iso_alpha3_code")
    return (fao_data.join(level1, "item_code").join(areas, "area_code")
            .select("iso_alpha3_code", "year", "ipcc_category_code", "value"))


def stg_datasets_comparison_granular(cw_level1: DataFrame, fao_level1: DataFrame) -> DataFrame:
    """Matched pairs of the feeds' level-1 values per area, year and category,
    both in megatonnes. Every pair is kept (n x m rows for n and m rows)."""
    cw = cw_level1.select(F.col("iso_code3").alias("country_code"), "year", "ipcc_category_code",
                          F.col("value").alias("cw_value"))
    fao = fao_level1.select(F.col("iso_alpha3_code").alias("country_code"), "year",
                            "ipcc_category_code", to_megatonnes("value").alias("fao_value"))
    return (cw.join(fao, ["country_code", "year", "ipcc_category_code"])
            .select("country_code", "ipcc_category_code", "year", "cw_value", "fao_value"))


def stg_datasets_comparison_aggregated(granular: DataFrame) -> DataFrame:
    """Matched values summed exactly per country and year (all NULL gives NULL)."""
    return granular.groupBy("country_code", "year").agg(
        exact_sum("cw_value").alias("cw_value"), exact_sum("fao_value").alias("fao_value"))


def _differences(df: DataFrame) -> DataFrame:
    diff = F.col("cw_value") - F.col("fao_value")
    return df.withColumns({"values_difference": diff}).withColumn(
        "relative_difference",
        round_half_away(safe_divide(F.col("values_difference"), F.col("fao_value")), 4))


COMPARISON_COLUMNS = ["country_code", "year", "cw_value", "fao_value", "values_difference",
                      "relative_difference", "running_total_difference", "ma5_values_difference",
                      "cw_yoy_difference", "fao_yoy_difference"]

DATASETS_COMPARISON_SCHEMA = StructType(
    [StructField("country_code", StringType()), StructField("year", LongType())]
    + [StructField(c, DoubleType()) for c in COMPARISON_COLUMNS[2:]])


def datasets_comparison(aggregated: DataFrame) -> DataFrame:
    """Per country and year: difference (CW minus FAO), relative difference,
    running total, centred five-row mean and year-over-year changes. All
    window columns share one partitioning by country and order by year."""
    out = add_trends(_differences(aggregated), ["country_code"], "year", "values_difference",
                     [("cw_value", "cw_yoy_difference"), ("fao_value", "fao_yoy_difference")])
    return out.select(*COMPARISON_COLUMNS)


def datasets_comparison_granular(granular: DataFrame) -> DataFrame:
    """Matched pairs with difference, relative difference and a running total
    per country and category (pairs sharing a year add together)."""
    return _differences(granular).withColumn(
        "running_total", running_total("values_difference", ["country_code", "ipcc_category_code"],
                                       "year"))


def datasets_comparison_overview(comparison: DataFrame) -> DataFrame:
    """One row per country: summed and mean differences, mean of the rounded
    yearly relative differences, and a dense rank of that mean (highest first,
    NULLs last). The rank is a window over one row per country."""
    per_country = comparison.groupBy("country_code").agg(
        exact_sum("values_difference").alias("total_difference"),
        exact_avg("values_difference").alias("avg_difference"),
        exact_avg("relative_difference").alias("avg_relative_difference"))
    return per_country.withColumn("rank_by_relative_difference",
                                  dense_rank_desc("avg_relative_difference"))


@dataclass
class Models:
    """All seven comparison models over one set of inputs, built lazily."""

    stg_cw_ipcc_level_1: DataFrame
    stg_fao_ipcc_level_1: DataFrame
    stg_datasets_comparison_granular: DataFrame
    stg_datasets_comparison_aggregated: DataFrame
    datasets_comparison: DataFrame
    datasets_comparison_granular: DataFrame
    datasets_comparison_overview: DataFrame


def build_models(inputs: Inputs) -> Models:
    cw1 = stg_cw_ipcc_level_1(inputs.cw_data, inputs.cw_sectors)
    fao1 = stg_fao_ipcc_level_1(inputs.fao_data, inputs.fao_items, inputs.countries)
    gran = stg_datasets_comparison_granular(cw1, fao1)
    agg = stg_datasets_comparison_aggregated(gran)
    comp = datasets_comparison(agg)
    return Models(cw1, fao1, gran, agg, comp, datasets_comparison_granular(gran),
                  datasets_comparison_overview(comp))


# Reference SQL (DuckDB dialect). Each expects the views fao_data and cw_data
# (see ``with_facts``) beside the raw lookups.
STG_CW_IPCC_LEVEL_1_SQL = """
SELECT c.iso_code3, c.year, s.ipcc_category_code, c.value
FROM cw_data c JOIN cw_sectors s ON c.sector = s.sector
WHERE s.ipcc_category_level = 1
"""

STG_FAO_IPCC_LEVEL_1_SQL = """
SELECT k.iso_alpha3_code, f.year, i.ipcc_category_code, f.value
FROM fao_data f
JOIN countries k ON k.m49_code = f.area_code
JOIN fao_items i ON i.item_code = f.item_code
WHERE i.ipcc_category_level = 1
"""

STG_DATASETS_COMPARISON_GRANULAR_SQL = f"""
SELECT cw.iso_code3 AS country_code, cw.ipcc_category_code, cw.year,
       cw.value AS cw_value, fao.value / 1000 AS fao_value
FROM ({STG_CW_IPCC_LEVEL_1_SQL}) cw
JOIN ({STG_FAO_IPCC_LEVEL_1_SQL}) fao
  ON cw.iso_code3 = fao.iso_alpha3_code AND cw.year = fao.year
 AND cw.ipcc_category_code = fao.ipcc_category_code
"""

STG_DATASETS_COMPARISON_AGGREGATED_SQL = f"""
SELECT country_code, year, CAST(sum(CAST(cw_value AS DECIMAL(38,10))) AS DOUBLE) AS cw_value,
       CAST(sum(CAST(fao_value AS DECIMAL(38,10))) AS DOUBLE) AS fao_value
FROM ({STG_DATASETS_COMPARISON_GRANULAR_SQL}) g
GROUP BY country_code, year
"""

DATASETS_COMPARISON_SQL = f"""
SELECT country_code, year, cw_value, fao_value,
       cw_value - fao_value AS values_difference,
       round((cw_value - fao_value) / nullif(fao_value, 0), 4) + 0.0 AS relative_difference,
       sum(cw_value - fao_value) OVER w AS running_total_difference,
       avg(cw_value - fao_value) OVER (PARTITION BY country_code ORDER BY year
                                       ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS ma5_values_difference,
       cw_value - lag(cw_value) OVER w AS cw_yoy_difference,
       fao_value - lag(fao_value) OVER w AS fao_yoy_difference
FROM ({STG_DATASETS_COMPARISON_AGGREGATED_SQL}) a
WINDOW w AS (PARTITION BY country_code ORDER BY year)
"""

DATASETS_COMPARISON_GRANULAR_SQL = f"""
SELECT country_code, ipcc_category_code, year, cw_value, fao_value,
       cw_value - fao_value AS values_difference,
       round((cw_value - fao_value) / nullif(fao_value, 0), 4) + 0.0 AS relative_difference,
       sum(cw_value - fao_value) OVER (PARTITION BY country_code, ipcc_category_code ORDER BY year)
           AS running_total
FROM ({STG_DATASETS_COMPARISON_GRANULAR_SQL}) g
"""

DATASETS_COMPARISON_OVERVIEW_SQL = f"""
SELECT country_code, total_difference, avg_difference, avg_relative_difference,
       CAST(dense_rank() OVER (ORDER BY avg_relative_difference DESC NULLS LAST) AS BIGINT)
           AS rank_by_relative_difference
FROM (
    SELECT country_code, CAST(sum(CAST(values_difference AS DECIMAL(38,10))) AS DOUBLE) AS total_difference,
           CAST(avg(CAST(values_difference AS DECIMAL(38,10))) AS DOUBLE) AS avg_difference,
           CAST(avg(CAST(relative_difference AS DECIMAL(38,10))) AS DOUBLE) AS avg_relative_difference
    FROM ({DATASETS_COMPARISON_SQL}) c GROUP BY country_code
) o
"""


def over_raw_tables(sql: str) -> str:
    """Wrap reference SQL that reads ``fao_data`` and ``cw_data`` so that it
    reads the raw feeds instead, deriving both fact tables first."""
    from feedrecon.plans.cw import CW_DATA_SQL
    from feedrecon.plans.fao import FAO_DATA_SQL
    return with_relations(sql, {"fao_data": FAO_DATA_SQL, "cw_data": CW_DATA_SQL})
