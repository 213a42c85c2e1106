"""One emissions table out of both feeds: the megatonne feed's figure, or the other's where it has none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.scalars import to_megatonnes
from feedrecon.operators.upsert import latest_per_key
from feedrecon.plans.models import Inputs

CATEGORY_KEY = ["country_code", "year", "ipcc_category_code"]


def combined_emissions(inputs: Inputs) -> DataFrame:
    """One row per country, year and level-1 category that either feed reports, in megatonnes.

    Nothing counts twice: where a feed holds several figures, such as a series issued
    again under a new id, the one loaded last stands.
    """
    level_1 = lambda lookup, key: lookup.where("ipcc_category_level = 1 and ipcc_category_code is not null").select(
        key, "ipcc_category_code")
    areas = inputs.countries.select(F.col("m49_code").alias("area_code"), F.col("iso_alpha3_code").alias("country_code"))
    cw = inputs.cw_data.join(level_1(inputs.cw_sectors, "sector"), "sector").select(
        F.col("iso_code3").alias("country_code"), "year", "ipcc_category_code", "upload_timestamp_utc", "id",
        F.col("value").alias("cw_value"))
    fao = inputs.fao_data.join(level_1(inputs.fao_items, "item_code"), "item_code").join(areas, "area_code").select(
        *CATEGORY_KEY, "upload_timestamp_utc", "area_code", "item_code", to_megatonnes("value").alias("fao_value"))

    def one_each(rows: DataFrame, order: list[str], value: str) -> DataFrame:
        return latest_per_key(rows.where(F.col("country_code").isNotNull() & F.col(value).isNotNull()), CATEGORY_KEY,
                              ["upload_timestamp_utc", *order], [value])

    return one_each(cw, ["id"], "cw_value").join(one_each(fao, ["area_code", "item_code"], "fao_value"), CATEGORY_KEY, "full").select(
        *CATEGORY_KEY, F.coalesce("cw_value", "fao_value").alias("value"),
        F.when(F.col("cw_value").isNotNull(), "cw").otherwise("fao").alias("source"), "cw_value", "fao_value")


# Reference SQL (DuckDB dialect) over the views fao_data and cw_data beside the lookups.
COMBINED_EMISSIONS_SQL = """
WITH c AS (
    SELECT iso_code3 AS country_code, year, ipcc_category_code, value AS cw_value
    FROM cw_data JOIN cw_sectors USING (sector)
    WHERE ipcc_category_level = 1 AND ipcc_category_code IS NOT NULL AND iso_code3 IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso_code3, year, ipcc_category_code ORDER BY upload_timestamp_utc DESC, id DESC) = 1
), f AS (
    SELECT iso_alpha3_code AS country_code, year, ipcc_category_code, value / 1000 AS fao_value
    FROM fao_data JOIN fao_items USING (item_code) JOIN countries ON m49_code = area_code
    WHERE ipcc_category_level = 1 AND ipcc_category_code IS NOT NULL AND iso_alpha3_code IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso_alpha3_code, year, ipcc_category_code
                               ORDER BY upload_timestamp_utc DESC, area_code DESC, item_code DESC) = 1
)
SELECT country_code, year, ipcc_category_code, coalesce(cw_value, fao_value) AS value,
       CASE WHEN cw_value IS NULL THEN 'fao' ELSE 'cw' END AS source, cw_value, fao_value
FROM c FULL JOIN f USING (country_code, year, ipcc_category_code)
"""
