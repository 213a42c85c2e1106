"""What was known when: facts and comparisons as later loads found them.

Loads apply in order of age, so a fact has a version for every accepted load that
stages its key. A version holds from its load until the next one's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.scalars import exact_sum, to_megatonnes, utc_time
from feedrecon.plans import cw, fao
from feedrecon.plans.models import Inputs


def utc_quarter(at: Column | str) -> Column:
    """First day of the calendar quarter of an instant in UTC."""
    return F.trunc(utc_time(at), "quarter")


def quarter_versions(staged: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str],
                     last_quarter: Column, kept: Sequence[str] = ()) -> DataFrame:
    """Per key and quarter since its first load: ``values`` as they stood at the quarter's end.

    ``staged`` has the columns of ``order``, the time first. Columns ``kept`` come from
    the key's first load. A key's versions shrink to one per quarter before they meet,
    so that no task holds more of them than there are quarters.
    """
    ordered = lambda columns: F.struct(*(F.col(c).alias(f"_{i}") for i, c in enumerate(order)), *columns)
    versions = staged.groupBy(*key, utc_quarter(order[0]).alias("quarter")).agg(
        F.max(ordered(values)).alias("last"), *([F.min(ordered(kept)).alias("first")] if kept else []))
    in_time = Window.partitionBy(*key).orderBy("quarter")
    until = F.coalesce(F.add_months(F.lead("quarter").over(in_time), -3), last_quarter)
    first = [F.first("first").over(in_time)[c].alias(c) for c in kept]
    return versions.select(*key, *first, *(F.col("last")[c].alias(c) for c in values),
                           F.sequence("quarter", until, F.expr("interval 3 months")).alias("quarters")).select(
        *key, *kept, *values, F.explode("quarters").alias("quarter"))


def comparison_as_published(fao_staged: DataFrame, cw_staged: DataFrame, inputs: Inputs, last_load: DataFrame) -> DataFrame:
    """The compared totals per country and year as they stood at the end of every quarter.

    ``last_load`` has one row with the time of the latest load, ``at``: quarters without
    loads up to that one repeat the figures before them. Only level-1 rows are
    followed through time, and both feeds meet per quarter, country, year and category.
    """
    last_quarter = F.lit(last_load.select(utc_quarter("at")).first()[0])
    codes = inputs.fao_items.where("ipcc_category_level = 1").select("item_code", "ipcc_category_code")
    areas = inputs.countries.select(F.col("m49_code").alias("area_code"), F.col("iso_alpha3_code").alias("country_code"))
    key = ["quarter", "country_code", "year", "ipcc_category_code"]
    fao_then = quarter_versions(fao_staged.join(codes, "item_code"), [*fao.FACT_KEY, "ipcc_category_code"],
                                ["upload_timestamp_utc", "file_name"], ["value"], last_quarter).join(areas, "area_code").select(
        *key, to_megatonnes("value").alias("fao_value"))
    sectors = inputs.cw_sectors.where("ipcc_category_level = 1").select("sector", "ipcc_category_code")
    cw_then = quarter_versions(cw_staged, cw.FACT_KEY, cw.REQUEST_ORDER, ["value"], last_quarter, cw.KEPT_ON_MATCH).join(
        sectors, "sector").select("quarter", F.col("iso_code3").alias("country_code"), "year", "ipcc_category_code",
                                  F.col("value").alias("cw_value"))
    return cw_then.join(fao_then, key).groupBy("quarter", "country_code", "year").agg(
        exact_sum("cw_value").alias("cw_value"), exact_sum("fao_value").alias("fao_value")).select(
        F.date_sub(F.add_months("quarter", 3), 1).alias("as_of"), "country_code", "year", "cw_value", "fao_value",
        (F.col("cw_value") - F.col("fao_value")).alias("values_difference"))


# Reference SQL (DuckDB dialect) over the raw tables: the facts loaded anew for every quarter.
COMPARISON_AS_PUBLISHED_SQL = f"""
WITH loads AS (SELECT uploaded_at AS loaded_at FROM fao_uploads UNION ALL SELECT requested_at FROM cw_requests),
quarters AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(loaded_at)), date_trunc('quarter', max(loaded_at)), INTERVAL 3 MONTH))
           + INTERVAL 3 MONTH AS ends
    FROM loads
), fao_then AS (
    SELECT ends, area_code, item_code, year, value,
           row_number() OVER (PARTITION BY ends, area_code, item_code, year
                              ORDER BY upload_timestamp_utc DESC, file_name DESC) AS age
    FROM quarters JOIN ({fao.FAO_FILE_TRANSFORM_SQL}) f ON upload_timestamp_utc < ends
), cw_then AS (
    SELECT ends, year, value,
           first_value(iso_code3) OVER first_load AS iso_code3, first_value(sector) OVER first_load AS sector,
           row_number() OVER (PARTITION BY ends, id, year ORDER BY upload_timestamp_utc DESC, request_id DESC) AS age
    FROM quarters JOIN ({cw.CW_REQUEST_TRANSFORM_SQL}) c ON upload_timestamp_utc < ends
    WINDOW first_load AS (PARTITION BY ends, id, year ORDER BY upload_timestamp_utc, request_id)
), totals AS (
    SELECT c.ends, c.iso_code3 AS country_code, c.year, CAST(sum(CAST(c.value AS DECIMAL(38,10))) AS DOUBLE) AS cw_value,
           CAST(sum(CAST(f.value / 1000 AS DECIMAL(38,10))) AS DOUBLE) AS fao_value
    FROM cw_then c JOIN cw_sectors s ON s.sector = c.sector AND s.ipcc_category_level = 1
    JOIN fao_items i ON i.ipcc_category_code = s.ipcc_category_code AND i.ipcc_category_level = 1
    JOIN countries k ON k.iso_alpha3_code = c.iso_code3
    JOIN fao_then f ON f.ends = c.ends AND f.year = c.year AND f.area_code = k.m49_code AND f.item_code = i.item_code
    WHERE c.age = 1 AND f.age = 1
    GROUP BY ALL
)
SELECT CAST(ends - INTERVAL 1 DAY AS DATE) AS as_of, country_code, year, cw_value, fao_value,
       cw_value - fao_value AS values_difference
FROM totals
"""
