"""Data-quality checks on the loaded fact tables.

Seven roll-up checks compare a reported total with the sum of its parts, two
checks flag more than one unit label, and a summary counts failing rows. Each
roll-up aggregates its parts before joining them to the totals, so a total is
never multiplied by its part count; both sides are keyed by (area or country,
year, category).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.scalars import STATUS_NOT_OK
from feedrecon.operators.quality import (
    check_rollup,
    count_not_ok,
    count_rows,
    not_null_failures,
    relationship_failures,
    single_value_check,
    sum_parts,
)
from feedrecon.plans import codes as C
from feedrecon.plans.models import Inputs, Models, stg_cw_ipcc_level_1, stg_fao_ipcc_level_1

ROLLUP_CHECKS = ["cw_ipcc_test_1", "cw_ipcc_test_2", "fao_ipcc_test_1", "fao_ipcc_test_1_2",
                 "fao_ipcc_test_2", "fao_fao_test_1", "fao_fao_test_2"]


def _items(fao_data: DataFrame, fao_items: DataFrame) -> DataFrame:
    return fao_data.join(fao_items.drop("item_name"), "item_code")


def _sectors(cw_data: DataFrame, cw_sectors: DataFrame) -> DataFrame:
    return cw_data.join(cw_sectors, "sector")


def _iso_codes(countries: DataFrame) -> DataFrame:
    return countries.select(F.col("m49_code").alias("area_code"),
                            F.col("iso_alpha3_code").alias("country_code"))


def cw_ipcc_test_1(cw_data: DataFrame, cw_sectors: DataFrame) -> DataFrame:
    """Level-2 sectors against their level-1 sector per area, year and category."""
    rows = _sectors(cw_data, cw_sectors)
    keys = ["iso_code3", "year", "ipcc_category_code"]
    parts = sum_parts(rows.where(F.col("ipcc_category_level") == 2), keys)
    totals = rows.where(F.col("ipcc_category_level") == 1).select(
        *keys, F.col("value").alias("total_value"))
    return (check_rollup(totals, parts, keys)
            .select(F.col("iso_code3").alias("country_code"), "year", "ipcc_category_code",
                    "total_value", "summarized_value", "values_difference", "status"))


def cw_ipcc_test_2(cw_data: DataFrame, cw_sectors: DataFrame) -> DataFrame:
    """The grand total including land use against the sum of level-1 sectors."""
    sums = sum_parts(stg_cw_ipcc_level_1(cw_data, cw_sectors), ["iso_code3", "year"])
    totals = cw_data.where(F.col("sector") == C.CW_GRAND_TOTAL_SECTOR).select(
        "iso_code3", "year", F.col("value").alias("total_value"))
    return (check_rollup(totals, sums, ["iso_code3", "year"], diff_col="absolute_difference",
                         absolute=True)
            .select(F.col("iso_code3").alias("country_code"), "year", "total_value",
                    "summarized_value", "absolute_difference", "status"))


def fao_ipcc_rollup(fao_data: DataFrame, fao_items: DataFrame, ipcc_categories: DataFrame,
                    countries: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Level-2 items against their level-1 total per area, year and IPCC
    category, for ``codes`` (all listed categories when None). A total without
    parts fails; areas missing from the country lookup are kept."""
    listed = ipcc_categories.select("ipcc_category_code")
    rows = _items(fao_data, fao_items)
    if codes is not None:
        rows = rows.where(F.col("ipcc_category_code").isin(list(codes)))
    keys = ["area_code", "year", "ipcc_category_code"]
    parts = sum_parts(rows.where(F.col("ipcc_category_level") == 2), keys, name="level_2_items_sum")
    totals = (rows.where(F.col("ipcc_category_level") == 1).join(listed, "ipcc_category_code", "left_semi")
              .select(*keys, F.col("value").alias("total_value")))
    checked = check_rollup(totals, parts, keys, how="left", sum_col="level_2_items_sum")
    return checked.join(_iso_codes(countries), "area_code", "left")


def _fao_ipcc_columns(df: DataFrame) -> DataFrame:
    return df.select("country_code", "year", "ipcc_category_code", "total_value", "level_2_items_sum",
                     "values_difference", "status")


def fao_ipcc_test_1(fao_data, fao_items, ipcc_categories, countries) -> DataFrame:
    """Agriculture and land-use totals against their level-2 items."""
    return _fao_ipcc_columns(fao_ipcc_rollup(fao_data, fao_items, ipcc_categories, countries,
                                             (C.IPCC_AGRICULTURE, C.IPCC_LAND_USE)))


def fao_ipcc_test_1_2(fao_data, fao_items, ipcc_categories, countries,
                      category: str = C.IPCC_AGRICULTURE) -> DataFrame:
    """The roll-up check for one IPCC category given as a parameter."""
    return _fao_ipcc_columns(fao_ipcc_rollup(fao_data, fao_items, ipcc_categories, countries,
                                             (category,)))


def fao_ipcc_rollup_all_categories(fao_data, fao_items, ipcc_categories, countries) -> DataFrame:
    """The completed hierarchy: every listed category, derived residuals included."""
    return fao_ipcc_rollup(fao_data, fao_items, ipcc_categories, countries).select(
        "area_code", "country_code", "year", "ipcc_category_code", "total_value",
        "level_2_items_sum", "values_difference", "status")


def fao_ipcc_test_2(fao_data: DataFrame, fao_items: DataFrame, countries: DataFrame) -> DataFrame:
    """The all-sector total against level-1 categories plus other sources, per
    three-letter code and year (areas sharing a code add together)."""
    iso = _iso_codes(countries)
    level1 = stg_fao_ipcc_level_1(fao_data, fao_items, countries).select(
        F.col("iso_alpha3_code").alias("country_code"), "year", "value")
    other = (fao_data.where(F.col("item_code") == C.OTHER_SOURCES_ITEM).join(iso, "area_code")
             .select("country_code", "year", "value"))
    sums = sum_parts(level1.unionByName(other), ["country_code", "year"])
    totals = (fao_data.where(F.col("item_code") == C.GRAND_TOTAL_ITEM).join(iso, "area_code")
              .select("country_code", "year", F.col("value").alias("total_value")))
    return check_rollup(totals, sums, ["country_code", "year"]).select(
        "country_code", "year", "total_value", "summarized_value", "values_difference", "status")


def _agrifood_items(fao_data: DataFrame, fao_items: DataFrame, fao_categories: DataFrame) -> DataFrame:
    agrifood = (fao_categories.where(F.col("top_level_category_code") == C.AGRIFOOD_TOP_LEVEL)
                           .select("fao_category_code"))
    return _items(fao_data, fao_items).join(agrifood, "fao_category_code", "left_semi")


def fao_fao_test_1(fao_data, fao_items, fao_categories, countries) -> DataFrame:
    """Items of each agrifood category against that category's level-1 total."""
    rows = _agrifood_items(fao_data, fao_items, fao_categories)
    keys = ["area_code", "year", "fao_category_code"]
    parts = sum_parts(rows.where(F.col("fao_category_level") == 2), keys)
    totals = (rows.where(F.col("fao_category_level") == 1)
              .select(*keys, F.col("value").alias("total_value")))
    return (check_rollup(totals, parts, keys).join(_iso_codes(countries), "area_code")
            .select("country_code", "year", "fao_category_code", "total_value", "summarized_value",
                    "values_difference", "status"))


def fao_fao_test_2(fao_data, fao_items, fao_categories, countries) -> DataFrame:
    """The agrifood systems total against its level-1 agrifood categories."""
    rows = _agrifood_items(fao_data, fao_items, fao_categories)
    sums = sum_parts(rows.where(F.col("fao_category_level") == 1), ["area_code", "year"])
    totals = (fao_data.where(F.col("item_code") == C.AGRIFOOD_TOTAL_ITEM)
              .select("area_code", "year", F.col("value").alias("total_value")))
    return (check_rollup(totals, sums, ["area_code", "year"]).join(_iso_codes(countries), "area_code")
            .select("country_code", "year", "total_value", "summarized_value", "values_difference",
                    "status"))


def cw_source_unit_test(cw_data: DataFrame) -> DataFrame:
    """'NOT OK' when the megatonne table holds more than one unit label."""
    return single_value_check(cw_data, "unit")


def fao_source_unit_test(fao_data: DataFrame) -> DataFrame:
    """'NOT OK' when the kilotonne table holds more than one unit label."""
    return single_value_check(fao_data, "unit")


def all_checks(inputs: Inputs) -> dict[str, DataFrame]:
    """The nine checks by name."""
    f, i = inputs.fao_data, inputs.fao_items
    return {
        "cw_ipcc_test_1": cw_ipcc_test_1(inputs.cw_data, inputs.cw_sectors),
        "cw_ipcc_test_2": cw_ipcc_test_2(inputs.cw_data, inputs.cw_sectors),
        "fao_ipcc_test_1": fao_ipcc_test_1(f, i, inputs.ipcc_categories, inputs.countries),
        "fao_ipcc_test_1_2": fao_ipcc_test_1_2(f, i, inputs.ipcc_categories, inputs.countries),
        "fao_ipcc_test_2": fao_ipcc_test_2(f, i, inputs.countries),
        "fao_fao_test_1": fao_fao_test_1(f, i, inputs.fao_categories, inputs.countries),
        "fao_fao_test_2": fao_fao_test_2(f, i, inputs.fao_categories, inputs.countries),
        "cw_source_unit_test": cw_source_unit_test(inputs.cw_data),
        "fao_source_unit_test": fao_source_unit_test(inputs.fao_data),
    }


# Checks in the summary, in its row order. The land-use check (fao_ipcc_test_1)
# is not among them; its agriculture part is covered by fao_ipcc_test_1_2.
SUMMARY_CHECKS = ["fao_ipcc_test_1_2", "fao_ipcc_test_2", "fao_fao_test_1", "fao_fao_test_2",
                  "cw_ipcc_test_1", "cw_ipcc_test_2", "fao_source_unit_test", "cw_source_unit_test"]
UNIT_CHECK_SUFFIX = " (1 = very bad)"


def summary_label(name: str) -> str:
    label = f"Result of {name} model"
    return label + UNIT_CHECK_SUFFIX if name.endswith("_source_unit_test") else label


def register_check_views(inputs: Inputs, prefix: str = "") -> dict[str, str]:
    """Register every check as a session view; returns name -> view name."""
    views = {}
    for name, df in all_checks(inputs).items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        views[name] = view
    return views


def data_quality_master(checks: dict[str, DataFrame]) -> DataFrame:
    """Number of 'NOT OK' rows of each summarized check, eight rows."""
    return reduce(DataFrame.unionByName,
                  [count_not_ok(checks[n], summary_label(n)) for n in SUMMARY_CHECKS])


def quality_failures(checks: dict[str, DataFrame]) -> DataFrame:
    """Every 'NOT OK' row of the seven roll-up checks in one shape."""
    frames = []
    for name in ROLLUP_CHECKS:
        df = checks[name]
        cols = df.columns
        category = next((c for c in ("ipcc_category_code", "fao_category_code") if c in cols), None)
        summed = "level_2_items_sum" if "level_2_items_sum" in cols else "summarized_value"
        diff = "absolute_difference" if "absolute_difference" in cols else "values_difference"
        frames.append(df.where(F.col("status") == STATUS_NOT_OK).select(
            F.lit(name).alias("check_name"), "country_code", "year",
            (F.col(category) if category else F.lit(None).cast("string")).alias("category_code"),
            "total_value", F.col(summed).alias("summarized_value"), F.col(diff).alias("difference")))
    return reduce(DataFrame.unionByName, frames)


def quality_failures_by_country(failures: DataFrame) -> DataFrame:
    """Failing rows per country (NULL is one group)."""
    return failures.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.count_distinct("check_name").cast("long").alias("checks_failed"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


# Columns of the comparison tables that may not be NULL.
REQUIRED_COLUMNS = {"datasets_comparison": ["country_code", "year"], "datasets_comparison_overview": ["country_code"]}


def table_tests(name: str, table: DataFrame, countries: DataFrame) -> DataFrame:
    """Not-null and relationship tests on one comparison table, one row per test."""
    tests = [(c, "not_null", not_null_failures(table, c)) for c in REQUIRED_COLUMNS[name]]
    tests.append(("country_code", "relationships",
                  relationship_failures(table, "country_code", countries, "iso_alpha3_code")))
    return reduce(DataFrame.unionByName, [count_rows(df, model=name, column_name=c, test=t) for c, t, df in tests])


def comparison_schema_tests(models: Models, countries: DataFrame) -> DataFrame:
    """The tests of both comparison tables."""
    return reduce(DataFrame.unionByName, [table_tests(n, getattr(models, n), countries) for n in REQUIRED_COLUMNS])


# Reference SQL (DuckDB dialect), reading the views fao_data and cw_data
# beside the lookups (see models.over_raw_tables).
CW_IPCC_TEST_1_SQL = """
WITH r AS (SELECT c.*, s.ipcc_category_code, s.ipcc_category_level
           FROM cw_data c JOIN cw_sectors s ON c.sector = s.sector),
parts AS (SELECT iso_code3, year, ipcc_category_code, CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS summarized_value
          FROM r WHERE ipcc_category_level = 2 GROUP BY ALL)
SELECT t.iso_code3 AS country_code, t.year, t.ipcc_category_code, t.value AS total_value,
       p.summarized_value, CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(p.summarized_value AS DECIMAL(38,10)), 2) AS DOUBLE) + 0.0 AS values_difference,
       CASE WHEN abs(CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(p.summarized_value AS DECIMAL(38,10)), 2) AS DOUBLE)) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM r t JOIN parts p USING (iso_code3, year, ipcc_category_code)
WHERE t.ipcc_category_level = 1
"""

CW_IPCC_TEST_2_SQL = """
WITH sums AS (SELECT c.iso_code3, c.year, CAST(sum(CAST(c.value AS DECIMAL(38,10))) AS DOUBLE) AS summarized_value
              FROM cw_data c JOIN cw_sectors s ON c.sector = s.sector
              WHERE s.ipcc_category_level = 1 GROUP BY ALL)
SELECT t.iso_code3 AS country_code, t.year, t.value AS total_value, s.summarized_value,
       CAST(round(abs(CAST(t.value AS DECIMAL(38,10)) - CAST(s.summarized_value AS DECIMAL(38,10))), 2) AS DOUBLE) + 0.0 AS absolute_difference,
       CASE WHEN CAST(round(abs(CAST(t.value AS DECIMAL(38,10)) - CAST(s.summarized_value AS DECIMAL(38,10))), 2) AS DOUBLE) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM cw_data t JOIN sums s USING (iso_code3, year)
WHERE t.sector = 'Total including LUCF'
"""


def fao_ipcc_rollup_sql(codes: str | None, with_area: bool) -> str:
    """Reference SQL of the IPCC roll-up for a SQL list of codes (all when None)."""
    code_filter = f"AND i.ipcc_category_code IN ({codes})" if codes else ""
    area = "t.area_code, " if with_area else ""
    return f"""
WITH r AS (SELECT f.*, i.ipcc_category_code, i.ipcc_category_level
           FROM fao_data f JOIN fao_items i ON f.item_code = i.item_code WHERE true {code_filter}),
parts AS (SELECT area_code, year, ipcc_category_code, CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS level_2_items_sum
          FROM r WHERE ipcc_category_level = 2 GROUP BY ALL)
SELECT {area}k.iso_alpha3_code AS country_code, t.year, t.ipcc_category_code, t.value AS total_value,
       p.level_2_items_sum, CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(p.level_2_items_sum AS DECIMAL(38,10)), 2) AS DOUBLE) + 0.0 AS values_difference,
       CASE WHEN abs(CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(p.level_2_items_sum AS DECIMAL(38,10)), 2) AS DOUBLE)) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM r t LEFT JOIN parts p USING (area_code, year, ipcc_category_code)
LEFT JOIN countries k ON k.m49_code = t.area_code
WHERE t.ipcc_category_level = 1
  AND t.ipcc_category_code IN (SELECT ipcc_category_code FROM ipcc_categories)
"""


FAO_IPCC_TEST_1_SQL = fao_ipcc_rollup_sql("'A', 'L'", False)
FAO_IPCC_TEST_1_2_SQL = fao_ipcc_rollup_sql("'A'", False)
FAO_IPCC_ROLLUP_ALL_CATEGORIES_SQL = fao_ipcc_rollup_sql(None, True)

FAO_IPCC_TEST_2_SQL = """
WITH mapped AS (SELECT f.*, k.iso_alpha3_code FROM fao_data f JOIN countries k ON k.m49_code = f.area_code),
parts AS (
    SELECT m.iso_alpha3_code, m.year, m.value FROM mapped m JOIN fao_items i USING (item_code)
    WHERE i.ipcc_category_level = 1
    UNION ALL
    SELECT iso_alpha3_code, year, value FROM mapped WHERE item_code = 6819
), sums AS (SELECT iso_alpha3_code, year, CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS summarized_value FROM parts GROUP BY ALL)
SELECT t.iso_alpha3_code AS country_code, t.year, t.value AS total_value, s.summarized_value,
       CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(s.summarized_value AS DECIMAL(38,10)), 2) AS DOUBLE) + 0.0 AS values_difference,
       CASE WHEN abs(CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(s.summarized_value AS DECIMAL(38,10)), 2) AS DOUBLE)) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM mapped t JOIN sums s ON s.iso_alpha3_code = t.iso_alpha3_code AND s.year = t.year
WHERE t.item_code = 6825
"""

FAO_FAO_TEST_1_SQL = """
WITH r AS (SELECT f.*, i.fao_category_code, i.fao_category_level
           FROM fao_data f JOIN fao_items i USING (item_code)
           JOIN fao_categories c USING (fao_category_code) WHERE c.top_level_category_code = 'A'),
parts AS (SELECT area_code, year, fao_category_code, CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS summarized_value
          FROM r WHERE fao_category_level = 2 GROUP BY ALL)
SELECT k.iso_alpha3_code AS country_code, t.year, t.fao_category_code, t.value AS total_value,
       p.summarized_value, CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(p.summarized_value AS DECIMAL(38,10)), 2) AS DOUBLE) + 0.0 AS values_difference,
       CASE WHEN abs(CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(p.summarized_value AS DECIMAL(38,10)), 2) AS DOUBLE)) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM r t JOIN parts p USING (area_code, year, fao_category_code)
JOIN countries k ON k.m49_code = t.area_code
WHERE t.fao_category_level = 1
"""

FAO_FAO_TEST_2_SQL = """
WITH sums AS (SELECT f.area_code, f.year, CAST(sum(CAST(f.value AS DECIMAL(38,10))) AS DOUBLE) AS summarized_value
              FROM fao_data f JOIN fao_items i USING (item_code)
              JOIN fao_categories c USING (fao_category_code)
              WHERE c.top_level_category_code = 'A' AND i.fao_category_level = 1 GROUP BY ALL)
SELECT k.iso_alpha3_code AS country_code, t.year, t.value AS total_value, s.summarized_value,
       CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(s.summarized_value AS DECIMAL(38,10)), 2) AS DOUBLE) + 0.0 AS values_difference,
       CASE WHEN abs(CAST(round(CAST(t.value AS DECIMAL(38,10)) - CAST(s.summarized_value AS DECIMAL(38,10)), 2) AS DOUBLE)) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM fao_data t JOIN sums s USING (area_code, year) JOIN countries k ON k.m49_code = t.area_code
WHERE t.item_code = 6518
"""

CW_SOURCE_UNIT_TEST_SQL = """
SELECT CASE WHEN count(DISTINCT unit) > 1 THEN 'NOT OK' ELSE 'OK' END AS status FROM cw_data
"""

FAO_SOURCE_UNIT_TEST_SQL = """
SELECT CASE WHEN count(DISTINCT unit) > 1 THEN 'NOT OK' ELSE 'OK' END AS status FROM fao_data
"""

DATA_QUALITY_MASTER_SQL = f"""
SELECT 'Result of fao_ipcc_test_1_2 model' AS test_name,
       CAST(count(*) FILTER (WHERE status = 'NOT OK') AS BIGINT) AS not_ok_statuses
FROM ({FAO_IPCC_TEST_1_2_SQL}) q
UNION ALL SELECT 'Result of fao_ipcc_test_2 model', CAST(count(*) FILTER (WHERE status = 'NOT OK') AS BIGINT)
FROM ({FAO_IPCC_TEST_2_SQL}) q
UNION ALL SELECT 'Result of fao_fao_test_1 model', CAST(count(*) FILTER (WHERE status = 'NOT OK') AS BIGINT)
FROM ({FAO_FAO_TEST_1_SQL}) q
UNION ALL SELECT 'Result of fao_fao_test_2 model', CAST(count(*) FILTER (WHERE status = 'NOT OK') AS BIGINT)
FROM ({FAO_FAO_TEST_2_SQL}) q
UNION ALL SELECT 'Result of cw_ipcc_test_1 model', CAST(count(*) FILTER (WHERE status = 'NOT OK') AS BIGINT)
FROM ({CW_IPCC_TEST_1_SQL}) q
UNION ALL SELECT 'Result of cw_ipcc_test_2 model', CAST(count(*) FILTER (WHERE status = 'NOT OK') AS BIGINT)
FROM ({CW_IPCC_TEST_2_SQL}) q
UNION ALL SELECT 'Result of fao_source_unit_test model (1 = very bad)',
       CAST(count(*) FILTER (WHERE status = 'NOT OK') AS BIGINT) FROM ({FAO_SOURCE_UNIT_TEST_SQL}) q
UNION ALL SELECT 'Result of cw_source_unit_test model (1 = very bad)',
       CAST(count(*) FILTER (WHERE status = 'NOT OK') AS BIGINT) FROM ({CW_SOURCE_UNIT_TEST_SQL}) q
"""


def _quality_failures_sql() -> str:
    parts = [
        ("cw_ipcc_test_1", CW_IPCC_TEST_1_SQL, "ipcc_category_code", "summarized_value", "values_difference"),
        ("cw_ipcc_test_2", CW_IPCC_TEST_2_SQL, "NULL", "summarized_value", "absolute_difference"),
        ("fao_ipcc_test_1", FAO_IPCC_TEST_1_SQL, "ipcc_category_code", "level_2_items_sum", "values_difference"),
        ("fao_ipcc_test_1_2", FAO_IPCC_TEST_1_2_SQL, "ipcc_category_code", "level_2_items_sum",
         "values_difference"),
        ("fao_ipcc_test_2", FAO_IPCC_TEST_2_SQL, "NULL", "summarized_value", "values_difference"),
        ("fao_fao_test_1", FAO_FAO_TEST_1_SQL, "fao_category_code", "summarized_value", "values_difference"),
        ("fao_fao_test_2", FAO_FAO_TEST_2_SQL, "NULL", "summarized_value", "values_difference"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, country_code, year, CAST({cat} AS VARCHAR) AS category_code, "
        f"total_value, {summed} AS summarized_value, {diff} AS difference "
        f"FROM ({sql}) q WHERE status = 'NOT OK'"
        for name, sql, cat, summed, diff in parts)


QUALITY_FAILURES_SQL = _quality_failures_sql()

QUALITY_FAILURES_BY_COUNTRY_SQL = f"""
SELECT country_code, count(*) AS failures, count(DISTINCT check_name) AS checks_failed,
       min(year) AS first_year, max(year) AS last_year
FROM ({QUALITY_FAILURES_SQL}) f GROUP BY country_code
"""


def _schema_tests_sql() -> str:
    from feedrecon.plans.models import DATASETS_COMPARISON_OVERVIEW_SQL, DATASETS_COMPARISON_SQL
    known = "(SELECT iso_alpha3_code FROM countries WHERE iso_alpha3_code IS NOT NULL)"
    return f"""
WITH c AS ({DATASETS_COMPARISON_SQL}), o AS ({DATASETS_COMPARISON_OVERVIEW_SQL})
SELECT 'datasets_comparison' AS model, 'country_code' AS column_name, 'not_null' AS test,
       count(*) FILTER (WHERE country_code IS NULL) AS failures FROM c
UNION ALL SELECT 'datasets_comparison', 'year', 'not_null', count(*) FILTER (WHERE year IS NULL) FROM c
UNION ALL SELECT 'datasets_comparison_overview', 'country_code', 'not_null',
       count(*) FILTER (WHERE country_code IS NULL) FROM o
UNION ALL SELECT 'datasets_comparison', 'country_code', 'relationships',
       count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN {known}) FROM c
UNION ALL SELECT 'datasets_comparison_overview', 'country_code', 'relationships',
       count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN {known}) FROM o
"""


COMPARISON_SCHEMA_TESTS_SQL = _schema_tests_sql()
