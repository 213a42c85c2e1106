"""Reports and analyses over the fact tables and comparison models.

Dashboard tables (top countries, yearly trend, shares, drill-down), coverage
and consistency reports that show what the comparison silently leaves out,
load revision histories and raw-feed profiles. All are aggregations, joins
and windows keyed by country, year, category or series; none collects a group
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.scalars import exact_avg, exact_sum, round_half_away, safe_divide, to_megatonnes
from feedrecon.operators.analysis import approx_percentiles, share_of_total, top_k
from feedrecon.operators.windows import add_trends, dense_rank_desc
from feedrecon.plans import codes as C
from feedrecon.plans.fao import kept_lines


def top_positive_countries(overview: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries with the largest positive mean relative difference
    (the megatonne feed above the kilotonne feed)."""
    positive = overview.where(F.col("avg_relative_difference") > 0)
    order = [F.col("avg_relative_difference").desc(), F.col("country_code").asc()]
    return top_k(positive, order, k).select(
        "position", "country_code", "avg_relative_difference", "total_difference",
        "rank_by_relative_difference")


def yearly_comparison_trend(comparison: DataFrame) -> DataFrame:
    """Both feeds' compared totals and their relative difference per year."""
    per_year = comparison.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("countries"),
        exact_sum("cw_value").alias("cw_value"), exact_sum("fao_value").alias("fao_value"))
    diff = F.col("cw_value") - F.col("fao_value")
    return per_year.select("year", "countries", "cw_value", "fao_value",
                           diff.alias("values_difference"),
                           round_half_away(safe_divide(diff, F.col("fao_value")), 4)
                           .alias("relative_difference"))


def _category_shares(level1: DataFrame, code_col: str) -> DataFrame:
    per_cat = (level1.where(F.col(code_col).isNotNull() & F.col("ipcc_category_code").isNotNull())
               .groupBy(code_col, "year", "ipcc_category_code")
               .agg(exact_sum("value").alias("value")))
    return share_of_total(per_cat, "value", [code_col, "year"]).select(
        code_col, "year", "ipcc_category_code", "value", "total", "share")


def sector_share(fao_level1: DataFrame) -> DataFrame:
    """Each level-1 category's share of a country's kilotonne total per year."""
    return _category_shares(fao_level1, "iso_alpha3_code")


def cw_sector_share(cw_level1: DataFrame) -> DataFrame:
    """Each level-1 sector's share of a country's megatonne total per year."""
    return _category_shares(cw_level1, "iso_code3")


def agrifood_share_drilldown(fao_data: DataFrame, fao_items: DataFrame,
                             fao_categories: DataFrame) -> DataFrame:
    """Agrifood's share of all emissions, each agrifood category's share of
    agrifood and each item's share of its category, per area and year.

    Every row names its parent by a key; one join against the parent values
    of the same area and year fills ``parent_value``.
    """
    agrifood = (fao_categories.where(F.col("top_level_category_code") == C.AGRIFOOD_TOP_LEVEL)
                           .select("fao_category_code"))
    items = fao_items.select("item_code", "fao_category_code", "fao_category_level")
    rows = fao_data.select("area_code", "year", "item_code", "value").join(items, "item_code", "left")
    in_agrifood = rows.join(agrifood, "fao_category_code", "left_semi")

    total = (rows.where(F.col("item_code") == C.AGRIFOOD_TOTAL_ITEM)
             .select("area_code", "year", F.lit("agrifood").alias("level"),
                     F.lit(str(C.AGRIFOOD_TOTAL_ITEM)).alias("code"), "value",
                     F.lit(f"item:{C.GRAND_TOTAL_ITEM}").alias("parent_key")))
    categories = (in_agrifood.where(F.col("fao_category_level") == 1)
                  .select("area_code", "year", F.lit("category").alias("level"),
                          F.col("fao_category_code").alias("code"), "value",
                          F.lit(f"item:{C.AGRIFOOD_TOTAL_ITEM}").alias("parent_key")))
    items_rows = (in_agrifood.where(F.col("fao_category_level") == 2)
                  .select("area_code", "year", F.lit("item").alias("level"),
                          F.col("item_code").cast("string").alias("code"), "value",
                          F.concat(F.lit("category:"), F.col("fao_category_code")).alias("parent_key")))
    listed = total.unionByName(categories).unionByName(items_rows)

    parent_items = (rows.where(F.col("item_code").isin(C.GRAND_TOTAL_ITEM, C.AGRIFOOD_TOTAL_ITEM))
                    .select("area_code", "year",
                            F.concat(F.lit("item:"), F.col("item_code").cast("string")).alias("parent_key"),
                            F.col("value").alias("parent_value")))
    parent_categories = (in_agrifood.where(F.col("fao_category_level") == 1)
                         .select("area_code", "year",
                                 F.concat(F.lit("category:"), F.col("fao_category_code")).alias("parent_key"),
                                 F.col("value").alias("parent_value")))
    parents = parent_items.unionByName(parent_categories)
    return (listed.join(parents, ["area_code", "year", "parent_key"], "left")
            .select("area_code", "year", "level", "code", "value", "parent_value",
                    safe_divide(F.col("value"), F.col("parent_value")).alias("share")))


def distinct_item_dimension(uploads: DataFrame) -> DataFrame:
    """Distinct item code and name pairs of the wanted feed, with line and file counts."""
    return (kept_lines(uploads).where(F.col("item_code").isNotNull())
            .groupBy("item_code", F.col("item").alias("item_name"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count_distinct("file_name").cast("long").alias("files")))


def development_subset(uploads: DataFrame, countries: DataFrame, areas: list[int] | None = None,
                       first_year: int = 2016, last_year: int = 2020, n_areas: int = 3) -> DataFrame:
    """Raw lines of a few areas and years, unchanged. By default the
    ``n_areas`` smallest area codes that have a three-letter code and appear
    in the feed."""
    if areas is None:
        present = uploads.select(F.col("area_code_m49").alias("m49_code")).where(
            F.col("m49_code").isNotNull())
        chosen = (countries.where(F.col("iso_alpha3_code").isNotNull())
                  .join(present, "m49_code", "left_semi")
                  .select("m49_code").orderBy("m49_code").limit(n_areas))
    else:
        chosen = uploads.sparkSession.createDataFrame([(int(a),) for a in areas], "m49_code long")
    picked = chosen.select(F.col("m49_code").alias("area_code_m49"))
    return (uploads.where(F.col("year").between(first_year, last_year))
            .join(picked, "area_code_m49", "left_semi")
            .select(*uploads.columns))


def feed_totals_by_country_year(cw_level1: DataFrame, fao_level1: DataFrame) -> DataFrame:
    """Each feed's own level-1 total per country and year, all its categories."""
    cw = (cw_level1.where(F.col("iso_code3").isNotNull())
          .groupBy(F.col("iso_code3").alias("country_code"), "year")
          .agg(exact_sum("value").alias("cw_total"),
               F.count_distinct("ipcc_category_code").cast("long").alias("cw_categories")))
    fao = (fao_level1.where(F.col("iso_alpha3_code").isNotNull())
           .groupBy(F.col("iso_alpha3_code").alias("country_code"), "year")
           .agg(to_megatonnes(exact_sum("value")).alias("fao_total"),
                F.count_distinct("ipcc_category_code").cast("long").alias("fao_categories")))
    return (cw.join(fao, ["country_code", "year"], "full")
            .select("country_code", "year", "cw_total", "fao_total",
                    F.coalesce("cw_categories", F.lit(0)).cast("long").alias("cw_categories"),
                    F.coalesce("fao_categories", F.lit(0)).cast("long").alias("fao_categories"),
                    (F.col("cw_total") - F.col("fao_total")).alias("difference")))


def category_comparison_overview(comparison_granular: DataFrame) -> DataFrame:
    """Per country and category: mean differences and a rank within the category."""
    per = comparison_granular.groupBy("country_code", "ipcc_category_code").agg(
        exact_sum("values_difference").alias("total_difference"),
        exact_avg("values_difference").alias("avg_difference"),
        exact_avg("relative_difference").alias("avg_relative_difference"))
    return per.withColumn("rank_in_category",
                          dense_rank_desc("avg_relative_difference", ["ipcc_category_code"]))


def granular_comparison_trends(granular: DataFrame) -> DataFrame:
    """The flagship's trend columns per country and category."""
    keys = ["country_code", "ipcc_category_code"]
    per = granular.groupBy(*keys, "year").agg(exact_sum("cw_value").alias("cw_value"),
                                               exact_sum("fao_value").alias("fao_value"))
    per = per.withColumn("values_difference", F.col("cw_value") - F.col("fao_value"))
    out = add_trends(per, keys, "year", "values_difference",
                     [("cw_value", "cw_yoy_difference"), ("fao_value", "fao_yoy_difference")])
    return out.select(*keys, "year", "cw_value", "fao_value", "values_difference",
                      "running_total_difference", "ma5_values_difference", "cw_yoy_difference",
                      "fao_yoy_difference")


def _freshness(df: DataFrame, feed: str, code: F.Column) -> DataFrame:
    return df.groupBy(code.alias("code")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("year").cast("long").alias("years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.max("upload_timestamp_utc").alias("last_loaded")).select(F.lit(feed).alias("feed"), "*")


def data_freshness(fao_data: DataFrame, cw_data: DataFrame) -> DataFrame:
    """Rows, year span and latest load time per feed and area."""
    return _freshness(fao_data, "fao", F.col("area_code").cast("string")).unionByName(
        _freshness(cw_data, "cw", F.col("iso_code3")))


def negative_residuals(fao_data: DataFrame) -> DataFrame:
    """Derived residual rows below zero, beside the total they complete."""
    parent = F.create_map(*[F.lit(x) for kv in C.RESIDUAL_PARENTS.items() for x in kv])
    residuals = (fao_data.where(F.col("item_code").isin(*C.RESIDUAL_PARENTS) & (F.col("value") < 0))
                 .select("area_code", "item_code", "year", "value",
                         parent[F.col("item_code")].cast("long").alias("parent_item")))
    parents = fao_data.where(F.col("item_code").isin(*C.RESIDUAL_PARENTS.values())).select(
        "area_code", F.col("item_code").alias("parent_item"), "year",
        F.col("value").alias("parent_value"))
    return residuals.join(parents, ["area_code", "parent_item", "year"], "left").select(
        "area_code", "item_code", "year", "value", "parent_item", "parent_value")


def dimension_coverage_report(fao_data: DataFrame, cw_data: DataFrame, countries: DataFrame,
                              fao_items: DataFrame, cw_sectors: DataFrame) -> DataFrame:
    """Fact-table codes the lookups cannot resolve, with the rows carrying them."""
    def counted(df: DataFrame, feed: str, kind: str, code: str) -> DataFrame:
        return (df.groupBy(F.col(code).cast("string").alias("code"))
                .agg(F.count(F.lit(1)).cast("long").alias("fact_rows"))
                .select(F.lit(feed).alias("feed"), F.lit(kind).alias("kind"), "code", "fact_rows"))

    m49 = countries.select(F.col("m49_code").alias("area_code"), "iso_alpha3_code")
    no_iso = m49.where(F.col("iso_alpha3_code").isNull()).select("area_code")
    iso = countries.select(F.col("iso_alpha3_code").alias("iso_code3")).where(
        F.col("iso_code3").isNotNull())
    frames = [
        counted(fao_data.join(m49, "area_code", "left_anti"), "fao", "area", "area_code"),
        counted(fao_data.join(no_iso, "area_code", "left_semi"), "fao", "area_without_code", "area_code"),
        counted(fao_data.join(fao_items.select("item_code"), "item_code", "left_anti"),
                "fao", "item", "item_code"),
        counted(cw_data.join(iso, "iso_code3", "left_anti"), "cw", "country", "iso_code3"),
        counted(cw_data.join(cw_sectors.select("sector"), "sector", "left_anti"),
                "cw", "sector", "sector"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cw_duplicate_series(cw_data: DataFrame) -> DataFrame:
    """Area and sector pairs held under two or more series ids."""
    keys = ["iso_code3", "sector"]
    ids = cw_data.groupBy(*keys).agg(F.count_distinct("id").cast("long").alias("ids")).where("ids >= 2")
    per_year = cw_data.groupBy(*keys, "year").agg(F.count_distinct("id").alias("n"))
    shared = per_year.where(F.col("n") >= 2)
    overlap = shared.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("overlapping_years"),
                                        F.min("year").alias("first_year"),
                                        F.max("year").alias("last_year"))
    return (ids.join(overlap, keys, "left")
            .select(*keys, "ids", F.coalesce("overlapping_years", F.lit(0)).cast("long")
                    .alias("overlapping_years"), "first_year", "last_year"))


def _staged_by(level1: DataFrame, code_col: str, feed: str, extra: list[str], in_kt: bool) -> DataFrame:
    total = exact_sum("value")
    return (level1.where(F.col(code_col).isNotNull())
            .groupBy(F.col(code_col).alias("country_code"), "year", *extra)
            .agg(F.count(F.lit(1)).cast("long").alias("staged_rows"),
                 (to_megatonnes(total) if in_kt else total).alias("value_mt"))
            .select(F.lit(feed).alias("feed"), "country_code", "year", *extra, "staged_rows", "value_mt"))


def unmatched_country_years(cw_level1: DataFrame, fao_level1: DataFrame) -> DataFrame:
    """Country-years that only one feed reports at level 1."""
    cw = _staged_by(cw_level1, "iso_code3", "cw", [], False)
    fao = _staged_by(fao_level1, "iso_alpha3_code", "fao", [], True)
    keys = ["country_code", "year"]
    return (cw.join(fao.select(*keys), keys, "left_anti")
            .unionByName(fao.join(cw.select(*keys), keys, "left_anti")))


def unmatched_categories(cw_level1: DataFrame, fao_level1: DataFrame) -> DataFrame:
    """Categories one feed reports for a country-year both feeds cover."""
    cat = ["ipcc_category_code"]
    cw = _staged_by(cw_level1, "iso_code3", "cw", cat, False)
    fao = _staged_by(fao_level1, "iso_alpha3_code", "fao", cat, True)
    cy = ["country_code", "year"]
    both = cw.select(*cy).distinct().join(fao.select(*cy).distinct(), cy)
    keys = cy + cat
    cw_only = cw.join(both, cy, "left_semi").join(fao.select(*keys), keys, "left_anti")
    fao_only = fao.join(both, cy, "left_semi").join(cw.select(*keys), keys, "left_anti")
    return cw_only.unionByName(fao_only)


def country_year_gap_report(comparison: DataFrame) -> DataFrame:
    """Years missing inside each country's compared series, with the nearest
    years on either side that have rows."""
    w = Window.partitionBy("country_code").orderBy("year")
    pairs = (comparison.select("country_code", "year").distinct()
             .withColumn("next_year", F.lead("year").over(w))
             .where(F.col("next_year") - F.col("year") > 1))
    return pairs.select("country_code",
                        F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("gap"),
                        F.col("year").alias("previous_year"), "next_year") \
        .select("country_code", F.col("gap").cast("long").alias("year"), "previous_year", "next_year")


def _revisions(staged: DataFrame, keys: list[str], order: list[str], count_name: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(F.struct(F.col("value").alias("v"))).over(w)
    marked = staged.withColumn("changed", prev.isNotNull() & ~F.col("value").eqNullSafe(prev["v"]))
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col("value"))
    return (marked.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias(count_name),
        F.count_if("changed").cast("long").alias("changes"),
        F.min(ordered)["value"].alias("first_value"),
        F.max(ordered).alias("_last"))
        .where(F.col(count_name) >= 2))


def fao_value_revisions(staged: DataFrame) -> DataFrame:
    """Per fact key staged by two or more files: how often later files changed it."""
    keys = ["area_code", "item_code", "year"]
    out = _revisions(staged, keys, ["upload_timestamp_utc", "file_name"], "files")
    return out.select(*keys, "files", "changes", "first_value",
                      F.col("_last")["value"].alias("last_value"),
                      F.col("_last")["_o1"].alias("last_file"))


def cw_value_revisions(staged: DataFrame) -> DataFrame:
    """Per (id, year) staged by two or more requests: how often later requests changed it."""
    keys = ["id", "year"]
    out = _revisions(staged, keys, ["upload_timestamp_utc", "request_id"], "requests")
    labels = (staged.groupBy(*keys)
              .agg((F.count_distinct(F.struct("iso_code3", "sector")) > 1).alias("sector_changed")))
    return (out.join(labels, keys)
            .select(*keys, "requests", "changes", "first_value",
                    F.col("_last")["value"].alias("last_value"), "sector_changed"))


def fao_raw_profile(uploads: DataFrame) -> DataFrame:
    """Raw lines by dataset, source and measure: what the filters keep and drop."""
    kept = ((F.col("domain_code") == C.FAO_DOMAIN_CODE) & (F.col("source_code") == C.FAO_SOURCE_CODE)
            & (F.col("element_code") == C.CO2EQ_ELEMENT))
    return uploads.groupBy("domain_code", "source_code", "element_code").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("file_name").cast("long").alias("files"),
        F.count_distinct("area_code_m49").cast("long").alias("areas"),
        F.count_if(F.col("value").isNull()).cast("long").alias("null_values"),
        F.count_distinct("unit").cast("long").alias("units"),
    ).withColumn("kept", F.coalesce(kept, F.lit(False)))


def cw_raw_profile(records: DataFrame) -> DataFrame:
    """Raw records by data source and gas, with empty and null entries."""
    entries = F.coalesce(F.col("emissions"), F.array())
    return records.groupBy("data_source", "gas").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("id").cast("long").alias("series"),
        F.count_distinct("request_id").cast("long").alias("requests"),
        F.count_if(F.col("emissions").isNull() | (F.size("emissions") == 0)).cast("long")
        .alias("empty_lists"),
        F.sum(F.size(entries)).cast("long").alias("entries"),
        F.sum(F.size(F.filter(entries, lambda e: e["value"].isNull()))).cast("long").alias("null_values"),
        F.sum(F.size(F.filter(entries, lambda e: e["year"].isNull()))).cast("long").alias("null_years"),
    ).withColumn("kept", F.coalesce((F.col("data_source") == C.CW_DATA_SOURCE)
                                    & (F.col("gas") == C.CW_GAS), F.lit(False)))


def relative_difference_percentiles(comparison: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of relative differences per year."""
    return approx_percentiles(comparison, ["year"], "relative_difference", [0.1, 0.5, 0.9],
                              ["p10", "p50", "p90"])


# Reference SQL (DuckDB dialect), reading fao_data and cw_data beside the raw
# tables (see models.over_raw_tables). Sums use the same exact decimals.
def _ex(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,10))) AS DOUBLE)"


def _comparison_sql() -> str:
    from feedrecon.plans.models import DATASETS_COMPARISON_SQL
    return DATASETS_COMPARISON_SQL


def _stg_sql():
    from feedrecon.plans.models import STG_CW_IPCC_LEVEL_1_SQL, STG_FAO_IPCC_LEVEL_1_SQL
    return STG_CW_IPCC_LEVEL_1_SQL, STG_FAO_IPCC_LEVEL_1_SQL


YEARLY_COMPARISON_TREND_SQL = f"""
SELECT year, count(*) AS countries, {_ex('cw_value')} AS cw_value, {_ex('fao_value')} AS fao_value,
       {_ex('cw_value')} - {_ex('fao_value')} AS values_difference,
       round(({_ex('cw_value')} - {_ex('fao_value')}) / nullif({_ex('fao_value')}, 0), 4) + 0.0
           AS relative_difference
FROM ({_comparison_sql()}) c GROUP BY year
"""


def _share_sql(stg: str, code: str) -> str:
    return f"""
SELECT {code}, year, ipcc_category_code, value,
       CAST(sum(CAST(value AS DECIMAL(38,10))) OVER (PARTITION BY {code}, year) AS DOUBLE) AS total,
       value / nullif(CAST(sum(CAST(value AS DECIMAL(38,10))) OVER (PARTITION BY {code}, year) AS DOUBLE), 0)
           AS share
FROM (SELECT {code}, year, ipcc_category_code, {_ex('value')} AS value FROM ({stg}) s
      WHERE {code} IS NOT NULL AND ipcc_category_code IS NOT NULL GROUP BY ALL) g
"""


SECTOR_SHARE_SQL = _share_sql(_stg_sql()[1], "iso_alpha3_code")
CW_SECTOR_SHARE_SQL = _share_sql(_stg_sql()[0], "iso_code3")

AGRIFOOD_SHARE_DRILLDOWN_SQL = """
WITH r AS (SELECT f.area_code, f.year, f.item_code, f.value, i.fao_category_code, i.fao_category_level
           FROM fao_data f LEFT JOIN fao_items i USING (item_code)),
a AS (SELECT r.* FROM r WHERE fao_category_code IN
      (SELECT fao_category_code FROM fao_categories WHERE top_level_category_code = 'A')),
listed AS (
    SELECT area_code, year, 'agrifood' AS level, '6518' AS code, value, 'item:6825' AS parent_key
    FROM r WHERE item_code = 6518
    UNION ALL
    SELECT area_code, year, 'category', fao_category_code, value, 'item:6518' FROM a WHERE fao_category_level = 1
    UNION ALL
    SELECT area_code, year, 'item', CAST(item_code AS VARCHAR), value, 'category:' || fao_category_code
    FROM a WHERE fao_category_level = 2
), parents AS (
    SELECT area_code, year, 'item:' || CAST(item_code AS VARCHAR) AS parent_key, value AS parent_value
    FROM r WHERE item_code IN (6825, 6518)
    UNION ALL
    SELECT area_code, year, 'category:' || fao_category_code, value FROM a WHERE fao_category_level = 1
)
SELECT l.area_code, l.year, l.level, l.code, l.value, p.parent_value, l.value / nullif(p.parent_value, 0) AS share
FROM listed l LEFT JOIN parents p USING (area_code, year, parent_key)
"""

DISTINCT_ITEM_DIMENSION_SQL = """
SELECT item_code, item AS item_name, count(*) AS lines, count(DISTINCT file_name) AS files
FROM fao_uploads WHERE domain_code = 'GT' AND source_code = 3050 AND item_code IS NOT NULL
GROUP BY item_code, item
"""

DEVELOPMENT_SUBSET_SQL = """
WITH chosen AS (
    SELECT m49_code FROM countries
    WHERE iso_alpha3_code IS NOT NULL AND m49_code IN (SELECT area_code_m49 FROM fao_uploads)
    ORDER BY m49_code LIMIT 3
)
SELECT * FROM fao_uploads
WHERE area_code_m49 IN (SELECT m49_code FROM chosen) AND year BETWEEN 2016 AND 2020
"""

FEED_TOTALS_BY_COUNTRY_YEAR_SQL = f"""
WITH c AS (SELECT iso_code3 AS country_code, year, {_ex('value')} AS cw_total,
                  count(DISTINCT ipcc_category_code) AS cw_categories
           FROM ({_stg_sql()[0]}) s WHERE iso_code3 IS NOT NULL GROUP BY ALL),
f AS (SELECT iso_alpha3_code AS country_code, year, {_ex('value')} / 1000 AS fao_total,
             count(DISTINCT ipcc_category_code) AS fao_categories
      FROM ({_stg_sql()[1]}) s WHERE iso_alpha3_code IS NOT NULL GROUP BY ALL)
SELECT country_code, year, cw_total, fao_total, coalesce(cw_categories, 0) AS cw_categories,
       coalesce(fao_categories, 0) AS fao_categories, cw_total - fao_total AS difference
FROM c FULL OUTER JOIN f USING (country_code, year)
"""


def _category_overview_sql() -> str:
    from feedrecon.plans.models import DATASETS_COMPARISON_GRANULAR_SQL
    return f"""
SELECT country_code, ipcc_category_code, total_difference, avg_difference, avg_relative_difference,
       CAST(dense_rank() OVER (PARTITION BY ipcc_category_code
                               ORDER BY avg_relative_difference DESC NULLS LAST) AS BIGINT) AS rank_in_category
FROM (SELECT country_code, ipcc_category_code, {_ex('values_difference')} AS total_difference,
             CAST(avg(CAST(values_difference AS DECIMAL(38,10))) AS DOUBLE) AS avg_difference,
             CAST(avg(CAST(relative_difference AS DECIMAL(38,10))) AS DOUBLE) AS avg_relative_difference
      FROM ({DATASETS_COMPARISON_GRANULAR_SQL}) g GROUP BY ALL) o
"""


def _granular_trends_sql() -> str:
    from feedrecon.plans.models import STG_DATASETS_COMPARISON_GRANULAR_SQL
    return f"""
SELECT country_code, ipcc_category_code, year, cw_value, fao_value, values_difference,
       sum(values_difference) OVER w AS running_total_difference,
       avg(values_difference) OVER (PARTITION BY country_code, ipcc_category_code ORDER BY year
                                    ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS ma5_values_difference,
       cw_value - lag(cw_value) OVER w AS cw_yoy_difference,
       fao_value - lag(fao_value) OVER w AS fao_yoy_difference
FROM (SELECT country_code, ipcc_category_code, year, {_ex('cw_value')} AS cw_value,
             {_ex('fao_value')} AS fao_value, {_ex('cw_value')} - {_ex('fao_value')} AS values_difference
      FROM ({STG_DATASETS_COMPARISON_GRANULAR_SQL}) g GROUP BY ALL) t
WINDOW w AS (PARTITION BY country_code, ipcc_category_code ORDER BY year)
"""


CATEGORY_COMPARISON_OVERVIEW_SQL = _category_overview_sql()
GRANULAR_COMPARISON_TRENDS_SQL = _granular_trends_sql()

DATA_FRESHNESS_SQL = """
SELECT 'fao' AS feed, CAST(area_code AS VARCHAR) AS code, count(*) AS rows, count(DISTINCT year) AS years,
       min(year) AS first_year, max(year) AS last_year, max(upload_timestamp_utc) AS last_loaded
FROM fao_data GROUP BY area_code
UNION ALL
SELECT 'cw', iso_code3, count(*), count(DISTINCT year), min(year), max(year), max(upload_timestamp_utc)
FROM cw_data GROUP BY iso_code3
"""

NEGATIVE_RESIDUALS_SQL = """
SELECT r.area_code, r.item_code, r.year, r.value,
       CASE r.item_code WHEN 5000001 THEN 6821 WHEN 5000002 THEN 6817 ELSE 6818 END AS parent_item,
       p.value AS parent_value
FROM fao_data r LEFT JOIN fao_data p
  ON p.area_code = r.area_code AND p.year = r.year
 AND p.item_code = CASE r.item_code WHEN 5000001 THEN 6821 WHEN 5000002 THEN 6817 ELSE 6818 END
WHERE r.item_code IN (5000001, 5000002, 5000003) AND r.value < 0
"""

DIMENSION_COVERAGE_REPORT_SQL = """
SELECT 'fao' AS feed, 'area' AS kind, CAST(area_code AS VARCHAR) AS code, count(*) AS fact_rows
FROM fao_data WHERE area_code NOT IN (SELECT m49_code FROM countries) GROUP BY area_code
UNION ALL
SELECT 'fao', 'area_without_code', CAST(area_code AS VARCHAR), count(*) FROM fao_data
WHERE area_code IN (SELECT m49_code FROM countries WHERE iso_alpha3_code IS NULL) GROUP BY area_code
UNION ALL
SELECT 'fao', 'item', CAST(item_code AS VARCHAR), count(*) FROM fao_data
WHERE item_code NOT IN (SELECT item_code FROM fao_items) GROUP BY item_code
UNION ALL
SELECT 'cw', 'country', iso_code3, count(*) FROM cw_data
WHERE iso_code3 NOT IN (SELECT iso_alpha3_code FROM countries WHERE iso_alpha3_code IS NOT NULL)
GROUP BY iso_code3
UNION ALL
SELECT 'cw', 'sector', sector, count(*) FROM cw_data
WHERE sector NOT IN (SELECT sector FROM cw_sectors) GROUP BY sector
"""

CW_DUPLICATE_SERIES_SQL = """
WITH ids AS (SELECT iso_code3, sector, count(DISTINCT id) AS ids FROM cw_data GROUP BY ALL HAVING count(DISTINCT id) >= 2),
shared AS (SELECT iso_code3, sector, year FROM cw_data GROUP BY ALL HAVING count(DISTINCT id) >= 2)
SELECT i.iso_code3, i.sector, i.ids, count(s.year) AS overlapping_years, min(s.year) AS first_year,
       max(s.year) AS last_year
FROM ids i LEFT JOIN shared s USING (iso_code3, sector) GROUP BY i.iso_code3, i.sector, i.ids
"""


def _staged_by_sql(extra: str) -> tuple[str, str]:
    cw_sql, fao_sql = _stg_sql()
    cols = f", {extra}" if extra else ""
    cw = (f"SELECT 'cw' AS feed, iso_code3 AS country_code, year{cols}, count(*) AS staged_rows, "
          f"{_ex('value')} AS value_mt FROM ({cw_sql}) s WHERE iso_code3 IS NOT NULL GROUP BY ALL")
    fao = (f"SELECT 'fao' AS feed, iso_alpha3_code AS country_code, year{cols}, count(*) AS staged_rows, "
           f"{_ex('value')} / 1000 AS value_mt FROM ({fao_sql}) s WHERE iso_alpha3_code IS NOT NULL GROUP BY ALL")
    return cw, fao


def _unmatched_country_years_sql() -> str:
    cw, fao = _staged_by_sql("")
    return f"""
WITH c AS ({cw}), f AS ({fao})
SELECT * FROM c WHERE (country_code, year) NOT IN (SELECT (country_code, year) FROM f)
UNION ALL
SELECT * FROM f WHERE (country_code, year) NOT IN (SELECT (country_code, year) FROM c)
"""


def _unmatched_categories_sql() -> str:
    cw, fao = _staged_by_sql("ipcc_category_code")
    return f"""
WITH c AS ({cw}), f AS ({fao}),
both_cy AS (SELECT DISTINCT c.country_code, c.year FROM c JOIN f USING (country_code, year))
SELECT c.* FROM c JOIN both_cy USING (country_code, year)
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.country_code = c.country_code AND f.year = c.year
                  AND f.ipcc_category_code = c.ipcc_category_code)
UNION ALL
SELECT f.* FROM f JOIN both_cy USING (country_code, year)
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.country_code = f.country_code AND c.year = f.year
                  AND c.ipcc_category_code = f.ipcc_category_code)
"""


UNMATCHED_COUNTRY_YEARS_SQL = _unmatched_country_years_sql()
UNMATCHED_CATEGORIES_SQL = _unmatched_categories_sql()

COUNTRY_YEAR_GAP_REPORT_SQL = f"""
WITH c AS (SELECT DISTINCT country_code, year FROM ({_comparison_sql()}) x),
span AS (SELECT country_code, min(year) AS lo, max(year) AS hi FROM c GROUP BY country_code),
grid AS (SELECT country_code, CAST(y AS BIGINT) AS year FROM span, range(lo, hi + 1) t(y))
SELECT g.country_code, g.year,
       (SELECT max(year) FROM c WHERE c.country_code = g.country_code AND c.year < g.year) AS previous_year,
       (SELECT min(year) FROM c WHERE c.country_code = g.country_code AND c.year > g.year) AS next_year
FROM grid g WHERE (g.country_code, g.year) NOT IN (SELECT (country_code, year) FROM c)
"""


def _revisions_sql(staged: str, keys: str, order: str, count_name: str, extra: str) -> str:
    return f"""
WITH s AS ({staged}),
o AS (SELECT *, lag(value) OVER (PARTITION BY {keys} ORDER BY {order}) AS prev,
             row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn,
             row_number() OVER (PARTITION BY {keys} ORDER BY {order.replace(',', ' DESC,')} DESC) AS rn_desc
      FROM s)
SELECT {keys}, count(*) AS {count_name},
       count(*) FILTER (WHERE rn > 1 AND value IS DISTINCT FROM prev) AS changes,
       max(value) FILTER (WHERE rn = 1) AS first_value, max(value) FILTER (WHERE rn_desc = 1) AS last_value
       {extra}
FROM o GROUP BY {keys} HAVING count(*) >= 2
"""


def _fao_revisions_sql() -> str:
    from feedrecon.plans.fao import FAO_FILE_TRANSFORM_SQL
    return _revisions_sql(FAO_FILE_TRANSFORM_SQL, "area_code, item_code, year",
                          "upload_timestamp_utc, file_name", "files",
                          ", max(file_name) FILTER (WHERE rn_desc = 1) AS last_file")


def _cw_revisions_sql() -> str:
    from feedrecon.plans.cw import CW_REQUEST_TRANSFORM_SQL
    return _revisions_sql(CW_REQUEST_TRANSFORM_SQL, "id, year", "upload_timestamp_utc, request_id",
                          "requests", ", count(DISTINCT (iso_code3, sector)) > 1 AS sector_changed")


FAO_VALUE_REVISIONS_SQL = _fao_revisions_sql()
CW_VALUE_REVISIONS_SQL = _cw_revisions_sql()

FAO_RAW_PROFILE_SQL = """
SELECT domain_code, source_code, element_code, count(*) AS lines, count(DISTINCT file_name) AS files,
       count(DISTINCT area_code_m49) AS areas, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT unit) AS units,
       coalesce(domain_code = 'GT' AND source_code = 3050 AND element_code = 723113, false) AS kept
FROM fao_uploads GROUP BY domain_code, source_code, element_code
"""

CW_RAW_PROFILE_SQL = """
SELECT data_source, gas, count(*) AS records, count(DISTINCT id) AS series,
       count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE emissions IS NULL OR len(emissions) = 0) AS empty_lists,
       CAST(sum(coalesce(len(emissions), 0)) AS BIGINT) AS entries,
       CAST(sum(coalesce(len(list_filter(emissions, lambda e: e.value IS NULL)), 0)) AS BIGINT) AS null_values,
       CAST(sum(coalesce(len(list_filter(emissions, lambda e: e.year IS NULL)), 0)) AS BIGINT) AS null_years,
       coalesce(data_source = 'Climate Watch' AND gas = 'All GHG', false) AS kept
FROM cw_records GROUP BY data_source, gas
"""


def _top_positive_sql() -> str:
    from feedrecon.plans.models import DATASETS_COMPARISON_OVERVIEW_SQL
    return f"""
SELECT CAST(row_number() OVER (ORDER BY avg_relative_difference DESC, country_code) AS BIGINT) AS position,
       country_code, avg_relative_difference, total_difference, rank_by_relative_difference
FROM ({DATASETS_COMPARISON_OVERVIEW_SQL}) o WHERE avg_relative_difference > 0
ORDER BY avg_relative_difference DESC, country_code LIMIT 5
"""


TOP_POSITIVE_COUNTRIES_SQL = _top_positive_sql()
