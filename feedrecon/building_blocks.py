"""Jobs for the individual building blocks of the loads and models.

Each job applies one operator to the raw tables of a folder (or to what the
loads derive from them) and returns its result, so that every block can be
run, inspected and tested on real data at any scale. The composed jobs are in
``feedrecon.jobs``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.functions.scalars import (
    abs_difference,
    difference,
    round_half_away,
    safe_divide,
    to_megatonnes,
)
from feedrecon.jobs import Feeds, fresh_warehouse
from feedrecon.operators.filters import key_pair_predicate, level_filter, split_rows, stamp
from feedrecon.operators.quality import (
    check_rollup,
    count_not_ok,
    not_null_failures,
    relationship_failures,
    sum_parts,
)
from feedrecon.operators.reshape import flatten_series
from feedrecon.operators.schema import aligned_subtract, conform, grouped_sum_zero
from feedrecon.operators.upsert import merge_keep, merge_overwrite
from feedrecon.operators.windows import centered_moving_avg, dense_rank_desc, lag_delta, running_total
from feedrecon.plans import codes as C
from feedrecon.plans import cw, fao
from feedrecon.plans import checks as Q
from feedrecon.sources.tables import CW_DATA, FAO_DATA, SCHEMAS, Tables, read_table


# Sources and sinks.

def source_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw table read by name with its declared schema: rows and columns."""
    counts = [read_table(spark, folder, name).agg(F.count(F.lit(1)).cast("long").alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows",
                      F.lit(len(SCHEMAS[name].fields)).cast("long").alias("columns"))
              for name in SCHEMAS]
    return reduce(DataFrame.unionByName, counts)


def create_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The first load goes straight to a new fact table."""
    wh = fresh_warehouse(spark, "create_if_absent")
    wh.upsert("fao_data", Feeds(spark, folder).fao_data, fao.FACT_KEY, schema=FAO_DATA)
    return wh.read("fao_data", FAO_DATA)


def staging_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table holds the latest batch only: staging the earliest file
    and then every file leaves just the second batch."""
    feeds = Feeds(spark, folder)
    wh = fresh_warehouse(spark, "staging_replace")
    staged = feeds.fao_staged
    first = staged.where(F.col("file_name") == staged.agg(
        F.min_by("file_name", F.struct("upload_timestamp_utc", "file_name"))).first()[0])
    wh.replace("fao_data_staging", fao.collapse_to_facts(first))
    wh.replace("fao_data_staging", feeds.fao_data)
    return wh.read("fao_data_staging", FAO_DATA)


def _latest_and_rest(staged: DataFrame, order: list[str]):
    """Rows of the latest batch in ``order`` and the rest (one row is read back)."""
    last = staged.agg(F.max(F.struct(*order))).first()[0]
    if last is None:  # nothing was staged
        return staged.limit(0), staged
    is_last = reduce(lambda a, b: a & b, [F.col(c) == F.lit(last[c]) for c in order])
    return staged.where(is_last), staged.where(~is_last)


def upsert_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The latest upload file merged into the facts of all earlier files:
    matched keys take all five value columns, new keys are inserted."""
    staged = Feeds(spark, folder).fao_staged
    latest, earlier = _latest_and_rest(staged, ["upload_timestamp_utc", "file_name"])
    target = fao.collapse_to_facts(earlier)
    return merge_overwrite(target, latest.select(*FAO_DATA.fieldNames()), fao.FACT_KEY)


def upsert_some_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The latest request merged into the facts of all earlier requests: matched
    keys take unit, value and time but keep their stored area and sector."""
    staged = Feeds(spark, folder).cw_staged
    latest, earlier = _latest_and_rest(staged, ["upload_timestamp_utc", "request_id"])
    target = cw.collapse_to_facts(earlier)
    return merge_keep(target, latest.select(*CW_DATA.fieldNames()), cw.FACT_KEY, cw.KEPT_ON_MATCH)


def materialize(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship comparison stored as a table and exposed as a session view."""
    wh = fresh_warehouse(spark, "materialize")
    wh.replace("datasets_comparison", Feeds(spark, folder).models.datasets_comparison)
    wh.read("datasets_comparison").createOrReplaceTempView("datasets_comparison")
    return spark.table("datasets_comparison")


# Projections, filters and predicates.

def feed_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lines of the wanted dataset and source."""
    return fao.kept_lines(Tables(spark, folder).fao_uploads)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Kept upload lines without descriptive columns, under the fact table's names."""
    return fao.kept_lines(Tables(spark, folder).fao_uploads).select(
        F.col("area_code_m49").alias("area_code"), "item_code", "element_code", "year", "unit",
        "value", "flag", "note", F.col("uploaded_at").alias("upload_timestamp_utc"))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded facts conformed to the table schema, key columns required."""
    return conform(Feeds(spark, folder).fao_data, FAO_DATA, required=fao.FACT_KEY)


def extract_by_key_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the food-retail per-gas (item, element) pairs, split from the rest."""
    pairs = [(C.FOOD_RETAIL_ITEM, e) for e in C.FOOD_RETAIL_GAS_ELEMENTS]
    matched, _rest = split_rows(fao.kept_lines(Tables(spark, folder).fao_uploads),
                                key_pair_predicate(pairs, "item_code", "element_code"))
    return matched


def assign_constants(spark: SparkSession, folder: str) -> DataFrame:
    """Derived rows with their unit and note stamped on."""
    prepared = Feeds(spark, folder).fao_prepared
    return stamp(fao.derive_hierarchy(prepared.accepted()),
                 {"unit": C.DERIVED_UNIT, "note": C.DERIVED_NOTE})


def measure_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines of the CO2-equivalent measure, without the measure column."""
    lines = fao.kept_lines(Tables(spark, folder).fao_uploads)
    return lines.where(F.col("element_code") == C.CO2EQ_ELEMENT).drop("element_code")


def level_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows of level-1 agriculture and land-use items."""
    feeds = Feeds(spark, folder)
    rows = feeds.fao_data.join(feeds.tables.fao_items, "item_code")
    return level_filter(rows, "ipcc_category_level", 1, "ipcc_category_code",
                        [C.IPCC_AGRICULTURE, C.IPCC_LAND_USE])


def total_row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded grand-total rows of both feeds."""
    feeds = Feeds(spark, folder)
    cw_total = feeds.cw_data.where(F.col("sector") == C.CW_GRAND_TOTAL_SECTOR).select(
        F.lit("cw").alias("feed"), F.col("iso_code3").alias("code"), "year", "value")
    fao_total = feeds.fao_data.where(F.col("item_code") == C.GRAND_TOTAL_ITEM).select(
        F.lit("fao").alias("feed"), F.col("area_code").cast("string").alias("code"), "year", "value")
    return cw_total.unionByName(fao_total)


# Reshaping and derived rows.

def flatten_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept record's yearly entries as rows, before the range filter."""
    t = Tables(spark, folder)
    return flatten_series(cw.kept_records(t.cw_records), "emissions",
                          ["request_id", "id", "iso_code3", "sector", "unit"])


def _derived(spark: SparkSession, folder: str, item: int) -> DataFrame:
    return Feeds(spark, folder).fao_staged.where(F.col("item_code") == item)


def collapse_components(spark, folder):
    """Food retail's per-gas lines summed into one item per file, area and year."""
    return _derived(spark, folder, C.FOOD_RETAIL_GAS_ITEM)


def recode_item(spark, folder):
    """Food retail's F-gas line relabelled as its own item."""
    return _derived(spark, folder, C.FOOD_RETAIL_FGAS_ITEM)


def residual_energy(spark, folder):
    """Energy total minus its reported children, per file, area and year."""
    return _derived(spark, folder, C.ENERGY_RESIDUAL_ITEM)


def residual_industry(spark, folder):
    """Industrial-process total minus food retail's F-gas item."""
    return _derived(spark, folder, C.INDUSTRY_RESIDUAL_ITEM)


def residual_waste(spark, folder):
    """Waste total minus food waste disposal."""
    return _derived(spark, folder, C.WASTE_RESIDUAL_ITEM)


# Joins.

def dimension_join(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded megatonne rows with their sector's category (unmapped rows dropped)."""
    feeds = Feeds(spark, folder)
    return feeds.cw_data.join(feeds.tables.cw_sectors, "sector")


def snowflake_join(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded kilotonne rows to their item and on to the item's category."""
    feeds = Feeds(spark, folder)
    t = feeds.tables
    return (feeds.fao_data.join(t.fao_items.drop("item_name"), "item_code")
            .join(t.fao_categories, "fao_category_code"))


def cross_source_join(spark: SparkSession, folder: str) -> DataFrame:
    """Level-1 rows of both feeds matched on country, year and category."""
    return Feeds(spark, folder).models.stg_datasets_comparison_granular


def _cw_level_sums(spark, folder):
    feeds = Feeds(spark, folder)
    rows = feeds.cw_data.join(feeds.tables.cw_sectors, "sector")
    keys = ["iso_code3", "year", "ipcc_category_code"]
    totals = rows.where(F.col("ipcc_category_level") == 1).select(*keys, F.col("value").alias("total_value"))
    sums = sum_parts(rows.where(F.col("ipcc_category_level") == 2), keys)
    return totals, sums, keys


def aggregate_join_back(spark: SparkSession, folder: str) -> DataFrame:
    """Reported level-1 totals joined to the sum of their level-2 rows."""
    totals, sums, keys = _cw_level_sums(spark, folder)
    return totals.join(sums, keys)


def left_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded kilotonne rows with their three-letter code, unmapped areas kept."""
    feeds = Feeds(spark, folder)
    iso = feeds.tables.countries.select(F.col("m49_code").alias("area_code"), "iso_alpha3_code")
    return feeds.fao_data.join(iso, "area_code", "left")


def full_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Totals full-outer-joined to their parts, then parts without a total
    dropped: the optimizer turns it into a left join."""
    totals, sums, keys = _cw_level_sums(spark, folder)
    marked = totals.withColumn("_total_row", F.lit(True))
    return marked.join(sums, keys, "full").where(F.col("_total_row").isNotNull()).drop("_total_row")


def right_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Parts right-joined to totals, then rows without parts dropped: the
    optimizer turns it into an inner join."""
    totals, sums, keys = _cw_level_sums(spark, folder)
    marked = sums.withColumn("_parts_row", F.lit(True))
    return marked.join(totals, keys, "right").where(F.col("_parts_row").isNotNull()).drop("_parts_row")


def aligned_subtract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Waste total minus each food-waste row of the same file, area and year."""
    staged = Feeds(spark, folder).fao_staged
    keys = ["file_name", "area_code", "year"]
    children = staged.where(F.col("item_code") == C.WASTE_CHILD_ITEM).select(*keys, "value", "flag")
    parent = staged.where(F.col("item_code") == C.WASTE_TOTAL_ITEM).select(*keys, "value")
    return aligned_subtract(children, parent, keys)


# Aggregations.

def grouped_sum(spark, folder):
    """Matched values summed per country and year."""
    return Feeds(spark, folder).models.stg_datasets_comparison_aggregated


def grouped_sum_zero_job(spark: SparkSession, folder: str) -> DataFrame:
    """Food retail's per-gas lines summed per file, area and year; all missing gives 0."""
    lines = extract_by_key_pairs(spark, folder)
    return grouped_sum_zero(lines, ["file_name", "area_code_m49", "year"])


def grouped_sum_avg(spark: SparkSession, folder: str) -> DataFrame:
    """One sum and two means of the yearly differences per country."""
    return Feeds(spark, folder).models.datasets_comparison_overview.drop("rank_by_relative_difference")


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unit labels in each loaded fact table."""
    feeds = Feeds(spark, folder)
    return (feeds.fao_data.agg(F.count_distinct("unit").cast("long").alias("units"))
            .select(F.lit("fao_data").alias("table_name"), "units")
            .unionByName(feeds.cw_data.agg(F.count_distinct("unit").cast("long").alias("units"))
                         .select(F.lit("cw_data").alias("table_name"), "units")))


def filtered_count(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows of every roll-up check, one labelled row each, zeros included."""
    checks = Feeds(spark, folder).checks
    return reduce(DataFrame.unionByName,
                  [count_not_ok(checks[n], Q.summary_label(n)) for n in Q.ROLLUP_CHECKS])


# Windows.

def _comparison(spark, folder):
    return Feeds(spark, folder).models.stg_datasets_comparison_aggregated.withColumn(
        "values_difference", F.col("cw_value") - F.col("fao_value"))


def running_total_job(spark, folder):
    """Cumulative difference per country in year order."""
    return _comparison(spark, folder).withColumn(
        "running_total_difference", running_total("values_difference", ["country_code"], "year"))


def running_total_by_category(spark, folder):
    """Cumulative difference per country and category in year order."""
    return Feeds(spark, folder).models.datasets_comparison_granular


def centered_moving_avg_job(spark, folder):
    """Mean difference over two rows before to two rows after, per country."""
    return _comparison(spark, folder).withColumn(
        "ma5_values_difference", centered_moving_avg("values_difference", ["country_code"], "year"))


def lag_delta_job(spark, folder):
    """Each feed's change from the country's previous row."""
    return _comparison(spark, folder).withColumns({
        "cw_yoy_difference": lag_delta("cw_value", ["country_code"], "year"),
        "fao_yoy_difference": lag_delta("fao_value", ["country_code"], "year")})


def dense_rank_desc_job(spark, folder):
    """Countries ranked by mean relative difference, highest first, NULLs last."""
    over = Feeds(spark, folder).models.datasets_comparison_overview.drop("rank_by_relative_difference")
    return over.withColumn("rank_by_relative_difference", dense_rank_desc("avg_relative_difference"))


# Set operations.

def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Level-1 kilotonne rows stacked with the other-sources item (by position)."""
    feeds = Feeds(spark, folder)
    level1 = feeds.models.stg_fao_ipcc_level_1.select("iso_alpha3_code", "year", "value")
    iso = feeds.tables.countries.select(F.col("m49_code").alias("area_code"), "iso_alpha3_code")
    other = (feeds.fao_data.where(F.col("item_code") == C.OTHER_SOURCES_ITEM).join(iso, "area_code")
             .select("iso_alpha3_code", "year", "value"))
    return level1.union(other)


def union_all_labelled(spark, folder):
    """Eight one-row summaries stacked by name."""
    return Q.data_quality_master(Feeds(spark, folder).checks)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Reported lines and derived rows appended by name, missing columns NULL."""
    prepared = Feeds(spark, folder).fao_prepared
    reported = prepared.accepted().where(F.col("element_code") == C.CO2EQ_ELEMENT).select(
        "file_name", "area_code_m49", "item_code", "year", "unit", "value", "flag", "note")
    derived = fao.derive_hierarchy(prepared.accepted()).drop("uploaded_at")
    return reported.unionByName(derived, allowMissingColumns=True)


# Scalar functions, each over the matched pairs of the two feeds.

def _pairs(spark, folder):
    return Feeds(spark, folder).models.stg_datasets_comparison_granular


def difference_job(spark, folder):
    """CW minus FAO per matched pair (negative: the kilotonne feed is higher)."""
    return _pairs(spark, folder).withColumn("values_difference", difference("cw_value", "fao_value"))


def unit_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Level-1 kilotonne values and the same in megatonnes."""
    fao1 = Feeds(spark, folder).models.stg_fao_ipcc_level_1
    return fao1.withColumn("value_mt", to_megatonnes("value"))


def safe_divide_job(spark, folder):
    """Difference over the kilotonne feed's value; NULL on a zero or NULL divisor."""
    pairs = _pairs(spark, folder)
    return pairs.withColumn("ratio", safe_divide(F.col("cw_value") - F.col("fao_value"), F.col("fao_value")))


def round_places(spark, folder):
    """The ratio rounded to 4 places, halves away from zero."""
    return safe_divide_job(spark, folder).withColumn("ratio_4", round_half_away("ratio", 4))


def abs_difference_job(spark, folder):
    """Size of the gap per matched pair."""
    return _pairs(spark, folder).withColumn("abs_difference", abs_difference("cw_value", "fao_value"))


def status_flag_job(spark, folder):
    """'OK' where the level-1 total and the sum of its level-2 sectors agree within 0.02."""
    totals, sums, keys = _cw_level_sums(spark, folder)
    return check_rollup(totals, sums, keys)


def load_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """One load instant per accepted file: the staged rows' timestamps."""
    return Feeds(spark, folder).fao_staged.groupBy("file_name").agg(
        F.min("upload_timestamp_utc").alias("upload_timestamp_utc"),
        F.count_distinct("upload_timestamp_utc").cast("long").alias("instants"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def default_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's effective year range (a missing bound is the request's year)."""
    return cw.request_ranges(Tables(spark, folder).cw_requests)


# Checks during load and on the comparison tables.

def expected_unit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Kept upload lines whose unit is not exactly 'kt' (NULL included)."""
    lines = fao.kept_lines(Tables(spark, folder).fao_uploads)
    return lines.where(~F.col("unit").eqNullSafe(F.lit(C.EXPECTED_FAO_UNIT)))


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison rows with a NULL country code or year."""
    comp = Feeds(spark, folder).models.datasets_comparison
    return not_null_failures(comp, "country_code").unionByName(not_null_failures(comp, "year"))


def relationship_check(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison rows whose country code the country lookup lacks."""
    feeds = Feeds(spark, folder)
    return relationship_failures(feeds.models.datasets_comparison, "country_code",
                                 feeds.tables.countries, "iso_alpha3_code")

