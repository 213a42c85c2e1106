"""Build the whole warehouse as named relations, one schema per layer.

``raw`` holds the loaded facts and the lookups, ``stg`` and ``core`` the comparison
models, all stored as tables. The checks in ``data_quality`` are views: they are
computed when read, and so always speak of the tables as they stand.

A build first writes all its tables to a folder of its own, and only then gives them
their names. One that stops halfway leaves the previous warehouse in place.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.plans import checks as Q
from feedrecon.plans.build import build_all
from feedrecon.plans.models import Inputs
from feedrecon.sinks.catalog import create_schemas, publish_table, publish_view, with_relations
from feedrecon.sinks.warehouse import Warehouse

# Relations of the raw layer, and the input that each one holds.
RAW = {"fao_data": "fao_data", "cw_data": "cw_data", "country_dim": "countries", "fao_item_dim": "fao_items",
       "cw_sector_dim": "cw_sectors", "fao_category_dim": "fao_categories", "ipcc_category_dim": "ipcc_categories"}
TABLES = {
    "raw": list(RAW),
    "stg": ["stg_cw_ipcc_level_1", "stg_fao_ipcc_level_1", "stg_datasets_comparison_granular",
            "stg_datasets_comparison_aggregated"],
    "core": ["datasets_comparison", "datasets_comparison_granular", "datasets_comparison_overview"],
}
CHECKS = "data_quality"
CHECK_SQL = {
    "cw_ipcc_test_1": Q.CW_IPCC_TEST_1_SQL, "cw_ipcc_test_2": Q.CW_IPCC_TEST_2_SQL,
    "fao_ipcc_test_1": Q.FAO_IPCC_TEST_1_SQL, "fao_ipcc_test_1_2": Q.FAO_IPCC_TEST_1_2_SQL,
    "fao_ipcc_test_2": Q.FAO_IPCC_TEST_2_SQL, "fao_fao_test_1": Q.FAO_FAO_TEST_1_SQL,
    "fao_fao_test_2": Q.FAO_FAO_TEST_2_SQL, "cw_source_unit_test": Q.CW_SOURCE_UNIT_TEST_SQL,
    "fao_source_unit_test": Q.FAO_SOURCE_UNIT_TEST_SQL,
}
SUMMARY = "data_quality_master"


def check_views(prefix: str = "") -> dict[str, str]:
    """The query of every check view, over the tables of the raw layer."""
    def over_tables(sql: str) -> str:
        read = {of: f"SELECT * FROM {prefix}raw.{name}" for name, of in RAW.items() if re.search(rf"\b{of}\b", sql)}
        return with_relations(sql, read)

    summary = " UNION ALL ".join(
        f"SELECT '{Q.summary_label(name)}' AS test_name, count_if(status = 'NOT OK') AS not_ok_statuses "
        f"FROM {prefix}{CHECKS}.{name}" for name in Q.SUMMARY_CHECKS)
    return {**{name: over_tables(sql) for name, sql in CHECK_SQL.items()}, SUMMARY: summary}


def build_layers(wh: Warehouse, inputs: Inputs, prefix: str = "") -> DataFrame:
    """Write and name all relations; returns (layer, relation, kind, row_count) of each.

    ``wh`` is a warehouse in a new folder. ``prefix`` starts the name of every schema,
    so that several warehouses can stand in one catalog. Each build replaces the one
    before it under the same names.
    """
    spark = wh.spark
    for name, of in RAW.items():
        wh.replace(name, getattr(inputs, of))
    build_all(wh, Inputs(**{of: wh.read(name) for name, of in RAW.items()}))

    create_schemas(spark, [f"{prefix}{layer}" for layer in (*TABLES, CHECKS)])
    relations = []
    for layer, names in TABLES.items():
        for name in names:
            publish_table(spark, f"{prefix}{layer}.{name}", wh.path(name))
            relations.append((layer, name, "table"))
    for name, sql in check_views(prefix).items():
        publish_view(spark, f"{prefix}{CHECKS}.{name}", sql)
        relations.append((CHECKS, name, "view"))
    return reduce(DataFrame.unionByName, [
        spark.table(f"{prefix}{layer}.{name}").agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count")
        for layer, name, kind in relations])
