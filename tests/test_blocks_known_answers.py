"""Single operators over small made-up tables with known answers."""

import os
import tempfile
from datetime import datetime

import pytest
from builders import records, requests, upload_lines

from feedrecon import building_blocks as B
from feedrecon.operators.quality import not_null_failures, relationship_failures
from feedrecon.sources.tables import SCHEMAS

T0 = datetime(2024, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def folder(spark):
    """One file with an area that the lookup lacks, and one request."""
    path = tempfile.mkdtemp(prefix="tables-")
    lines = upload_lines(spark, [
        (6821, 723113, 3000.0), (6994, 723113, 500.0), (6508, 7273, 10.0), (6825, 723113, 9000.0), (6819, 723113, 40.0),
        {"item_code": 7001, "element_code": 723113, "value": 2000.0, "unit": "Kt"},
        {"item_code": 7001, "element_code": 723113, "value": 7.0, "area_code_m49": 2, "unit": None},
        {"item_code": 7001, "element_code": 723113, "value": 1.0, "domain_code": "XX", "area_code_m49": 3}])
    wanted = records(spark, [
        {"id": 1, "sector": "Energy", "emissions": [(2020, 5.0)]}, {"id": 2, "sector": "Farms", "emissions": [(2020, 1.5)]},
        {"id": 3, "sector": "Total including LUCF", "unit": "Mt", "emissions": [(2020, 8.0)]}])
    tables = {
        "fao_uploads": lines, "cw_records": wanted, "cw_requests": requests(spark, [(1, T0, 2019, 2021)]),
        "countries": [(1, "CAN", "Canada")],
        "fao_items": [(6821, "Energy", "E", 1, None, None), (7001, "Farms", "A", 1, "F", 1), (6994, "Part", "E", 2, None, None)],
        "cw_sectors": [("Energy", "E", 1), ("Farms", "A", 1)], "fao_categories": [("F", "Farm gate", "A")],
        "ipcc_categories": [("E", "Energy"), ("A", "Agriculture")], "feed_calls": [], "feed_exchanges": []}
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name]) if isinstance(rows, list) else rows
        df.write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_scan_counts_rows_and_columns(spark, folder):
    counts = {r["table_name"]: (r["rows"], r["columns"]) for r in B.source_table_scan(spark, folder).collect()}
    assert counts["fao_uploads"] == (8, 19) and counts["countries"] == (1, 3) and counts["feed_calls"] == (0, 5)


def test_materialized_view_holds_the_comparison(spark, folder):
    expected = [("CAN", 2020, 6.5, 5.0)]
    assert found(B.materialize(spark, folder), "country_code", "year", "cw_value", "fao_value") == expected
    assert found(spark.table("datasets_comparison"), "country_code", "year", "cw_value", "fao_value") == expected


def test_projections_and_filters(spark, folder):
    projected = B.project_columns(spark, folder)
    assert "area" not in projected.columns and projected.count() == 7
    assert found(B.extract_by_key_pairs(spark, folder), "item_code", "element_code", "value") == [(6508, 7273, 10.0)]
    measured = B.measure_filter(spark, folder)
    assert "element_code" not in measured.columns and measured.count() == 6
    derived = found(B.assign_constants(spark, folder), "item_code", "value", "unit", "note")
    assert derived == [(4000001, 10.0, "kt", "Calculated entry"), (5000001, 2490.0, "kt", "Calculated entry")]
    assert found(B.level_filter_job(spark, folder), "area_code", "value") == [(1, 2000.0), (2, 7.0)]
    assert found(B.total_row_filter(spark, folder), "feed", "code", "value") == [("cw", "CAN", 8.0), ("fao", "1", 9000.0)]


def test_joins(spark, folder):
    assert found(B.snowflake_join(spark, folder), "area_code", "category_name") == [(1, "Farm gate"), (2, "Farm gate")]
    assert found(B.dimension_join(spark, folder), "id", "ipcc_category_code") == [(1, "E"), (2, "A")]
    areas = set(found(B.left_lookup_join(spark, folder), "area_code", "iso_alpha3_code"))
    assert areas == {(1, "CAN"), (2, None)}


def test_distinct_units_and_load_times(spark, folder):
    assert found(B.count_distinct(spark, folder), "table_name", "units") == [("cw_data", 2), ("fao_data", 2)]
    assert found(B.load_timestamp(spark, folder), "file_name", "upload_timestamp_utc", "instants") == [("f1.csv", T0, 1)]


def test_unions(spark, folder):
    assert found(B.union_all(spark, folder), "iso_alpha3_code", "value") == [("CAN", 2000.0), ("CAN", 3000.0), ("CAN", 40.0)]
    rows = found(B.union_by_name(spark, folder), "item_code", "value", "unit")
    assert (5000001, 2490.0, None) in rows and (6994, 500.0, "kt") in rows and len(rows) == 8


def test_differences(spark, folder):
    assert found(B.difference_job(spark, folder), "ipcc_category_code", "values_difference") == [("A", -0.5), ("E", 2.0)]
    assert found(B.abs_difference_job(spark, folder), "ipcc_category_code", "abs_difference") == [("A", 0.5), ("E", 2.0)]


def test_unit_check_finds_other_labels_and_none(spark, folder):
    assert found(B.expected_unit_check(spark, folder), "area_code_m49", "unit") == [(1, "Kt"), (2, None)]


def test_schema_checks_find_failing_rows(spark, folder):
    assert B.not_null_check(spark, folder).count() == 0 and B.relationship_check(spark, folder).count() == 0
    rows = spark.createDataFrame([("CAN", 1), (None, 2), ("XXX", 3)], "country_code string, year long")
    countries = spark.createDataFrame([("CAN",), (None,)], "iso_alpha3_code string")
    assert found(not_null_failures(rows, "country_code"), "year") == [(2,)]
    assert found(relationship_failures(rows, "country_code", countries, "iso_alpha3_code"), "year") == [(3,)]
