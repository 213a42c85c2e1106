"""Combined feeds, quarantine, replays and failure origins against their reference SQL and small made-up loads."""

import os
from datetime import datetime, timedelta

import oracle
import pytest
from builders import T0, records, requests, upload_lines

from feedrecon import jobs
from feedrecon.plans import combined, cw, fao, origins, quarantine, replay
from feedrecon.plans.models import over_raw_tables
from feedrecon.session import shared_dir
from feedrecon.sinks import Warehouse
from feedrecon.sources import SCHEMAS

CO2EQ = 723113


def folders(data_dir):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    return [p for p in (os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd"), odd) if os.path.isdir(p)]


@pytest.mark.parametrize("name, sql", [
    ("combined_emissions", over_raw_tables(combined.COMBINED_EMISSIONS_SQL)),
    ("load_quarantine", quarantine.LOAD_QUARANTINE_SQL),
    ("load_order_replay", over_raw_tables(replay.LOAD_ORDER_REPLAY_SQL)),
    ("rollup_failure_origins", origins.ROLLUP_FAILURE_ORIGINS_SQL)])
def test_jobs_match_reference_sql(spark, data_dir, name, sql):
    for folder in dict.fromkeys(folders(data_dir)):
        only_spark, only_sql, n_spark, n_sql = oracle.diff(getattr(jobs, name)(spark, folder), oracle.duck(folder), sql)
        assert (only_spark, only_sql) == ([], []) and n_spark == n_sql, folder


def test_origin_is_the_last_unbroken_failure(spark):
    """A total that fails, is mended, fails again and goes on failing under later files."""
    items = spark.createDataFrame([(1, "Total", "X", 1, None, None), (2, "Part", "X", 2, None, None),
                                   (3, "Other part", "X", 2, None, None)], SCHEMAS["fao_items"])
    categories = spark.createDataFrame([("X", "Category")], SCHEMAS["ipcc_categories"])
    countries = spark.createDataFrame([], SCHEMAS["countries"])
    loads = [[(1, CO2EQ, 10.0)], [(2, CO2EQ, 10.0)], [(2, CO2EQ, 7.0)], [(1, CO2EQ, 11.0)], [(9, CO2EQ, 5.0)]]
    uploads = spark.createDataFrame([], SCHEMAS["fao_uploads"])
    for n, lines in enumerate(loads):
        uploads = uploads.union(upload_lines(spark, lines, f"f{n}", T0 + timedelta(days=n)))
    found = origins.rollup_failure_origins(fao.file_transform(uploads), items, categories, countries).collect()
    assert [tuple(r) for r in found] == [(1, None, 2020, "X", 1, 4.0, "f2", T0 + timedelta(days=2), 1)]


def test_replay_reports_rejected_loads_and_no_differences(spark):
    uploads = upload_lines(spark, [(1, CO2EQ, 1.0)], "a").union(upload_lines(spark, [(1, CO2EQ, 2.0)], "b")).union(
        upload_lines(spark, [(1, CO2EQ, 3.0), (None, CO2EQ, 3.0)], "c", datetime(2025, 1, 1)))
    asked = requests(spark, [(n, T0 + timedelta(days=n), 2020, 2020) for n in range(4)])
    found = records(spark, [{"request_id": n, "sector": f"s{n}", "emissions": [(2020, float(n))]} for n in range(4)])
    wh = Warehouse(spark, shared_dir(spark, "replay_test"))
    rows = replay.load_order_replay(wh, fao.prepare_files(uploads), cw.prepare_requests(found, asked)).collect()
    assert sorted((r["table_name"], r["sector"], r["value"]) for r in rows) == [("cw_data", "s0", 3.0), ("fao_data", None, 2.0)]
    assert wh.read("replay_differences").count() == 0
    assert [r["load"] for r in wh.read("replay_rejected").collect()] == ["c"]
