"""Upserts: pure transforms, ordered application and the parquet warehouse."""

import os
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from feedrecon.operators.upsert import first_and_latest_per_key, merge_keep, merge_overwrite
from feedrecon.session import shared_dir
from feedrecon.sinks.warehouse import Warehouse
from feedrecon.sources.tables import CW_DATA, FAO_DATA

OLD, NEW = datetime(2024, 1, 1), datetime(2024, 2, 1)


def cw_rows(spark, rows):
    return spark.createDataFrame(rows, CW_DATA)


def test_merge_keep_golden(spark):
    target = cw_rows(spark, [(1, "CAN", "Energy", "Mt", 2019, 5.0, OLD),
                             (1, "CAN", "Energy", "Mt", 2020, 6.0, OLD)])
    batch = cw_rows(spark, [(1, "GIN", "Waste", "Mt", 2020, 7.0, NEW),
                            (2, "NPL", "Waste", "Mt", 2020, 1.0, NEW)])
    out = {(r["id"], r["year"]): r for r in merge_keep(target, batch, ["id", "year"],
                                                       ["iso_code3", "sector"]).collect()}
    assert tuple(out[(1, 2019)])[1:] == ("CAN", "Energy", "Mt", 2019, 5.0, OLD)
    assert tuple(out[(1, 2020)])[1:] == ("CAN", "Energy", "Mt", 2020, 7.0, NEW)
    assert tuple(out[(2, 2020)])[1:] == ("NPL", "Waste", "Mt", 2020, 1.0, NEW)


def test_merge_overwrite_takes_nulls(spark):
    target = spark.createDataFrame([(1, 10, 2020, "kt", 5.0, "E", None, OLD)], FAO_DATA)
    batch = spark.createDataFrame([(1, 10, 2020, "kt", None, None, None, NEW)], FAO_DATA)
    row = merge_overwrite(target, batch, ["area_code", "item_code", "year"]).collect()
    assert len(row) == 1 and row[0]["value"] is None and row[0]["flag"] is None


batches_strategy = st.lists(
    st.lists(st.tuples(st.integers(1, 3), st.integers(2019, 2021), st.sampled_from(["A", "B"]),
                       st.floats(-5, 5, allow_nan=False)), min_size=1, max_size=6,
             unique_by=lambda t: (t[0], t[1])),
    min_size=1, max_size=4)


@settings(max_examples=12, deadline=None)
@given(batches_strategy)
def test_ordered_batches_equal_one_aggregation(spark, batches):
    """Applying batches one by one with merge_keep equals first/latest per key."""
    staged, table = [], None
    for n, batch in enumerate(batches):
        ts = datetime(2024, 1, n + 1)
        rows = [(i, area, "S", "Mt", y, v, ts) for i, y, area, v in batch]
        staged += [(n,) + r for r in rows]
        df = cw_rows(spark, rows)
        table = df if table is None else merge_keep(table, df, ["id", "year"], ["iso_code3", "sector"])
    expected = sorted(map(tuple, table.collect()), key=repr)
    all_rows = spark.createDataFrame(staged, "request_id long, " + CW_DATA.simpleString()[7:-1])
    got = first_and_latest_per_key(all_rows, ["id", "year"], ["upload_timestamp_utc", "request_id"],
                                   ["iso_code3", "sector"], ["unit", "value", "upload_timestamp_utc"])
    assert sorted(map(tuple, got.select(*CW_DATA.fieldNames()).collect()), key=repr) == expected


def test_warehouse_upsert_keeps_other_years_and_is_idempotent(spark):
    wh = Warehouse(spark, shared_dir(spark, "test_upsert"))
    keys = ["area_code", "item_code", "year"]
    first = spark.createDataFrame([(1, 10, 2000, "kt", 1.0, None, None, OLD),
                                   (1, 10, 2001, "kt", 2.0, None, None, OLD),
                                   (2, 10, 2000, "kt", 3.0, None, None, OLD)], FAO_DATA)
    second = spark.createDataFrame([(1, 10, 2000, "kt", 9.0, None, None, NEW),
                                    (3, 10, 2000, "kt", 4.0, None, None, NEW)], FAO_DATA)
    assert wh.upsert("t", first, keys, schema=FAO_DATA) == "created"
    assert wh.upsert("t", second, keys, schema=FAO_DATA) == "merged"
    once = sorted(map(tuple, wh.read("t", FAO_DATA).collect()), key=repr)
    wh.upsert("t", second, keys, schema=FAO_DATA)
    again = sorted(map(tuple, wh.read("t", FAO_DATA).collect()), key=repr)
    assert once == again
    assert [(r[0], r[2], r[4]) for r in once] == [(1, 2000, 9.0), (1, 2001, 2.0), (2, 2000, 3.0),
                                                  (3, 2000, 4.0)]
    assert not os.listdir(os.path.join(wh.root, "_merge", "t"))


def test_an_unfinished_publish_is_completed_first(spark):
    wh = Warehouse(spark, shared_dir(spark, "test_recover"))
    keys = ["area_code", "item_code", "year"]
    row = lambda area, year, value: (area, 10, year, "kt", value, None, None, OLD)
    wh.upsert("t", spark.createDataFrame([row(1, 2000, 1.0)], FAO_DATA), keys, schema=FAO_DATA)
    # As if a job had merged 2001 whole and stopped after its old partition was removed.
    spark.createDataFrame([row(1, 2001, 2.0), row(2, 2001, 3.0)], FAO_DATA).write.partitionBy("year").parquet(
        wh.path("_merge/t/earlier"))
    for _ in range(2):
        wh.upsert("t", spark.createDataFrame([row(2, 2001, 9.0)], FAO_DATA), keys, schema=FAO_DATA)
        found = sorted((r[0], r[2], r[4]) for r in wh.read("t", FAO_DATA).collect())
        assert found == [(1, 2000, 1.0), (1, 2001, 2.0), (2, 2001, 9.0)]


def test_tables_are_written_in_order_and_in_few_files(spark):
    wh = Warehouse(spark, shared_dir(spark, "test_layout"))
    rows = [(area, item, year, "kt", 1.0, None, None, OLD) for area in range(40) for item in range(5) for year in (1, 2)]
    df = spark.createDataFrame(rows, FAO_DATA).repartition(8)
    wh.upsert("t", df, ["area_code", "item_code", "year"], schema=FAO_DATA)
    for year in (1, 2):
        files = [f for f in os.listdir(wh.path(f"t/year={year}")) if f.endswith(".parquet")]
        assert len(files) < 8
        for f in files:
            keys = [tuple(r) for r in spark.read.parquet(wh.path(f"t/year={year}/{f}")).select("area_code", "item_code").collect()]
            assert keys == sorted(keys)
