"""The megatonne feed's per-request transform: filter, flatten, range, rejection."""

from datetime import datetime

from builders import records, requests
from pyspark.sql import functions as F

from feedrecon.plans import cw

REQ = [(1, datetime(2024, 5, 1), 2019, 2021)]


def test_flatten_and_filter(spark):
    recs = records(spark, [
        {"id": 1, "emissions": [(2020, 1.5), (2021, 2.5)]},
        {"id": 2, "gas": "CO2"},
        {"id": 3, "data_source": "Other"},
    ])
    rows = cw.request_transform(recs, requests(spark, REQ)).orderBy("year").collect()
    assert [(r["id"], r["year"], r["value"]) for r in rows] == [(1, 2020, 1.5), (1, 2021, 2.5)]


def test_out_of_range_entries_are_dropped_and_counted(spark):
    recs = records(spark, [{"emissions": [(2018, 1.0), (2020, 2.0), (2022, 3.0)]}])
    reqs = requests(spark, REQ)
    assert [r["year"] for r in cw.request_transform(recs, reqs).collect()] == [2020]
    rep = cw.request_report(recs, reqs).collect()[0]
    assert (rep["out_of_range_entries"], rep["staged_rows"], rep["status"]) == (2, 1, "loaded")


def test_missing_bound_is_year_of_request(spark):
    recs = records(spark, [{"emissions": [(2023, 1.0), (2024, 2.0)]}])
    reqs = requests(spark, [(1, datetime(2024, 5, 1), None, None)])
    assert [r["year"] for r in cw.request_transform(recs, reqs).collect()] == [2024]
    rep = cw.request_report(recs, reqs).collect()[0]
    assert (rep["from_year"], rep["to_year"]) == (2024, 2024)


def test_empty_list_or_null_entry_rejects_request(spark):
    reqs = requests(spark, REQ)
    for bad in ({"emissions": []}, {"emissions": None}, {"emissions": [(2020, None)]},
                {"emissions": [(None, 1.0)]}, {"sector": None}):
        recs = records(spark, [{"id": 7}, dict(bad, id=8)])
        assert cw.request_transform(recs, reqs).count() == 0
        rep = cw.request_report(recs, reqs).collect()[0]
        assert (rep["status"], rep["reason"]) == ("rejected", "missing required field")


def test_exact_repeat_counts_once_but_changed_value_rejects(spark):
    reqs = requests(spark, REQ)
    same = records(spark, [{"id": 1}, {"id": 1}])
    assert cw.request_transform(same, reqs).count() == 1
    assert cw.request_report(same, reqs).collect()[0]["kept_records"] == 1
    changed = records(spark, [{"id": 1}, {"id": 1, "emissions": [(2020, 9.0)]}])
    rep = cw.request_report(changed, reqs).collect()[0]
    assert (rep["status"], rep["reason"]) == ("rejected", "repeated key")


def test_matched_rows_keep_area_and_sector(spark):
    reqs = requests(spark, [(1, datetime(2024, 1, 1), 2020, 2020), (2, datetime(2024, 2, 1), 2020, 2020)])
    recs = records(spark, [
        {"request_id": 1, "iso_code3": "CAN", "sector": "Energy", "emissions": [(2020, 5.0)]},
        {"request_id": 2, "iso_code3": "GIN", "sector": "Waste", "emissions": [(2020, 7.0)]},
    ])
    row = cw.cw_data(recs, reqs).collect()[0]
    assert (row["iso_code3"], row["sector"], row["value"]) == ("CAN", "Energy", 7.0)
    assert row["upload_timestamp_utc"] == datetime(2024, 2, 1)


def test_unicode_unit_is_kept(spark):
    recs = records(spark, [{"unit": "MtCO₂e"}])
    assert cw.request_transform(recs, requests(spark, REQ)).where(
        F.col("unit") == "MtCO₂e").count() == 1


def test_default_year_is_utc_in_any_session_zone(spark):
    from datetime import timezone
    recs = records(spark, [{"emissions": [(2023, 1.0), (2024, 2.0)]}])
    at = datetime(2023, 12, 31, 23, 30, tzinfo=timezone.utc)
    reqs = requests(spark, [(1, at, None, None)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert [r["year"] for r in cw.request_transform(recs, reqs).collect()] == [2023]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_load_report_counts_all_sources_in_one_grouping(spark):
    recs = records(spark, [{"request_id": 1, "emissions": [(2020, 1.0), (1999, 2.0)]}]).localCheckpoint()
    reqs = requests(spark, [(n, datetime(2024, 5, 1), 2020, 2020) for n in (1, 2)]).localCheckpoint()
    prepared = cw.prepare_requests(recs, reqs)
    prepared = cw.PreparedRequests(prepared.rows.localCheckpoint(), prepared.decisions.localCheckpoint())
    report = cw.request_report(recs, reqs, prepared, cw.staged_rows(prepared).localCheckpoint())
    # The ranges meet the records and the counts, and nothing else is joined.
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Join") == 2
    found = {r["request_id"]: (r["records"], r["kept_records"], r["staged_rows"], r["out_of_range_entries"]) for r in report.collect()}
    assert found == {1: (1, 1, 1, 1), 2: (0, 0, 0, 0)}
