"""The kilotonne feed's per-file transform: filters, derived rows, rejection."""

from datetime import datetime
from functools import reduce

import pytest
from builders import upload_lines
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.plans import fao

# One area and year: per-gas food retail lines, an F-gas line, the reported
# food retail total, an energy child in two elements, and the three totals.
G1 = [(6508, 7273, 10.0), (6508, 724413, 2.0), (6508, 724313, 1.0), (6508, 717815, 4.0),
      (6508, 723113, 17.0), (6994, 7273, 999.0), (6994, 723113, 7.0), (6821, 723113, 100.0),
      (6817, 723113, 30.0), (6991, 723113, 5.0), (6818, 723113, 9.0)]


def staged(spark, lines, **kw):
    rows = fao.file_transform(upload_lines(spark, lines, **kw)).collect()
    return {r["item_code"]: r for r in rows}


def test_golden_transform(spark):
    out = staged(spark, G1)
    assert sorted(out) == [6508, 6817, 6818, 6821, 6991, 6994,
                           4000001, 4000002, 5000001, 5000002, 5000003]
    assert (out[4000001]["value"], out[4000001]["flag"]) == (13.0, None)
    assert (out[4000002]["value"], out[4000002]["flag"]) == (4.0, "E")
    assert (out[5000001]["value"], out[5000001]["flag"]) == (80.0, None)
    assert (out[5000002]["value"], out[5000002]["flag"]) == (26.0, "E")
    assert (out[5000003]["value"], out[5000003]["flag"]) == (4.0, "E")
    for code in (4000001, 4000002, 5000001, 5000002, 5000003):
        assert out[code]["unit"] == "kt" and out[code]["note"] == "Calculated entry"
    assert out[6994]["value"] == 7.0  # the other element is dropped, not summed


def test_missing_parent_gives_null_residual(spark):
    out = staged(spark, [x for x in G1 if x[0] != 6821])
    assert out[5000001]["value"] is None


def test_negative_residual_is_kept(spark):
    out = staged(spark, [x if x[0] != 6821 else (6821, 723113, 15.0) for x in G1])
    assert out[5000001]["value"] == -5.0


def test_no_child_means_no_residual(spark):
    out = staged(spark, [x for x in G1 if x[0] != 6991])
    assert 5000003 not in out


def test_null_child_gives_null_residual(spark):
    out = staged(spark, [x if x[0] != 6991 else (6991, 723113, None) for x in G1])
    assert out[5000003]["value"] is None


def test_all_null_gas_lines_sum_to_zero(spark):
    lines = [(i, e, None) if (i, e) in {(6508, 7273), (6508, 724413), (6508, 724313)} else (i, e, v)
             for i, e, v in G1]
    out = staged(spark, lines)
    assert out[4000001]["value"] == 0.0
    assert out[5000001]["value"] == 93.0


def test_other_domains_and_sources_are_ignored(spark):
    decoys = [{"item_code": 6821, "element_code": 723113, "value": 1.0, "domain_code": "XX"},
              {"item_code": 6821, "element_code": 723113, "value": 1.0, "source_code": 1}]
    out = staged(spark, G1 + decoys)
    assert out[6821]["value"] == 100.0


def test_exact_repeats_count_once(spark):
    out = staged(spark, G1 + [G1[0], G1[7]])
    assert out[4000001]["value"] == 13.0 and out[6821]["value"] == 100.0


def test_conflicting_key_rejects_file(spark):
    df = upload_lines(spark, G1 + [(6821, 723113, 101.0)])
    assert fao.file_transform(df).count() == 0
    report = fao.upload_report(df).collect()[0]
    assert (report["status"], report["reason"], report["staged_rows"]) == ("rejected", "repeated key", 0)


def test_missing_key_field_rejects_file_and_reason_wins(spark):
    df = upload_lines(spark, G1 + [(6821, 723113, 101.0), {"item_code": 6994, "element_code": 723113,
                                                           "value": 1.0, "year": None}])
    report = fao.upload_report(df).collect()[0]
    assert (report["status"], report["reason"]) == ("rejected", "missing required field")


def test_report_counts(spark):
    odd_units = [{"item_code": 7501, "element_code": 723113, "value": 1.0, "unit": "Kt"},
                 {"item_code": 7502, "element_code": 723113, "value": 1.0, "unit": None}]
    df = upload_lines(spark, G1 + [G1[0]] + odd_units
                      + [{"item_code": 1, "element_code": 1, "value": 1.0, "domain_code": "QQ"}])
    r = fao.upload_report(df).collect()[0]
    assert (r["lines"], r["kept_lines"], r["non_kt_lines"]) == (15, 13, 2)
    assert r["status"] == "loaded" and r["staged_rows"] == 8 + 5


def test_files_are_derived_separately_and_latest_wins(spark):
    early = upload_lines(spark, G1, file_name="a.csv", uploaded_at=datetime(2024, 1, 1))
    late = upload_lines(spark, [(6821, 723113, 50.0), (6994, 723113, 7.0)], file_name="b.csv",
                        uploaded_at=datetime(2023, 1, 1))
    facts = {r["item_code"]: r for r in fao.fao_data(early.unionByName(late)).collect()}
    # b.csv was uploaded first, so a.csv's rows win although its name sorts first.
    assert facts[6821]["value"] == 100.0 and facts[5000001]["value"] == 80.0
    staged_b = fao.file_transform(late).where(F.col("item_code") == 5000001).collect()
    assert staged_b[0]["value"] == 43.0  # computed from b.csv's lines alone


@pytest.mark.parametrize("seed", [1, 2])
def test_line_order_does_not_matter(spark, seed):
    import random
    lines = list(G1)
    random.Random(seed).shuffle(lines)
    a = sorted(map(tuple, fao.file_transform(upload_lines(spark, G1)).collect()), key=repr)
    b = sorted(map(tuple, fao.file_transform(upload_lines(spark, lines).repartition(3)).collect()), key=repr)
    assert a == b


def test_residual_law_on_real_files(spark, data_dir):
    from feedrecon.sources.tables import Tables
    staged_rows = fao.file_transform(Tables(spark, f"{data_dir}/sf0.001").fao_uploads)
    keys = ["file_name", "area_code", "year"]
    children = (1, 2, 3)
    energy = staged_rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("item_code") == 6821, F.col("value"))).alias("total"),
        F.sum(F.when(F.col("item_code") == 5000001, F.col("value"))).alias("residual"),
        F.sum(F.when(F.col("item_code").isin(6994, 6504, 6997, 6999, 6510, 6507, 6506, 6505, 6815,
                                             4000001), F.coalesce("value", F.lit(0.0)))).alias("parts"),
    ).where(F.col("total").isNotNull() & F.col("residual").isNotNull())
    bad = energy.where(F.abs(F.col("residual") + F.col("parts") - F.col("total")) > 1e-6).count()
    assert energy.count() > 0 and bad == 0 and children


def _store_in(spark, folder):
    from feedrecon.sinks import Warehouse
    wh = Warehouse(spark, str(folder))

    def store(name, df):
        wh.replace(name, df)
        return wh.read(name, df.schema)
    return store


def test_backlog_compares_only_suspect_lines_and_judges_alike(spark, tmp_path):
    store = _store_in(spark, tmp_path)
    line = lambda year, value=1.0, **other: {"item_code": 6821, "element_code": 723113, "year": year, "value": value, **other}
    years = [line(y) for y in (-1, 0, 63, 64, 1999, 2020)]
    files = {"plain.csv": years, "copied.csv": years + years[:2], "unlike.csv": years + [line(64, 2.0)],
             "noted.csv": years + [line(1999, note="other")], "gap.csv": years + [line(None)],
             "no_element.csv": [line(2020, element_code=None), line(2020, 3.0, element_code=None)]}
    uploads = reduce(DataFrame.unionByName, [upload_lines(spark, lines, file_name=name) for name, lines in files.items()])
    rows = lambda df: sorted(map(repr, df.select(*sorted(df.columns)).collect()))
    single, backlog = fao.prepare_files(uploads), fao.prepare_files(uploads, store)
    assert rows(backlog.lines) == rows(single.lines) and rows(backlog.decisions) == rows(single.decisions)
    assert {r["file_name"] for r in backlog.decisions.where("status = 'loaded'").collect()} == {"plain.csv", "copied.csv"}
    assert rows(fao.staged_rows(backlog)) == rows(fao.staged_rows(single))
    # Nothing of a file without repeats is stored or compared.
    assert "plain.csv" not in {r["file_name"] for r in backlog.suspects.collect()}


def test_many_suspect_series_do_not_shuffle_all_lines(spark, tmp_path):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")  # any table is too large for the optimizer to broadcast by itself
    try:
        prepared = fao.prepare_files(upload_lines(spark, G1 + G1[:2]), _store_in(spark, tmp_path))
        plan = prepared.lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set(limit, before)


def test_series_that_share_a_number_change_no_result(spark, tmp_path, monkeypatch):
    other = upload_lines(spark, G1 + G1[:2], file_name="copied.csv")
    faulty = upload_lines(spark, [(6821, 723113, 1.0), (6821, 723113, 2.0)], file_name="faulty.csv")
    uploads = upload_lines(spark, G1, file_name="plain.csv").union(other).union(faulty)
    rows = lambda df: sorted(map(repr, df.select(*sorted(df.columns)).collect()))
    single = fao.prepare_files(uploads)
    monkeypatch.setattr(fao, "_series", lambda: F.lit(1).cast("long"))
    backlog = fao.prepare_files(uploads, _store_in(spark, tmp_path))
    assert rows(backlog.lines) == rows(single.lines) and rows(backlog.decisions) == rows(single.decisions)


def test_load_report_counts_all_sources_in_one_grouping(spark):
    same_name = upload_lines(spark, [(6821, 723113, 5.0)], file_name="a.csv", uploaded_at=datetime(2025, 1, 1))
    uploads = upload_lines(spark, [(6821, 723113, 1.0), (6815, 723113, 2.0)], file_name="a.csv").union(same_name).localCheckpoint()
    prepared = fao.prepare_files(uploads)
    prepared = fao.PreparedFiles(prepared.lines.localCheckpoint(), prepared.decisions.localCheckpoint(), prepared.suspects)
    report = fao.upload_report(uploads, prepared, fao.staged_rows(prepared).localCheckpoint())
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
    # Rows are staged by name, whenever the file was uploaded.
    staged = fao.staged_rows(prepared).count()
    assert sorted((r["lines"], r["kept_lines"], r["staged_rows"]) for r in report.collect()) == [(1, 1, staged), (2, 2, staged)]
