"""Building-block jobs on the smallest tables: each against a composed result
or a brute-force version."""

import pytest
from builders import upload_lines
from jobs_helpers import feeds
from pyspark.sql import functions as F

from feedrecon import building_blocks as B
from feedrecon.operators.schema import aligned_subtract, conform, grouped_sum_zero
from feedrecon.sources.tables import FAO_DATA


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upserts_of_the_latest_batch_equal_the_full_load(spark, small):
    f = feeds(spark, small)
    assert rows(B.upsert_all_columns(spark, small)) == rows(f.fao_data)
    assert rows(B.upsert_some_columns(spark, small)) == rows(f.cw_data)


def test_sinks_leave_the_full_load(spark, small):
    f = feeds(spark, small)
    assert rows(B.create_if_absent(spark, small)) == rows(f.fao_data)
    assert rows(B.staging_replace(spark, small)) == rows(f.fao_data)


def test_outer_joins_reduce_to_left_and_inner(spark, small):
    agg = B.aggregate_join_back(spark, small)
    assert B.right_outer_join(spark, small).count() == agg.count()
    full = B.full_outer_join(spark, small)
    totals = B.dimension_join(spark, small).where(F.col("ipcc_category_level") == 1).count()
    assert full.count() == totals


def test_aligned_subtract_matches_waste_residual(spark, small):
    a = {(r["file_name"], r["area_code"], r["year"]): r["value"]
         for r in B.aligned_subtract_job(spark, small).collect()}
    b = {(r["file_name"], r["area_code"], r["year"]): r["value"]
         for r in B.residual_waste(spark, small).collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-6 for k in a)


def test_aligned_subtract_refuses_duplicate_parents(spark):
    children = spark.createDataFrame([(1, 5.0)], "k long, value double")
    parent = spark.createDataFrame([(1, 9.0), (1, 8.0)], "k long, value double")
    with pytest.raises(Exception):
        aligned_subtract(children, parent, ["k"]).collect()


def test_grouped_sum_zero(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 1.5), (None, 4.0)], "k long, value double")
    assert dict(map(tuple, grouped_sum_zero(df, ["k"]).collect())) == {1: 0.0, 2: 1.5}


def test_conform_requires_keys(spark):
    df = spark.createDataFrame([(None, 1, 2020, "kt", 1.0, None, None, None)], FAO_DATA)
    with pytest.raises(Exception):
        conform(df, FAO_DATA, required=["area_code"]).collect()


def test_union_by_name_fills_missing_columns(spark):
    df = upload_lines(spark, [(6508, 7273, 1.0), (6994, 723113, 2.0), (6821, 723113, 9.0)])
    from feedrecon.plans import fao
    prepared = fao.prepare_files(df)
    derived = fao.derive_hierarchy(prepared.accepted())
    assert {r["item_code"] for r in derived.collect()} == {4000001, 5000001}


def test_filtered_count_has_one_row_per_check(spark, small):
    out = B.filtered_count(spark, small).collect()
    assert len(out) == 7 and all(r["not_ok_statuses"] >= 0 for r in out)


def test_ranks_and_windows_agree_with_the_flagship(spark, small):
    f = feeds(spark, small)
    comp = f.models.datasets_comparison
    got = B.running_total_job(spark, small).select("country_code", "year", "running_total_difference")
    assert rows(got) == rows(comp.select("country_code", "year", "running_total_difference"))
    ranks = B.dense_rank_desc_job(spark, small).select("country_code", "rank_by_relative_difference")
    assert rows(ranks) == rows(f.models.datasets_comparison_overview.select(
        "country_code", "rank_by_relative_difference"))


def test_upsert_blocks_on_a_load_where_every_file_is_rejected(spark, data_dir):
    import os
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    f = feeds(spark, odd)
    assert rows(B.upsert_all_columns(spark, odd)) == rows(f.fao_data)
    assert rows(B.upsert_some_columns(spark, odd)) == rows(f.cw_data)
