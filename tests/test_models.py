"""Comparison models on a small hand-made series."""

import math

from pyspark.sql import functions as F

from feedrecon.plans import models as M

# CAN has no 2018 row; NPL's kilotonne figure is 0.
AGG = [("CAN", 2016, 12.0, 10.0), ("CAN", 2017, 9.0, 12.0), ("CAN", 2019, 16.0, 12.0),
       ("CAN", 2020, 21.0, 16.0), ("GIN", 2020, 1.0, 2.0), ("NPL", 2020, 3.0, 0.0)]
SCHEMA = "country_code string, year long, cw_value double, fao_value double"


def test_comparison_columns(spark):
    rows = M.datasets_comparison(spark.createDataFrame(AGG, SCHEMA)).orderBy("country_code", "year")
    got = [tuple(r)[4:] for r in rows.collect()]
    expected = [(2.0, 0.2, 2.0, 1.0, None, None), (-3.0, -0.25, -1.0, 2.0, -3.0, 2.0),
                (4.0, 0.3333, 3.0, 2.0, 7.0, 0.0), (5.0, 0.3125, 8.0, 2.0, 5.0, 4.0),
                (-1.0, -0.5, -1.0, -1.0, None, None), (3.0, None, 3.0, 3.0, None, None)]
    assert got == expected


def test_overview_and_ranks(spark):
    comp = M.datasets_comparison(spark.createDataFrame(AGG, SCHEMA))
    over = {r["country_code"]: r for r in M.datasets_comparison_overview(comp).collect()}
    assert over["CAN"]["total_difference"] == 8.0 and over["CAN"]["avg_difference"] == 2.0
    assert math.isclose(over["CAN"]["avg_relative_difference"], 0.14895)
    assert over["NPL"]["avg_relative_difference"] is None
    assert [over[c]["rank_by_relative_difference"] for c in ("CAN", "GIN", "NPL")] == [1, 2, 3]
    # A copy of GIN ties at rank 2 and leaves NPL at 3.
    twin = spark.createDataFrame(AGG + [("GUY", 2020, 1.0, 2.0)], SCHEMA)
    ranks = {r["country_code"]: r["rank_by_relative_difference"]
             for r in M.datasets_comparison_overview(M.datasets_comparison(twin)).collect()}
    assert (ranks["GIN"], ranks["GUY"], ranks["NPL"]) == (2, 2, 3)


def test_last_running_total_equals_total_difference(spark, data_dir):
    from jobs_helpers import feeds
    f = feeds(spark, f"{data_dir}/sf0.001")
    comp, over = f.models.datasets_comparison, f.models.datasets_comparison_overview
    last = (comp.groupBy("country_code").agg(F.max_by("running_total_difference", "year").alias("last"))
            .join(over, "country_code"))
    bad = last.where(~F.abs(F.col("last") - F.col("total_difference")).between(0, 1e-6)
                     & ~(F.col("last").isNull() & F.col("total_difference").isNull()))
    assert last.count() > 0 and bad.count() == 0


def test_granular_pairs_multiply(spark):
    cw = spark.createDataFrame([("CAN", 2020, "E", 1.0), ("CAN", 2020, "E", 2.0)],
                               "iso_code3 string, year long, ipcc_category_code string, value double")
    fao = spark.createDataFrame([("CAN", 2020, "E", 1000.0), ("CAN", 2020, "E", None)],
                                "iso_alpha3_code string, year long, ipcc_category_code string, value double")
    gran = M.stg_datasets_comparison_granular(cw, fao)
    assert gran.count() == 4
    agg = M.stg_datasets_comparison_aggregated(gran).collect()[0]
    assert (agg["cw_value"], agg["fao_value"]) == (6.0, 2.0)
    running = M.datasets_comparison_granular(gran).select("running_total").distinct().collect()
    assert [r[0] for r in running] == [1.0]  # non-null differences of all four pairs of the year


def test_plan_shape(spark, data_dir):
    from jobs_helpers import feeds
    comp = feeds(spark, f"{data_dir}/sf0.001").models.datasets_comparison
    plan = comp._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window") >= 1
    optimized = comp._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Window [") == 1  # one window node for all trend columns
    assert "PythonUDF" not in optimized and "BatchEvalPython" not in plan
