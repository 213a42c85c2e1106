"""Roll-up status rules and unit checks."""

from pyspark.sql import functions as F

from feedrecon.operators.quality import check_rollup, single_value_check


def statuses(spark, cases, how):
    totals = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases) if t != "absent"],
                                   "k long, total_value double")
    sums = spark.createDataFrame([(i, s) for i, (_, s) in enumerate(cases) if s != "absent"],
                                 "k long, summarized_value double")
    return {r["k"]: (r["values_difference"], r["status"])
            for r in check_rollup(totals, sums, ["k"], how=how).collect()}


CASES = [(10.0, 10.024), (10.0, 9.974), (None, 10.0), (10.0, "absent"), ("absent", 10.0)]


def test_left_rollup(spark):
    got = statuses(spark, CASES, "left")
    assert got[0] == (-0.02, "OK") and got[1] == (0.03, "NOT OK")
    assert got[2] == (None, "NOT OK") and got[3] == (None, "NOT OK") and 4 not in got


def test_inner_rollup(spark):
    got = statuses(spark, CASES, "inner")
    assert set(got) == {0, 1, 2}


def test_absolute_difference(spark):
    totals = spark.createDataFrame([(0, 10.0)], "k long, total_value double")
    sums = spark.createDataFrame([(0, 10.024)], "k long, summarized_value double")
    row = check_rollup(totals, sums, ["k"], diff_col="absolute_difference", absolute=True).collect()[0]
    assert (row["absolute_difference"], row["status"]) == (0.02, "OK")


def test_single_value_check(spark):
    def status(units):
        df = spark.createDataFrame([(u,) for u in units], "unit string")
        return single_value_check(df, "unit").collect()[0]["status"]
    assert status([]) == "OK" and status([None, None]) == "OK" and status(["t", "t", None]) == "OK"
    assert status(["kt", "Kt"]) == "NOT OK" and status(["MtCO₂e", "Mt CO₂e "]) == "NOT OK"


def test_summary_has_eight_rows_and_counts(spark, data_dir):
    from jobs_helpers import feeds
    from feedrecon.plans import checks as Q
    f = feeds(spark, f"{data_dir}/sf0.001")
    summary = {r["test_name"]: r["not_ok_statuses"] for r in Q.data_quality_master(f.checks).collect()}
    assert len(summary) == 8
    failures = Q.quality_failures(f.checks)
    per_check = {r["check_name"]: r["count"] for r in failures.groupBy("check_name").count().collect()}
    for name in ("fao_ipcc_test_1_2", "fao_ipcc_test_2", "fao_fao_test_1", "fao_fao_test_2",
                 "cw_ipcc_test_1", "cw_ipcc_test_2"):
        assert summary[f"Result of {name} model"] == per_check.get(name, 0)
    a_rows = f.checks["fao_ipcc_test_1"].where(F.col("ipcc_category_code") == "A")
    assert sorted(map(tuple, a_rows.collect()), key=repr) == sorted(map(tuple, f.checks["fao_ipcc_test_1_2"].collect()), key=repr)
