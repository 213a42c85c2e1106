"""Reports without exact reference SQL, against brute-force versions."""

import math
from collections import defaultdict

from jobs_helpers import feeds

from feedrecon.plans import reports as R


def test_percentiles_within_allowed_rank_error(spark, data_dir):
    comp = feeds(spark, f"{data_dir}/sf0.01").models.datasets_comparison
    values = defaultdict(list)
    for r in comp.select("year", "relative_difference").collect():
        if r["relative_difference"] is not None:
            values[r["year"]].append(r["relative_difference"])
    out = {r["year"]: r for r in R.relative_difference_percentiles(comp).collect()}
    assert set(out) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[year]["n"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = max(1, math.ceil(q * n))
            got = out[year][col]
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


def test_gap_report_on_made_up_series(spark):
    rows = [("AAA", y) for y in (2000, 2001, 2004, 2006)] + [("BBB", y) for y in (2010, 2011)]
    comp = spark.createDataFrame(rows, "country_code string, year long")
    got = sorted(map(tuple, R.country_year_gap_report(comp).collect()))
    assert got == [("AAA", 2002, 2001, 2004), ("AAA", 2003, 2001, 2004), ("AAA", 2005, 2004, 2006)]


def test_top_k_positions_and_positive_only(spark):
    over = spark.createDataFrame(
        [("A", 0.5, 1.0, 2), ("B", 0.7, 1.0, 1), ("C", 0.5, 1.0, 2), ("D", -0.1, 1.0, 3), ("E", None, 1.0, 4),
         ("F", 0.2, 1.0, 3), ("G", 0.1, 1.0, 4), ("H", 0.05, 1.0, 5)],
        "country_code string, avg_relative_difference double, total_difference double, "
        "rank_by_relative_difference long")
    got = [(r["position"], r["country_code"]) for r in R.top_positive_countries(over).orderBy("position").collect()]
    assert got == [(1, "B"), (2, "A"), (3, "C"), (4, "F"), (5, "G")]
