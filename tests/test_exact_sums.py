"""Sums, means and differences of amounts against exact fractions, in any row order."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedrecon.functions.scalars import exact_avg, exact_difference, exact_sum
from feedrecon.operators.windows import running_total

CASES = {
    "twelve decimals": [0.000000000001, 123.456789012345, -0.1, 0.2, 7e-12],
    "vast amounts": [1e30, 3.3e29, 0.5, -1e30, 1e30],
    "cancelling": [1e30, 0.000000000001, -1e30],
    "ties": [0.1, 0.2, -0.225],
    "beyond whole doubles": [9007199254740993.0, 1.0, 0.25],
    "negative": [-1.5, -2.25, -1e17],
}


@pytest.mark.parametrize("order", range(3))
def test_sums_and_means_keep_every_digit(spark, order):
    rows = [(name, v) for name, values in CASES.items() for v in values] + [("ties", None), ("empty", None)]
    random.Random(order).shuffle(rows)
    got = {r[0]: r[1:] for r in spark.createDataFrame(rows, "name string, v double").repartition(order + 1).groupBy(
        "name").agg(exact_sum("v"), exact_avg("v")).collect()}
    assert got.pop("empty") == (None, None)
    for name, values in CASES.items():
        total = sum(Fraction(repr(v)) for v in values)
        assert got[name] == (pytest.approx(float(total), rel=3e-16, abs=0),
                             pytest.approx(float(total / len(values)), rel=3e-16, abs=0)), name


def test_amounts_beyond_decimals_are_added_as_doubles(spark):
    rows = [("large", 1e200), ("large", 1e200), ("infinite", float("inf")), ("infinite", 1.0),
            ("sum", 9e37), ("sum", 9e37)]
    got = dict(spark.createDataFrame(rows, "name string, v double").groupBy("name").agg(exact_sum("v")).collect())
    assert got == {"large": 2e200, "infinite": float("inf"), "sum": 1.8e38}


def test_running_totals_and_differences(spark):
    rows = spark.createDataFrame([(1, 1e30), (2, 0.1), (3, 0.2), (4, -1e30)], "n int, v double").withColumn("k", F.lit(1))
    got = [r[0] for r in rows.select(running_total("v", ["k"], "n").alias("t"), "n").orderBy("n").collect()]
    assert got == [1e30, 1e30, 1e30, 0.3]
    shared = rows.select(exact_sum("v", over=Window.partitionBy("k"))).distinct().collect()
    assert [r[0] for r in shared] == [0.3]
    pairs = [(0.3, 0.1, 0.2), (1e30, 1e30, 0.0), (1e200, 1.0, 1e200), (0.1, None, None), (-0.075, 0.1, -0.175)]
    for a, b, want in spark.createDataFrame(pairs, "a double, b double, want double").select(
            "a", exact_difference("a", "b"), "want").collect():
        assert b == want, a
