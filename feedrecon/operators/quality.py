"""Data-quality operators: roll-up checks, single-value checks, schema tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.scalars import (
    DEFAULT_SCALE,
    DEFAULT_TOLERANCE,
    STATUS_NOT_OK,
    STATUS_OK,
    exact_difference,
    exact_sum,
    status_flag,
)


def sum_parts(parts: DataFrame, keys: Sequence[str], value: str = "value",
              name: str = "summarized_value") -> DataFrame:
    """Parts summed exactly per key, NULLs skipped (all NULL gives NULL)."""
    return parts.groupBy(*keys).agg(exact_sum(value).alias(name))


def check_rollup(totals: DataFrame, sums: DataFrame, keys: Sequence[str], how: str = "inner",
                 total_col: str = "total_value", sum_col: str = "summarized_value",
                 diff_col: str = "values_difference", absolute: bool = False,
                 tolerance: float = DEFAULT_TOLERANCE, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Compare reported totals with the sum of their parts.

    ``totals`` holds one row per reported total (``total_col``) and ``sums``
    one row per key (``sum_col``), already aggregated so the join cannot
    multiply totals. ``how='left'`` keeps totals without parts (their
    difference is NULL, hence 'NOT OK'); ``how='inner'`` drops them. The
    difference is total minus sum (or its absolute value) rounded to
    ``scale`` places.
    """
    joined = totals.join(sums, list(keys), how)
    gap = exact_difference(total_col, sum_col)
    if absolute:
        gap = F.abs(gap)
    return (joined.withColumn(diff_col, F.round(gap, scale))
            .withColumn("status", status_flag(diff_col, tolerance, scale)))


def single_value_check(df: DataFrame, col: str) -> DataFrame:
    """One ``status`` row: 'NOT OK' when ``col`` holds more than one distinct
    non-null value. Empty or all-NULL input is 'OK'."""
    return df.agg(F.when(F.count_distinct(col) > 1, F.lit(STATUS_NOT_OK))
                  .otherwise(F.lit(STATUS_OK)).alias("status"))


def count_not_ok(df: DataFrame, label: str) -> DataFrame:
    """One row ``(test_name, not_ok_statuses)``, even when nothing fails."""
    return df.agg(F.count_if(F.col("status") == STATUS_NOT_OK).cast("long").alias("not_ok_statuses")) \
        .select(F.lit(label).alias("test_name"), "not_ok_statuses")


def not_null_failures(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def relationship_failures(df: DataFrame, col: str, dim: DataFrame, field: str) -> DataFrame:
    """Non-null values of ``col`` that ``dim.field`` lacks (exact comparison)."""
    refs = dim.select(F.col(field).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return df.where(F.col(col).isNotNull()).join(refs, F.col(col) == F.col("_ref"), "left_anti")


def count_rows(df: DataFrame, **labels: str) -> DataFrame:
    """One labelled row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "failures")
