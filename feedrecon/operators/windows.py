"""Window operators over per-entity time series.

All the columns of one comparison share one partitioning and order, so Spark
plans a single Exchange, Sort and Window for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedrecon.functions.scalars import exact_sum


def series_window(partition: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(order)


def running_total(value: str, partition: Sequence[str], order: str) -> Column:
    """Sum of non-null values over rows with an order value up to this row's
    (RANGE frame: rows sharing the order value are all included)."""
    return exact_sum(value, over=series_window(partition, order))


def centered_moving_avg(value: str, partition: Sequence[str], order: str,
                        before: int = 2, after: int = 2) -> Column:
    """Mean of non-null values from ``before`` rows back to ``after`` rows ahead.

    Rows, not order values: gaps in the series are bridged, edges use fewer rows.
    """
    return F.avg(value).over(series_window(partition, order).rowsBetween(-before, after))


def lag_delta(value: str, partition: Sequence[str], order: str) -> Column:
    """This row's value minus the previous row's; NULL on the first row."""
    return F.col(value) - F.lag(value).over(series_window(partition, order))


def dense_rank_desc(metric: str, partition: Sequence[str] = ()) -> Column:
    """Dense rank, highest first, NULLs last sharing one rank, as a long."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.dense_rank().over(w.orderBy(F.desc_nulls_last(metric))).cast("long")


def add_trends(df: DataFrame, partition: Sequence[str], order: str, diff: str,
               yoy: Sequence[tuple[str, str]], running_name: str = "running_total_difference",
               ma_name: str = "ma5_values_difference") -> DataFrame:
    """Running total and centred 5-row mean of ``diff`` plus year-over-year deltas."""
    cols = {
        running_name: running_total(diff, partition, order),
        ma_name: centered_moving_avg(diff, partition, order),
    }
    for source, name in yoy:
        cols[name] = lag_delta(source, partition, order)
    return df.withColumns(cols)
