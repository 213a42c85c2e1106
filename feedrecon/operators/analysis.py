"""Reporting operators: top-k, shares, percentiles, gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.scalars import exact_sum, safe_divide


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own k best rows, so only k rows per task reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    # The k rows are already in order; number them in one small window.
    return best.withColumn(position_col,
                           F.row_number().over(Window.orderBy(*order)).cast("long"))


def share_of_total(df: DataFrame, value: str, partition: Sequence[str],
                   total_col: str = "total", share_col: str = "share") -> DataFrame:
    """Each row's share of the sum of ``value`` over its partition."""
    total = exact_sum(value, over=Window.partitionBy(*partition))
    return (df.withColumn(total_col, total)
            .withColumn(share_col, safe_divide(F.col(value), F.col(total_col))))


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                       quantiles: Sequence[float], names: Sequence[str],
                       accuracy: int = 10000) -> DataFrame:
    """Per key, the count and approximate percentiles of ``value`` (non-null).

    ``percentile_approx`` keeps a bounded sketch per key, so no group is ever
    collected whole; with ``accuracy`` a, the rank error is at most n / a.
    """
    arr = F.percentile_approx(value, list(quantiles), accuracy)
    out = (df.where(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).cast("long").alias("n"), arr.alias("_p")))
    return out.select(*keys, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
