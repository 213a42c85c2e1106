"""Reshaping: nested series to rows, stacking frames, exact-repeat collapsing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_series(df: DataFrame, array_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of an array of structs, its fields beside ``keep``.

    ``inline_outer`` keeps a record whose list is empty or NULL as one row of
    NULL fields, so that a later required-column check can see it.
    """
    return df.select(*keep, F.inline_outer(F.col(array_col)))


def union_all(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def collapse_repeats(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                     conflict_col: str = "conflict", count_col: str | None = None) -> DataFrame:
    """One row per key: exact repeats count once, differing rows are flagged.

    A single aggregation keyed by ``keys`` compares the smallest and largest
    payload of each key. Equal means every row of the key is an exact repeat,
    so the row is kept once; otherwise ``conflict_col`` is true. Partial
    aggregation collapses repeats before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in payload])
    aggs = [F.min(packed).alias("_lo"), F.max(packed).alias("_hi")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_col] if count_col else []
    return out.select(
        *keys, *[F.col("_lo")[c].alias(c) for c in payload], *extra,
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias(conflict_col),
    )
