"""Upserts as pure DataFrame transforms.

Applying a sequence of batches one after another with an upsert is the same as
keeping, per key, the row of the latest batch that carries the key (for
overwritten columns) and the row of the earliest batch (for columns a matched
row keeps). ``latest_per_key`` and ``first_and_latest_per_key`` compute that
directly with one aggregation, so a whole backlog of batches is applied in one
distributed job instead of a driver loop. ``merge_overwrite`` and
``merge_keep`` apply one batch to a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Per key, ``values`` from the row with the largest ``order`` tuple."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in values])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_last"))
            .select(*keys, *[F.col("_last")[c].alias(c) for c in values]))


def first_and_latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                             first: Sequence[str], latest: Sequence[str]) -> DataFrame:
    """Per key, ``first`` columns from the earliest row and ``latest`` from the latest."""
    ordering = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    lo = F.struct(*ordering, *[F.col(c) for c in first])
    hi = F.struct(*ordering, *[F.col(c) for c in latest])
    return (df.groupBy(*keys).agg(F.min(lo).alias("_first"), F.max(hi).alias("_last"))
            .select(*keys, *[F.col("_first")[c].alias(c) for c in first],
                    *[F.col("_last")[c].alias(c) for c in latest]))


def merge_overwrite(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched keys take every batch column (NULLs included); new keys are
    inserted; nothing is deleted."""
    kept = target.join(batch.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def merge_keep(target: DataFrame, batch: DataFrame, keys: Sequence[str],
               keep: Sequence[str]) -> DataFrame:
    """Like ``merge_overwrite``, but a matched row keeps its stored ``keep`` columns."""
    stored = target.select(*keys, *keep, F.lit(True).alias("_matched"))
    for c in keep:
        stored = stored.withColumnRenamed(c, f"_old_{c}")
    updated = (batch.join(stored, list(keys), "left")
               .withColumns({c: F.when(F.col("_matched"), F.col(f"_old_{c}")).otherwise(F.col(c))
                             for c in keep})
               .select(*target.columns))
    kept = target.join(batch.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(updated)
