"""Row filters and predicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equals_all(conditions: Mapping[str, object]) -> Column:
    """AND of ``column == literal`` for every item; NULL compares as no match."""
    pred = F.lit(True)
    for name, value in conditions.items():
        pred = pred & (F.col(name) == F.lit(value))
    return pred


def feed_filter(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows whose columns equal the given literals (pushed to the scan)."""
    return df.where(equals_all(conditions))


def key_pair_predicate(pairs: Iterable[tuple[object, object]], first: str, second: str) -> Column:
    """True for rows whose (``first``, ``second``) equals one of ``pairs``."""
    pred = F.lit(False)
    for a, b in pairs:
        pred = pred | ((F.col(first) == F.lit(a)) & (F.col(second) == F.lit(b)))
    return pred


def split_rows(df: DataFrame, pred: Column) -> tuple[DataFrame, DataFrame]:
    """Rows matching ``pred`` and the rest; a NULL predicate counts as no match."""
    return df.where(pred), df.where(~F.coalesce(pred, F.lit(False)))


def level_filter(df: DataFrame, level_col: str, level: int, code_col: str | None = None,
                 codes: Iterable[str] | None = None) -> DataFrame:
    """Keep one hierarchy level, optionally only some category codes."""
    pred = F.col(level_col) == F.lit(level)
    if code_col is not None and codes is not None:
        pred = pred & F.col(code_col).isin(list(codes))
    return df.where(pred)


def stamp(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set columns to literals (labels on derived rows)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})
