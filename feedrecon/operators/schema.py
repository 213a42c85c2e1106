"""Conforming a DataFrame to a declared table schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedrecon.functions.scalars import exact_sum


def conform(df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None,
            required: Sequence[str] = ()) -> DataFrame:
    """Rename, cast and order columns as ``schema`` declares; a NULL in a
    ``required`` column fails the job with the column's name."""
    renames = dict(renames or {})
    cols = []
    for field in schema.fields:
        source = next((k for k, v in renames.items() if v == field.name), field.name)
        col = F.col(source).cast(field.dataType)
        if field.name in required:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"required column {field.name} is NULL"))
                         .cast(field.dataType)).otherwise(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def aligned_subtract(children: DataFrame, parent: DataFrame, keys: Sequence[str],
                     child_value: str = "value", parent_value: str = "value",
                     out: str = "value") -> DataFrame:
    """Parent minus each child row, aligned on ``keys``: child rows drive the
    result (no child, no row), a missing parent gives NULL. Parents must be
    unique per key; the parent side is aggregated to one row per key, and a
    key reported twice is refused rather than multiplying child rows."""
    parents = (parent.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n"), F.max(parent_value).alias("_parent"))
               .withColumn("_parent", F.when(F.col("_n") > 1, F.raise_error(
                   F.lit("parent reported twice for one key")).cast("double"))
                   .otherwise(F.col("_parent"))))
    joined = children.join(parents.drop("_n"), list(keys), "left")
    return joined.withColumn(out, F.col("_parent") - F.col(child_value)).drop("_parent")


def grouped_sum_zero(df: DataFrame, keys: Sequence[str], value: str = "value",
                     out: str = "value") -> DataFrame:
    """Sum per key where an all-missing group gives 0 and NULL keys are dropped
    (the behaviour of a dataframe library's group sum)."""
    cleaned = df.dropna(subset=list(keys))
    return cleaned.groupBy(*keys).agg(F.coalesce(exact_sum(value), F.lit(0.0)).alias(out))
