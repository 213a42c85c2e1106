"""Reading the text corpora's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(made: DataFrame, name: str) -> DataFrame:
    """``made``, written once to the shared working folder and read back.

    Later steps start from the files: nothing is computed twice, and a lost executor
    costs only its own tasks.
    """
    path = shared_dir(made.sparkSession, name)
    made.write.parquet(path)
    return made.sparkSession.read.schema(made.schema).parquet(path)


SLOTS = 1 << 20


def preselected(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` is surely not in ``wanted``, and those where it may be.

    Keys are compared by a hash of SLOTS values, which bounds what is broadcast; so a
    join with ``wanted`` need not shuffle the first part.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")
    slots = F.broadcast(wanted.select(slot.alias("slot")).distinct())
    placed = rows.withColumn("slot", slot)
    return (placed.join(slots, "slot", "left_anti").drop("slot"), placed.join(slots, "slot", "left_semi").drop("slot"))
