"""Mix sources to target weights by systematic sampling, with built-in functions only.

Every source gets a target in words. Its documents are laid out in order of size,
each as long as the copies expected of it (target over source size), after one
random offset; a document is emitted once per integer boundary that it crosses. So
neighbours in size stand in for each other, a source's words come near its target,
and no document is taken more often than its expected copies rounded up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrecon.llm.tables import read_table, stored
from feedrecon.session import shared_dir

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 20
WORD_RUN = r"[^\x20\x09-\x0D]++"


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target.

    Weights repeat over the sources by code point, null last. The targets share the
    sum of all sizes by weight; none exceeds ``most`` times its source's size, and
    what that leaves is shared again among the others.

    Sources reach their limit in order of size per weight, so one pass over them in
    that order finds how many do: the first one whose share of what is left fits.
    The table has a row per source, and its windows one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sizes.select("source", "source_size", weight.cast("double").alias("weight"))
    order = [F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = (F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    level = left / F.sum("weight").over(onward)
    fits = F.when(level * F.col("weight") <= most * F.col("source_size"), level)
    return (weighed.withColumn("level", fits)
            # The level of the first source that fits; later levels are no lower.
            .withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.struct(*order))).over(every))
            .select("source", "source_size", F.least(
                F.lit(float(most)) * F.col("source_size"),
                F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target")))


def word_count(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_RUN)), F.lit(0)).cast("long")


def mix(docs: DataFrame, path: str, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES,
        seed: int = SEED) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes the row.

    Needs the columns doc_id, source and size (words, not null). A null source is a
    source of its own, and repeated rows count one by one. Columns already named like
    the new ones are replaced. ``path`` is a new folder for the rows in order, which
    fixes the order for the counts that follow and survives lost executors. The same
    rows and seed always give the same mix.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "copies")
    # A range per task in order of source and size: a source of any size spreads
    # over as many tasks as its rows need.
    order = [F.col("source").isNull(), F.col("source"), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    ranged = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    (ranged.withColumn("__part", F.shiftright(place, 33)).withColumn("__row", place.bitwiseAND((1 << 33) - 1))
     .write.parquet(path))
    rows = spark.read.parquet(path)

    # One row per source and task: where the source starts in the task, and how many rows precede.
    runs = rows.groupBy("source", "__part").agg(
        F.count("*").alias("n"), F.sum("size").alias("run_size"), F.min("__row").alias("first"))
    in_order = Window.partitionBy("source").orderBy("__part")
    runs = runs.withColumn("earlier", F.sum("n").over(in_order) - F.col("n"))
    shares = targets(runs.groupBy("source").agg(F.sum("run_size").alias("source_size")), weights, most)
    shares = shares.withColumn("rate", F.when(F.col("source_size") > 0, F.least(
        F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0))
    # A multiple of 2^-20, so that whole rates cross exactly as many boundaries.
    shares = shares.withColumn("offset", F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20))
    runs = runs.withColumnsRenamed({"source": "of", "__part": "in_part"})
    # Stored, so that its size is known: with few sources it is broadcast, with very many joined by sorting.
    runs = stored(runs.join(shares, F.col("of").eqNullSafe(F.col("source"))).drop("source"), "runs")

    def crossed(k: Column) -> Column:
        return F.floor(k * F.col("rate") + F.col("offset"))

    nth = F.col("earlier") + F.col("__row") - F.col("first")
    return rows.join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("__part") == F.col("in_part"))
                     ).select(*docs.columns, "source_size", "target", (crossed(nth + 1) - crossed(nth)).alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    sized = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized, shared_dir(spark, "mix")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
