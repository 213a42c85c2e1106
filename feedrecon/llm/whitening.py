"""Whiten embeddings: independent components of unit variance.

Vectors are put on a grid, and each distinct grid vector counts once, so that copies do
not bend the result. Tasks add up the covariance, a matrix of dimensions by
dimensions, whose largest eigenvectors are found by contour integration. Every vector
is then projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.eigen import largest_eigenpairs
from feedrecon.llm.tables import read_table, stored

COMPONENTS = 16
STEPS = 64  # of the grid, to a unit
ORIGIN = 1_000_000
FARTHEST = float(1 << 52)  # grid places beyond this count as this far
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): the grid vector of every row whose vector has finite numbers only."""
    c = F.col("embedding").cast("array<double>")
    finite = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    place = lambda v: F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), v * STEPS))) + ORIGIN
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).select(
        "vec_id", F.transform(c, place).alias("x"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(vectors: DataFrame, width: int, made: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all ``vectors`` of the outer product of ``made`` of each with itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = made(_rows(batch.column(0), width))
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["i", "products"])

    sums = vectors.select("x").mapInArrow(run, "i int, products array<double>").groupBy("i").agg(
        F.array(*(F.sum(F.col("products")[j]) for j in range(size))).alias("products"))
    return np.array([row["products"] for row in sums.orderBy("i").collect()])  # dimensions by dimensions


def _squares(differences: np.ndarray) -> pa.Array:
    """Sums of squared differences; null where one is too large for a long."""
    about = (differences.astype(np.float64) ** 2).sum(axis=1)
    return pa.array((differences * differences).sum(axis=1), pa.int64(), mask=about > 9.2e18)


def whiten(vectors: DataFrame, number: int = COMPONENTS) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding) and component: its whitened coordinate.

    Components are numbered from 1 by falling variance; there are fewer than ``number``
    where the distinct vectors vary in fewer directions, and none for equal vectors or
    no vectors. ``n`` counts the distinct vectors, ``deviation`` is the squared distance
    from their mean, times n squared (null beyond a long), ``explained`` the component's
    share of the variance, and ``identity_error`` how far the whitened vectors'
    covariance is from the identity. Rows whose vector is null, empty or holds a null or
    a number that is not finite are left out, and so are vectors that are not as long as
    most. Repeated rows stay, and a null vec_id too.
    """
    spark = vectors.sparkSession
    placed = on_grid(vectors)
    fit = stored(placed.select("x").distinct(), "distinct_vectors")
    widths = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], RESULT)
    width, n = widths
    fit = fit.where(F.size("x") == width)
    sums = fit.agg(*(F.sum(F.col("x")[i]) for i in range(width))).first()
    # The mean as whole numbers and a rest, since squares of the difference need all digits.
    whole = np.array([s // n for s in sums])
    rest = np.array([s % n / n for s in sums])
    centred = lambda x: (x - whole) - rest

    covariance = _products(fit, width, centred, width) / n
    variances, directions = largest_eigenpairs(covariance, number)
    found = len(variances)
    if not found:
        return spark.createDataFrame([], RESULT)
    onto = directions / np.sqrt(variances)
    # A column of ones adds up the coordinates themselves beside their products.
    check = _products(fit, width, lambda x: np.hstack([centred(x) @ onto, np.ones((len(x), 1))]), found + 1) / n
    error = float(np.abs(check[:-1, :-1] - np.outer(check[-1, :-1], check[-1, :-1]) - np.eye(found)).max())
    explained = variances / np.trace(covariance)
    remainders = np.array([s % n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), width)
            rows = len(x)
            each = np.repeat(np.arange(rows), found)
            # n * x - sum, without the large numbers that would cancel out.
            deviation = _squares((x - whole) * n - remainders)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * found, n)), deviation.take(pa.array(each)),
                pa.array((centred(x) @ onto).ravel()), pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * found, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return placed.where(F.size("x") == width).mapInArrow(run, RESULT)


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened coordinates of every vector of ``folder``."""
    return whiten(read_table(spark, folder, "embeddings"))
