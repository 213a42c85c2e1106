"""Find the nearest vectors by cosine, approximately.

Method: balanced posting lists. A bounded sample is halved again and again into
groups of equal size, whose means are the centroids. A vector is posted to its
nearest centroid and, near a boundary, to others about as near. Centroids are
searched by walking a graph of their neighbours in memory. A query reads the lists
whose centroids are within a ratio of the distance to the nearest one. The number
of lists grows with the table and those that a query reads with its root only, so the
share of vectors compared with a query falls. Lists are split into blocks of bounded
size, so a common vector never fills one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrecon.llm.tables import read_table, stored

NEAREST = 5
QUERY_STEP = 50
SAMPLE_PER_LIST = 20  # vectors that a centroid is fitted on
SAMPLE_ROWS = 20_000  # at least, where the table has them
SAMPLE_NUMBERS = 1 << 24  # in the sample's vectors at most: 128 MB, or 8,192 lists of vectors of 64 numbers
LIST_ROWS = 500  # aimed at, until the sample allows no more lists
BLOCK_ROWS = 4_000  # of a list, compared in one task, and queries of it

COPIES = 4  # lists a vector may be in
BOUNDARY = 1.08  # how much farther another list's centroid may be
PROBES = 4  # lists a query may read, times the root of the number of lists
RATIO = 1.25  # how much farther their centroids may be

LINKS = 16  # neighbours of a centroid in the graph
BEAM = 32  # centroids kept while walking it
DOORS = 4  # one centroid in so many is a place to start from


class Centroids(NamedTuple):
    """Unit vectors, and for each the places of its neighbours."""

    points: np.ndarray
    graph: np.ndarray

    def nearest(self, vectors: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of about the ``number`` nearest centroids to each unit vector, nearest first."""
        count, beam = len(self.points), min(max(BEAM, number), len(self.points))
        rows = np.arange(len(vectors))[:, None]
        # Start from the nearest of some centroids spread over the graph; then follow the
        # links of the nearest ones not yet followed, all vectors in step.
        doors = np.arange(0, count, max(1, min(DOORS, count // beam)))
        far = _distance(vectors @ self.points[doors].T)
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        seen = np.zeros((len(vectors), count), dtype=bool)
        seen[:, doors] = True
        far = np.take_along_axis(far, best, axis=1)
        best = doors[best]
        followed = np.zeros(best.shape, dtype=bool)
        while not followed.all():
            front = np.argsort(np.where(followed, np.inf, far), axis=1)[:, :4]
            followed[rows, front] = True
            new = np.sort(self.graph[best[rows, front]].reshape(len(vectors), -1), axis=1)
            old = seen[rows, new]
            old[:, 1:] |= new[:, 1:] == new[:, :-1]  # linked to twice
            reached = np.full(new.shape, np.inf)
            row, column = np.nonzero(~old)
            places = new[row, column]
            reached[row, column] = _distance(np.einsum("nd,nd->n", vectors[row], self.points[places]))
            seen[rows, new] = True
            best, far = np.hstack([best, new]), np.hstack([far, reached])
            followed = np.hstack([followed, np.isinf(reached)])
            keep = np.argsort(far, axis=1, kind="stable")[:, :beam]
            best, far, followed = best[rows, keep], far[rows, keep], followed[rows, keep]
        order = np.argsort(far, axis=1, kind="stable")[:, :number]
        return best[rows, order], far[rows, order]


def _distance(dots: np.ndarray) -> np.ndarray:
    """Of unit vectors with these products."""
    return np.sqrt(np.maximum(2 - 2 * dots, 0))


def _halves(points: np.ndarray, depth: int, rng: np.random.Generator) -> list[np.ndarray]:
    """``points`` in 2^depth groups of equal size, each split across its two-means axis."""
    if depth == 0:
        return [points]
    a, b = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(5):
        nearer = points @ (a - b) > (a @ a - b @ b) / 2
        if nearer.all() or not nearer.any():
            break
        a, b = points[nearer].mean(0), points[~nearer].mean(0)
    order = np.argsort(points @ (a - b), kind="stable")
    middle = len(points) // 2
    return _halves(points[order[:middle]], depth - 1, rng) + _halves(points[order[middle:]], depth - 1, rng)


def fit_centroids(sample: np.ndarray, rows: int) -> Centroids:
    """Centroids for an index of ``rows`` vectors, from a sample of unit vectors."""
    lists = max(1, min(rows // LIST_ROWS, len(sample) // SAMPLE_PER_LIST))
    groups = _halves(sample, int(math.log2(lists)), np.random.default_rng(5))
    points = np.array([g.mean(0) for g in groups])
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    # A link to each of the nearest, and a ring that keeps the graph connected.
    near = np.vstack([np.argsort(-(some @ points.T), axis=1, kind="stable")[:, 1:LINKS + 1]
                      for some in np.array_split(points, len(points) // 500 + 1)])
    ring = (np.arange(len(points))[:, None] + 1) % len(points)
    return Centroids(points, np.hstack([near, ring]))


def _sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """Unit vectors to fit centroids on: enough for lists of LIST_ROWS, within SAMPLE_NUMBERS."""
    length = len(vectors.select("embedding").first()[0])
    wanted = min(max(SAMPLE_ROWS, rows // LIST_ROWS * SAMPLE_PER_LIST), max(1, SAMPLE_NUMBERS // length))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(rows)) < wanted)
    taken = drawn.dropDuplicates(["vec_id"]).limit(wanted).select("embedding").toArrow()
    return _unit(_matrix(taken["embedding"].combine_chunks()))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small numbers stay in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) with a vector of finite numbers that is not zero."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", x.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False)))


def _posted(vectors: DataFrame, centroids: Centroids, number: int, ratio: float) -> DataFrame:
    """``vectors`` once for each of up to ``number`` lists within ``ratio`` of the nearest centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                places, far = centroids.nearest(_unit(_matrix(part.column(1))), number)
                row, rank = np.nonzero(far <= far[:, :1] * ratio + 1e-9)
                lists = pa.array(places[row, rank], pa.int32())
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([lists, *taken.columns], ["list", "vec_id", "embedding"])

    return vectors.mapInArrow(run, "list int, vec_id long, embedding array<double>")


def _scores(number: int):
    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and block.num_rows:
            ids = block["vec_id"].to_numpy()
            q, v = (_unit(_matrix(t["embedding"].combine_chunks())) for t in (queries, block))
            for query, row in zip(queries["vec_id"].to_numpy(), q):
                other = np.flatnonzero(ids != query)
                about = (v @ row)[other]  # may differ in the last digits between equal vectors
                if len(other) > number:
                    other = other[about >= np.partition(about, -number)[-number] - 1e-12]
                score = (v[other] * row).sum(axis=1)  # in the same order for every vector
                best = np.lexsort((ids[other], -score))[:number]
                found += zip([query] * len(best), ids[other[best]], score[best])
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, number: int = NEAREST) -> DataFrame:
    """Per query, its ``number`` nearest vectors found: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding, all of one length. A query's own vec_id is
    not among its neighbours; ties go to the smaller vec_id; and a query with fewer
    candidates gets them all, if they are in the lists it reads. Vectors that are null
    or zero or hold a null or a number that is not finite take no part. A repeated row
    counts once.
    """
    vectors = stored(usable(vectors), "vectors")
    rows = vectors.count()
    if rows == 0:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = fit_centroids(_sample(vectors, rows), rows)
    probes = math.ceil(PROBES * math.sqrt(len(centroids.points)))

    # Every block of a list's vectors meets every block of its queries.
    postings = stored(_posted(vectors, centroids, COPIES, BOUNDARY), "postings")
    asked = stored(_posted(usable(queries), centroids, probes, RATIO), "asked")
    parts = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    sizes = postings.groupBy("list").agg(parts.alias("blocks")).join(
        asked.groupBy("list").agg(parts.alias("turns")), "list")
    sizes = F.broadcast(sizes)  # a row per list: SAMPLE_NUMBERS bounds them
    own = lambda of: F.pmod(F.xxhash64("vec_id"), of).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    placed = postings.join(sizes, "list").withColumn("block", own("blocks")).withColumn("turn", every("turns"))
    asked = asked.join(sizes, "list").withColumn("turn", own("turns")).withColumn("block", every("blocks"))
    group = ["list", "block", "turn"]
    found = asked.drop("blocks", "turns").groupBy(*group).cogroup(placed.drop("blocks", "turns").groupBy(*group)).applyInArrow(
        _scores(number), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= number).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every row whose vec_id is divisible by QUERY_STEP."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
