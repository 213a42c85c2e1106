"""Near duplicates, mixing and nearest vectors against brute force."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedrecon.llm import mixing, near_duplicates, neighbours
from feedrecon.llm.components import components
from feedrecon.session import shared_dir


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 8), (8, 9), (9, 7), (3, 3)]
    rng.shuffle(links)
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}, 7: 7, 8: 7, 9: 7}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_groups(rows, size):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(str.maketrans(near_duplicates.UPPER, near_duplicates.LOWER)))
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else (
            {tuple(words)} if words else set())
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {(d, len(sets[d]), group[d], group[d] == d) for d in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, odd_docs, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)  # several blocks a cluster
    rng = random.Random(size)
    words = [f"w{i}" for i in range(300)]
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    for base in range(12):  # groups of copies with more or fewer changes, about the threshold
        text = rng.choices(words, k=rng.randint(20, 150))
        for _ in range(12):
            copy = list(text)
            for _ in range(rng.randint(0, len(text) // (8 * size) + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(copy).upper() if rng.random() < 0.2 else " \n".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {tuple(r) for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert found == brute_groups(rows, size)


def test_no_documents_and_no_ids(spark, no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found) == [(0, True), (0, True), (1, True)]


def fill(sizes, weights=(5, 2, 1), most=3):
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - most * sum(sizes[n] for n in full)
        level = left / sum(weight[n] for n in names if n not in full)
        more = {n for n in names if n not in full and level * weight[n] > most * sizes[n]}
        if not more:
            return {n: most * sizes[n] if n in full else level * weight[n] for n in names}
        full |= more


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", "é", None]), rng.randint(0, 400)) for i in range(6000)]
    rows += [(10_000 + i, "tiny", 3) for i in range(9)] + rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(7)
    found = mixing.mix(docs, shared_dir(spark, "test_mix")).collect()
    again = mixing.mix(docs.repartition(3), shared_dir(spark, "test_mix")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, again), key=repr)
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    targets = fill(sizes)
    for source, target in targets.items():
        own = [r for r in found if r["source"] == source]
        assert all(r["source_size"] == sizes[source] and math.isclose(r["target"], target) for r in own)
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= max(400, 0.02 * target)
        assert max(r["copies"] for r in own) <= mixing.MOST_COPIES
    assert mixing.mix(docs.where("false"), shared_dir(spark, "test_mix")).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = [v.tolist() for v in centres[rng.integers(0, 40, 4000)] + 0.4 * rng.normal(size=(4000, 16))]
    vectors[10:300] = [vectors[10]] * 290  # one very common vector
    bad = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")], [None] * 16]
    rows = list(enumerate(vectors)) + [(5000 + i, v) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_vectors(df, df.where(F.col("vec_id") % 50 == 0)).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    unit = np.array(vectors, dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 4000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(4000), -np.round(scores, 12)))[:5]
        got = found[query]
        assert sorted(got) == [1, 2, 3, 4, 5] and all(abs(scores[v] - s) < 1e-12 for v, s in got.values())
        hits += len({v for v, _ in got.values()} & set(best.tolist()))
    assert hits >= 0.9 * 5 * 80 and not set(found) & {5000, 5050}
    few = df.where("vec_id < 3")
    assert neighbours.nearest_vectors(few, few).count() == 6
    assert neighbours.nearest_vectors(df.where("false"), df.where("false")).count() == 0


def test_centroid_graph_finds_the_nearest():
    points = np.random.default_rng(3).standard_normal((40_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = neighbours.fit_centroids(points, 512 * neighbours.LIST_ROWS)
    assert len(centroids.points) == 512
    places, far = centroids.nearest(points[:400], 20)
    assert all(len(set(row)) == 20 for row in places.tolist()) and (np.diff(far, axis=1) >= 0).all()
    exact = np.argsort(-(points[:400] @ centroids.points.T), axis=1)[:, :20]
    assert sum(len(set(a) & set(b)) for a, b in zip(places.tolist(), exact.tolist())) >= 0.9 * 400 * 20


def test_vectors_without_clusters_over_many_lists(spark):
    count = 130_000  # 256 lists, of which a query reads 64
    points = np.random.default_rng(6).standard_normal((count, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), 32).cast(pa.list_(pa.float64()))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(count), "embedding": lists}))
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 1000 = 0")).select("query_id", "vec_id").collect()
    queries = np.arange(0, count, 1000)
    scores = points[queries] @ points.T
    scores[np.arange(len(queries)), queries] = -2
    best = {(int(q), int(v)) for q, row in zip(queries, np.argsort(-scores, axis=1)[:, :5]) for v in row}
    assert len(found) == len(best) and len(best & set(map(tuple, found))) >= 0.9 * len(best)


def test_equal_vectors_tie_by_id(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((60, 64)).tolist()
    rows = [(i, points[i % 60]) for i in range(600)]  # ten copies of each
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(vectors.repartition(5), vectors.where("vec_id >= 540")).collect()
    for query in range(540, 600):
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert mine == [(k + 1, query % 60 + 60 * k) for k in range(5)]
