"""Filter audit and whitening against plain readings of their definitions."""

import os
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedrecon.llm import eigen, filter_audit, whitening

BLANKS = " \t\n\x0b\x0c\r"


def words_of(text):
    return [w for w in "".join(" " if c in BLANKS else c for c in text).split(" ") if w]


def failures(docs):
    """The filters each of ``docs`` (doc_id, text, lang) fails, as a set of letters."""
    found = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = words_of(text)
        earlier = any(o is not None and doc_id is not None and o < doc_id and (t or "") == text for o, t, _ in docs)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), any(c in "#$%&*|" for c in text), earlier)
        found.append({letter for letter, f in zip("ABCDE", fails) if f})
    return found


def audited(docs, labels):
    """Each order applied filter by filter to the documents of each part."""
    failed, rows = failures(docs), {}
    labels = {d: (q, t) for d, q, t in labels}
    for part in {lang or "" for _, _, lang in docs}:
        own = [(f, labels.get(d, (None, None))) for (d, _, lang), f in zip(docs, failed) if (lang or "") == part]
        sums = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                sums[letter] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(letter in f for f, _ in own) - len(gone), sum(f == {letter} for f, _ in own),
                    sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(sums[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_audit_equals_filtering_in_every_order(spark):
    # Made-up texts: long and short ones, repeated words, capitals, symbols and copies of one another.
    long = " ".join(f"word{i}" for i in range(230))
    texts = [long, long, long + " $", long.upper(), "a b " * 150, "a b " * 150, "a b c é", None, "", " \t\n", long + " é",
             "A # " * 200, long, "x" * 100_000]
    docs = [(i, t, (None, "", "en", "de")[i % 4]) for i, t in enumerate(texts)]
    docs += [docs[1], (1, long, "fr"), (None, long, "fr"), (None, None, None)]
    labels = [(0, 1, 0), (1, 0, 1), (3, 1, 1), (4, None, 1), (12, 1, 0), (99, 1, 1)]
    made = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("failed", F.lit("own"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in filter_audit.COUNTS)
             for r in filter_audit.audit_filters(made.repartition(3), marks).collect()}
    assert found == audited(docs, labels)
    assert filter_audit.audit_filters(made.where("false"), marks).count() == 0


@pytest.mark.parametrize("values", [
    np.linspace(50, 150, 40), np.full(20, 3.0), np.r_[np.ones(5), np.zeros(15)], 10.0 ** -np.arange(12), [5.0],
    np.r_[np.arange(1, 16.0), np.ones(9) / 2], np.r_[1e6, np.ones(20)]])
def test_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.largest_eigenpairs(matrix, 16)
    due = np.sort(values)[::-1]
    due = due[due > 1e-12 * due.sum()][:16]
    assert len(found) == len(due) and np.allclose(found, due, rtol=1e-5, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * due[0])


def test_inertia_counts():
    matrix = np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 2]])  # eigenvalues 2, 1 and -1, no pivot at first
    assert [eigen.count_above(matrix, s) for s in (-2, 0, 1.5, 3)] == [3, 2, 1, 0]


def whitened(rows, number=16):
    """n, and per vec_id the deviation and coordinates, by a full decomposition."""
    usable = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = {i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int) + 1_000_000 for i, v in usable}
    fit = np.array(sorted({tuple(v.tolist()) for v in x.values()}))
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:number], vectors[:, ::-1][:, :number]
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    return {i: (n, sum((n * int(a) - s) ** 2 for a, s in zip(v, sums)), (v - fit.mean(0)) @ vectors / np.sqrt(values))
            for i, v in x.items()}, values / (centred ** 2).sum() * n


def check_whitening(spark, rows):
    found = whitening.whiten(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>").withColumn("n", F.lit("own")).repartition(3)).collect()
    due, explained = whitened(rows)
    signs = {}
    assert len(found) == sum(i in due for i, _ in rows) * len(explained)
    for r in found:
        n, deviation, at = due[r["vec_id"]]
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert r["explained"] == pytest.approx(explained[r["component"] - 1]) and r["identity_error"] < 1e-8
        value = at[r["component"] - 1]
        if abs(value) > 1e-6:
            signs.setdefault(r["component"], set()).add(np.sign(value) == np.sign(r["whitened"]))
        assert abs(r["whitened"]) == pytest.approx(abs(value), abs=1e-7)
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_equals_full_decomposition(spark):
    rng = np.random.default_rng(2)
    scale = np.linspace(1, 3, 20)
    rows = [(i, (rng.standard_normal(20) * scale).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(50)] + [rows[1]]
    rows += [(500, None), (501, []), (502, [None] + rows[0][1][1:]), (503, [float("nan")] + rows[0][1][1:]),
             (504, [float("inf")] + rows[0][1][1:]), (505, [0.0] * 20)]
    check_whitening(spark, rows)


def test_whitening_of_few_or_equal_vectors(spark):
    made = lambda rows: whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert made([]).count() == 0 and made([(1, [1.0, 2.0]), (2, [1.0, 2.0])]).count() == 0
    found = made([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (None, [3.0, 2.0]), (3, [1.0])]).collect()
    assert sorted((r["vec_id"] or 0, r["component"], abs(round(r["whitened"], 9))) for r in found) == [
        (0, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    far = made([(1, [1e30, 0.0]), (2, [0.0, 1.0])]).collect()  # beyond the grid, and its square beyond a long
    assert [r["deviation"] for r in far] == [None, None]


def test_whitening_of_the_given_vectors(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "embeddings.parquet")
    check_whitening(spark, [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(path).collect()])
