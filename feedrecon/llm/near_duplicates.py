"""Group documents whose sets of word shingles are alike.

Method: a multi-index Hamming join over MinHash signatures. A signature has 40
symbols of 16 bits; two documents differ in a symbol as often as their sets are
unlike. It is cut into 8 chunks, and in each chunk one wrong symbol is allowed: by
the pigeonhole principle, two signatures that differ in at most 15 symbols agree in
some chunk but for one symbol. Of sets with a similarity of 0.8 all but about one
pair in 40,000 do so.

Documents with equal sets are one class from the start. Classes that share a chunk
are gathered into clusters, and within a cluster full sets are compared in blocks.
A cluster of any size is spread over as many tasks as its blocks have pairs, and a
task returns only the links that join what was apart. So every class is compared,
and copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.components import components
from feedrecon.llm.quality import words_of
from feedrecon.llm.spans import let
from feedrecon.llm.tables import preselected, read_table, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
CHUNKS, CHUNK_SYMBOLS = 8, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# Classes that share a chunk but differ in more symbols than this from the chunk's
# most connected class (a similarity of about 0.3) are there by chance.
FAR_SYMBOLS = 28
BLOCK_SHINGLES = 200_000  # of a cluster's sets that are compared at once, twice 1.6 MB

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, SYMBOLS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: Column, size: int) -> Column:
    """The distinct hashes of ``size`` words in a row, A-Z in lower case.

    A text of fewer words has one, of the whole sequence; a text without words none.
    """
    words = words_of(F.translate(text, UPPER, LOWER))
    rows = lambda w: F.transform(F.slice(w, 1, F.size(w) - (size - 1)),
                                 lambda x, i: F.xxhash64(x, *(w[i + k] for k in range(1, size))))
    return let(words, lambda w: F.when(F.size(w) >= size, F.array_distinct(rows(w)))
               .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "), F.size(w))))
               .otherwise(F.array().cast("array<bigint>")))


def _parts(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and starts (with the end) of a column of hash lists."""
    starts = column.offsets.to_numpy()
    return column.values.to_numpy()[starts[0]:starts[-1]].view(np.uint64), (starts - starts[0]).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each set: its size, a 128-bit fingerprint and its MinHash signature."""
    for batch in (part for b in batches for part in _parts(b)):
        values, starts = _lists(batch.column(1))
        sizes = np.diff(starts)
        full = np.flatnonzero(sizes)
        first = starts[:-1][full]
        prints = np.zeros((2, len(sizes)), dtype=np.uint64)
        symbols = np.zeros((len(sizes), SYMBOLS), dtype=np.uint16)
        if len(full):
            mixed = values * _FACTORS[-1]
            mixed ^= mixed >> np.uint64(31)
            prints[0, full] = np.add.reduceat(mixed * mixed, first)
            prints[1, full] = np.add.reduceat(values, first)
            for k in range(SYMBOLS):
                symbols[full, k] = np.minimum.reduceat(values * _FACTORS[k], first).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(p.view(np.int64)) for p in prints),
             pa.array([s.tobytes() for s in symbols], pa.binary())],
            ["doc_id", "n_shingles", "print_a", "print_b", "signature"])


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each signature: one key per chunk and symbol left out of it."""
    for batch in (part for b in batches for part in _parts(b)):
        symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
        keys = []
        for k in range(SYMBOLS):
            chunk = k - k % CHUNK_SYMBOLS
            rest = [c for c in range(chunk, chunk + CHUNK_SYMBOLS) if c != k]
            packed = np.ascontiguousarray(symbols[:, rest]).view(np.uint64).ravel()
            keys.append(packed * _FACTORS[k] + np.uint64(k))
        ids = batch.column(0).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.tile(ids, SYMBOLS))],
                                         ["key", "doc_id"])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both signatures, those that differ in at most FAR_SYMBOLS symbols."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
                for c in ("sign_a", "sign_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a != b).sum(axis=1) <= FAR_SYMBOLS))


def _links(table: pa.Table) -> pa.Table:
    """Links that join the sets of one pair of blocks, by full comparison.

    Rows hold doc_id, side (whether the set is in the first block, the second one or,
    as both are the same, in both) and shingles.
    """
    table = table.combine_chunks()
    ids = table["doc_id"].to_numpy()
    values, starts = _lists(table["shingles"].chunk(0))
    sizes, side = np.diff(starts), table["side"].to_numpy()
    # Postings: for each distinct shingle, the sets that hold it.
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(values, kind="stable")
    holders = owner[order]
    _, first, number, count = np.unique(values[order], return_index=True, return_inverse=True, return_counts=True)
    of = np.empty(len(values), dtype=np.int64)
    of[order] = number

    group = np.arange(len(ids))
    found = []
    for x in np.flatnonzero(side != 1):
        apart = group != group[x]
        if not apart.any():
            break
        held = of[starts[x]:starts[x + 1]]
        length = count[held]
        at = np.arange(length.sum()) + np.repeat(first[held] - np.cumsum(length) + length, length)
        common = np.bincount(holders[at], minlength=len(ids))
        alike = apart & (side != 0 if side[x] == 0 else True) & (
            100 * common >= SIMILAR_PERCENT * (sizes + sizes[x] - common))
        for y in np.flatnonzero(alike):
            if group[y] != group[x]:
                found.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _compare(clusters: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of each cluster; rows: cluster, doc_id, shingles."""
    blocks = clusters.groupBy("cluster").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    # A set meets every block of its cluster: once as part of the lower one of two, else of the higher.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int"))
    return met.select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "doc_id", side.cast("int").alias("side"), "shingles"
                      # Dealt anew, or a join by cluster before this would keep all its pairs in one task.
                      ).repartition("cluster", "low", "high").groupBy("cluster", "low", "high").applyInArrow(
                          _links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that can be reached over links between
    documents whose sets have at least SIMILAR_PERCENT of their union in common, and
    ``kept`` marks that document itself. A text that is null or has no word is linked
    with nothing, and so is a row without a doc_id, which has no component and is
    kept. Rows that repeat a doc_id share their component.
    """
    docs = docs.select("doc_id", "text")
    hashed = docs.select("doc_id", shingles(F.col("text"), shingle_words).alias("shingles"))
    prints = stored(hashed.mapInArrow(
        _signatures, "doc_id long, n_shingles long, print_a long, print_b long, signature binary"), "prints")
    classes = stored(prints.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "print_a", "print_b").agg(
        F.min("doc_id").alias("first"), F.any_value("signature").alias("signature")), "classes")

    keys = classes.select("first", "signature").mapInArrow(_chunk_keys, "key long, doc_id long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    hits = stored(keys.join(shared, "key"), "shared_chunks")
    # Each chunk's classes are tied to the one that shares most: the original of a
    # group of copies is nearer to each than they are to one another.
    ties = hits.groupBy("doc_id").agg(F.sum("n").alias("ties"))
    hubs = hits.join(ties, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("ties", -F.col("doc_id"))).alias("hub"))
    pairs = hits.join(hubs, "key").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    signed = lambda c: classes.select(F.col("first").alias(c), F.col("signature").alias(f"sign_{c}"))
    near = pairs.join(signed("a"), "a").join(signed("b"), "b").mapInArrow(_near, "a long, b long")
    clusters = stored(components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "clusters")

    # Full sets of clustered documents only; most other texts stay out of the shuffle.
    _, texts = preselected(docs, clusters, "doc_id")
    sets = clusters.join(texts.dropDuplicates(["doc_id"]), "doc_id").select(
        "cluster", "doc_id", shingles(F.col("text"), shingle_words).alias("shingles"))
    links = components(_compare(stored(sets, "sets")))

    of_class = classes.join(links, classes["first"] == links["node"], "left").select(
        "n_shingles", "print_a", "print_b", F.coalesce("component", "first").alias("component_id"))
    found = prints.drop("signature").join(of_class, ["n_shingles", "print_a", "print_b"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component over shingles of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
