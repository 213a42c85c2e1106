"""Store token ids of documents as Parquet list columns and read them selectively.

One row per document, in ascending order of doc_id: where the document starts in
the stream of all ids, how many it has, and the ids as a list. Small row groups
and pages with an index let a reader fetch the lengths without the ids, or the
ids of a few documents without the rest. Ids are dictionary-encoded (a vocabulary
fits one dictionary page, so an id takes two bytes or less) and the sorted
document columns are delta-encoded.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrecon.llm import chunks as tables
from feedrecon.llm.tables import read_table
from feedrecon.session import shared_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2  # ends every document
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
TEXTS_AT_ONCE = 100

# White space, a space, and white space or the end: there the tokenizer's split
# pattern takes several characters as one chunk, across single spaces.
_SPACE_RUN = re.compile(r"\s (?:\s|$)")

# A word of plain letters and the marks after it, which the split pattern takes as two pieces.
# An apostrophe may begin a piece of its own.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]{0,20})")

# How byte-level models write a space.
SPACE = "Ġ"


class ByteEncoder:
    """Whole texts to ids with a byte-level BPE of the tokenizers library.

    Its split pattern always starts a chunk at a space that stands before a word,
    so each distinct word with its space is encoded once per worker. Texts with
    runs of white space around single spaces, or with the tokenizer's special
    tokens, are encoded as a whole. Either way the ids are the library's.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # The same model without the library's own cache: words come here once.
        model = json.loads(self._tokenizer.to_str())["model"]
        model["merges"] = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self._tokenizer.model = BPE(cache_capacity=0, **{k: v for k, v in model.items() if v is not None and k != "type"})
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self._starts = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that begin with a space
        self._starts[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self._marks = lru_cache(maxsize=10_000)(lambda marks: self._whole(marks).tobytes())
        self._break = self._whole("\r")[0]  # one id, which no other character gives
        self._ids: list[bytes | None] = []  # of each chunk in the table
        # A word's ids are short here, so the table may hold more words than others do.
        self._table = tables.ChunkTable(self._add, self._cut, 2 * tables.TABLE_CHARS)

    def _cut(self, kept: int) -> None:
        del self._ids[kept:]

    def _whole(self, text: str) -> np.ndarray:
        # The fast form leaves out the ids' places in the text.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _add(self, chunks: list[str]) -> None:
        first = len(self._ids)
        self._ids += [None] * len(chunks)
        words, rest = [], []
        for place, chunk in enumerate(chunks, first):
            word = _WORD.fullmatch(chunk)
            (words if word else rest).append((place, word or chunk))
        self._add_words(words)
        # One call for all of the rest, a carriage return after each. A chunk with one
        # inside, or with white space before it, goes alone.
        plain = ["\r" not in c and c[-1:].strip() != "" for _, c in rest]
        joined = self._whole("".join([self._text(c) + "\r" for (_, c), p in zip(rest, plain) if p]))
        data = joined.tobytes()
        ends = iter((np.flatnonzero(joined == self._break) * 4).tolist())
        start = 0
        for (place, chunk), one in zip(rest, plain):
            if one:
                end = next(ends)
                self._ids[place] = data[start:end]
                start = end + 4
            else:
                self._ids[place] = self._whole(self._text(chunk)).tobytes()

    def _add_words(self, words: list[tuple[int, re.Match]]) -> None:
        """Ids of words of plain letters with or without marks after them."""
        known = {}
        for _, word in words:
            number = self._table.number(word[1]) if word[2] else None
            known[word[1]] = known.get(word[1]) or (None if number is None else self._ids[number])
        new = [letters for letters, ids in known.items() if ids is None]
        if new:
            # One text for all. Only a word's first id begins with a space.
            ids = self._whole(" " + " ".join(new))
            data, at = ids.tobytes(), (np.flatnonzero(self._starts[ids]) * 4).tolist()
            known.update(zip(new, [data[a:b] for a, b in zip(at, [*at[1:], len(data)])]))
        for place, word in words:
            self._ids[place] = known[word[1]] + self._marks(word[2]) if word[2] else known[word[1]]

    @staticmethod
    def _text(chunk: str) -> str:
        """A chunk's own text: split words lack their space, a text's first word is marked with one."""
        return chunk[1:] if chunk[:1] == " " else " " + chunk

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for null."""
        chunks: list[str] = []
        parts: list[bytes | tuple[int, int]] = []
        for text in texts:
            if not text:
                parts.append(b"")
            elif _SPACE_RUN.search(text) or any(s in text for s in self._special):
                parts.append(self._whole(text).tobytes())
            else:
                at = len(chunks)
                chunks += text.split(" ")
                chunks[at] = " " + chunks[at]
                parts.append((at, len(chunks)))
        numbers, ids = self._table.numbers(chunks), self._ids.__getitem__
        return [p if isinstance(p, bytes) else b"".join(map(ids, numbers[p[0]:p[1]])) for p in parts]


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> ByteEncoder:
    """One encoder per worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel units
    return ByteEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of every text of ``docs`` to the new folder ``path``.

    Columns: shard (the file's place in the order), doc_id, shard_start (ids of
    earlier documents in the shard), n_tokens and tokens. A null text counts as
    empty, and every document ends with ``end_id``. Rows without a doc_id come
    first; repeated rows are all written. Other columns are not read.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, shard, at = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(part, TEXTS_AT_ONCE)
                ids = [x + end for x in one.encode(rows.column(1).to_pylist())]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), shard, dtype=np.int32)), rows.column(0),
                     pa.array(at + ends - sizes), pa.array(sizes), tokens],
                    ["shard", "doc_id", "shard_start", "n_tokens", "tokens"])
                at += int(sizes.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(run, "shard int, doc_id long, shard_start long, n_tokens long, tokens array<int>")
     .write.option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and tokens; ``start`` counts the ids of all documents before.

    A query that leaves out ``tokens`` does not read them, and a filter on doc_id
    skips row groups and pages.
    """
    files = spark.read.parquet(path)
    # One row per file, at most some thousands at any size of the ids.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("offset") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to token files and return what the files hold per document."""
    path = shared_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_checksums(read_token_files(spark, path))
