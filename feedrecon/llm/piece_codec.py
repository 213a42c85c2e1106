"""Encode texts into SentencePiece ids and decode them again.

Method: a distinct-chunk table. In the models this module accepts, no piece has
a whitespace marker after another character, so no merge crosses from a word into
the marker of the next one. Each distinct marked word is segmented and decoded
once per worker, and a text's ids are joined back by position. The result equals
the library's for the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType

from feedrecon.llm.chunks import ChunkTable
from feedrecon.llm.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_RUNS = re.compile("^[^ ]+| +[^ ]*")


class PieceCodec:
    """Whole texts to ids and back with one SentencePiece model."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        self._model = SentencePieceProcessor(model_file=model_file)
        proto = model_pb2.ModelProto()
        proto.ParseFromString(self._model.serialized_model_proto())
        rules = proto.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or any(MARKER in p.piece.lstrip(MARKER) for p in proto.pieces)):
            raise ValueError("the model's pieces or its normalization can cross whitespace markers")
        self._listed: list[str] = []  # each word's ids, comma-joined
        self._texts: list[str] = []  # what they decode to
        self._table = ChunkTable(self._add, self._cut)

    def _cut(self, kept: int) -> None:
        del self._listed[kept:], self._texts[kept:]

    def _add(self, words: list[str]) -> None:
        # The library puts one marker before every text, which is the marker
        # that the split took off the word. It puts none before an empty text.
        ids = [x or [self._model.piece_to_id(MARKER)] for x in self._model.encode(words, num_threads=1)]
        self._listed += [",".join(map(str, x)) for x in ids]
        # Nearly always the word itself, which needs no second copy.
        self._texts += [w if w == t else t for w, t in zip(words, self._model.decode(ids, num_threads=1))]

    def _words(self, text: str) -> list[int]:
        text = text.replace(MARKER, " ")  # the model's own name for a space
        if "  " in text or text.startswith(" "):
            # Markers that follow each other may merge: they stay with their word.
            words = [x[1:] for x in _RUNS.findall(" " + text)]
        else:
            words = text.split(" ")
        return self._table.numbers(words)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null and for the empty text."""
        listed = ",".join(map(self._listed.__getitem__, self._words(text))) if text else ""
        return np.fromstring(listed, dtype=np.int32, sep=",")

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """(number of ids, SHA-256 of the ids listed with commas, SHA-256 of the decoded text)."""
        if not text:
            return 0, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest()
        words = self._words(text)
        listed = ",".join(map(self._listed.__getitem__, words))
        decoded = " ".join(map(self._texts.__getitem__, words))
        return (listed.count(",") + 1, hashlib.sha256(listed.encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(list(ids))


@lru_cache(maxsize=1)
def codec(model_file: str) -> PieceCodec:
    """One codec per worker process, kept from task to task."""
    return PieceCodec(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _with_columns(docs: DataFrame, model_file: str, text: str, made: list[tuple[str, pa.DataType, DataType]],
                  values) -> DataFrame:
    """``docs`` with the columns ``made``, which ``values(codec, text)`` gives as a tuple."""
    names = [name for name, _, _ in made]
    kept = [c for c in docs.columns if c not in names]
    read = kept if text in kept else [*kept, text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = codec(model_file)
        for batch in batches:
            texts = batch.column(read.index(text))
            rows = [values(one, texts[i].as_py()) for i in range(batch.num_rows)]
            columns = [pa.array([r[k] for r in rows], kind) for k, (_, kind, _) in enumerate(made)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *columns], [*kept, *names])

    schema = docs.select(*kept).schema
    for name, _, kind in made:
        schema = schema.add(name, kind)
    return docs.select(*read).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``ids`` of token ids, without begin or end ids.

    A null text and an empty one have no ids. Every row is kept, repeated rows
    included; a column that is already named ``ids`` is replaced.
    """
    return _with_columns(docs, model_file, text, [(ids, pa.list_(pa.int32()), ArrayType(IntegerType()))],
                         lambda one, t: (one.encode(t),))


def decode_ids(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with a column ``text`` decoded from its ids; null ids give an empty text."""
    return _with_columns(encoded, model_file, ids, [(text, pa.string(), StringType())],
                         lambda one, i: (one.decode(i or []),))


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of ids, and digests of the ids and of the decoded text."""
    return _with_columns(
        docs.select("doc_id", "text"), model_file, "text",
        [("n_tokens", pa.int64(), LongType()), ("ids_sha256", pa.string(), StringType()),
         ("decoded_sha256", pa.string(), StringType())],
        lambda one, t: one.digest(t)).drop("text")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents: n_tokens, ids_sha256 and decoded_sha256 per document."""
    return encoding_digests(read_table(spark, folder, "documents"), default_model())
