"""Token files and SentencePiece ids against the libraries' own whole-text calls."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from feedrecon.llm import piece_codec, token_files
from feedrecon.session import shared_dir

FOLDER = os.environ["TOKENIZER_DIR"]
BPE = os.path.join(FOLDER, token_files.TOKENIZER_FILE)
PIECES = os.path.join(FOLDER, piece_codec.MODEL_FILE)


def made_up_texts(*more):
    rng = random.Random(1)
    parts = [*" \t\n\r\x1c\xa0ab.,'1é漢😀▁\0", "the", "don't", " word", "  ", *more]
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]


def test_byte_ids_equal_the_library(monkeypatch):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(BPE)
    monkeypatch.setattr("feedrecon.llm.chunks.TABLE_CHARS", 50)
    texts = made_up_texts("<|endoftext|>", "<|")
    found = token_files.ByteEncoder(BPE).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_marks_after_words_are_encoded_once():
    from tokenizers import Tokenizer
    whole, encoder = Tokenizer.from_file(BPE), token_files.ByteEncoder(BPE)
    text = " ".join(f"{word}{marks}" for word in ("Côte", "ab", "the", "Zz") for marks in ("", "***", ".", "_-", "'s"))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert encoder._marks.cache_info().misses == 3


def test_token_files_read_back_in_order(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer
    whole, start, expected = Tokenizer.from_file(BPE), 0, []
    for row in sorted(odd_docs.collect(), key=lambda r: r["doc_id"]):
        ids = whole.encode(row["text"] or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    path = shared_dir(spark, "test_tokens")
    token_files.write_token_files(odd_docs, path, BPE)
    stored = token_files.read_token_files(spark, path)
    assert sorted(map(tuple, token_files.token_checksums(stored).collect())) == expected
    empty = shared_dir(spark, "test_tokens")
    token_files.write_token_files(no_docs, empty, BPE)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_lengths_are_read_without_ids(spark, odd_docs):
    path = shared_dir(spark, "test_tokens")
    token_files.write_token_files(odd_docs, path, BPE)
    plan = token_files.read_token_files(spark, path).select("doc_id", "n_tokens").where("doc_id = 3")
    scan = plan._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in scan and "GreaterThan" not in scan and "EqualTo(doc_id,3)" in scan


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor
    whole, codec = SentencePieceProcessor(model_file=PIECES), piece_codec.PieceCodec(PIECES)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for text in made_up_texts("▁▁"):
        ids = whole.encode(text)
        assert codec.encode(text).tolist() == ids, repr(text)
        assert codec.digest(text) == (len(ids), sha(",".join(map(str, ids))), sha(whole.decode(ids))), repr(text)


def test_encode_and_decode_tables(odd_docs, no_docs):
    encoded = piece_codec.encode_texts(odd_docs, PIECES)
    assert encoded.columns == odd_docs.columns
    assert encoded.count() == odd_docs.count()
    back = {r["doc_id"]: r["text"] for r in piece_codec.decode_ids(encoded, PIECES).collect()}
    for row in odd_docs.collect():
        assert back[row["doc_id"]] == (row["text"] or "").replace("▁", " ")
    assert piece_codec.encode_texts(no_docs, PIECES).count() == 0


@pytest.mark.parametrize("change", ["remove_extra_whitespaces", "escape_whitespaces"])
def test_models_that_cross_markers_are_refused(tmp_path, change):
    from sentencepiece import sentencepiece_model_pb2 as model_pb2
    model = model_pb2.ModelProto()
    with open(PIECES, "rb") as f:
        model.ParseFromString(f.read())
    setattr(model.normalizer_spec, change, change == "remove_extra_whitespaces")
    (tmp_path / "m.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        piece_codec.PieceCodec(str(tmp_path / "m.model"))
