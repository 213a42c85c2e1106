"""Round trips of conversations and archives, and the whole pipeline."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedrecon.llm import chat, warc
from feedrecon.session import shared_dir

# Conversations made up for the test; some texts hold the template's control strings.
CONTROL = "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\| <| \\"


def test_conversations_read_back(spark):
    rows = [(1, 0, "system", CONTROL), (1, 1, "user", None), (1, 2, "assistant", CONTROL), (2, 0, "assistant", "hi"),
            (3, 0, "user", "a"), (3, 1, "assistant", "b"), (3, 1, "assistant", "b"), (4, None, None, "x"),
            (5, 0, "odd\nrole%0A", CONTROL), (6, 0, "user", "no answer")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    made = chat.format_conversations(turns.repartition(4)).withColumn("text", chat.formatted_text(F.col("segments")))
    found = {r["conv_id"]: r for r in made.select("*", chat.read_turns(F.col("text")).alias("read"),
                                                  chat.learned_text(F.col("segments")).alias("learned")).collect()}
    for conv in range(1, 7):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in found[conv]["read"]] == own
        assert found[conv]["learned"] == "".join(text for role, text in own if role == "assistant")
    assert [found[c]["out_of_order"] for c in range(1, 7)] == [None, 0, 2, 0, 0, 1]
    assert chat.format_conversations(turns.where("false")).count() == 0


@pytest.mark.parametrize("block_bytes", [97, 1000, 1 << 20])
def test_archives_read_back(spark, block_bytes):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [None, "", inner * 3, "é漢" * 100, inner, "é漢" * 100, "\r\n\r\n", *(f"WARC/1.1\r\nContent-Length: {n}\r\n\r\n" for n in (9999999, "9" * 20, "9" * 5000, "x", "\u0663"))]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://example.org/a b{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(2)
    path = shared_dir(spark, "test_archives")
    warc.write_archives(pages, path)
    found = {}
    for r in warc.read_archives(spark, path, block_bytes).collect():
        headers = dict(r["headers"])
        assert headers["warc-record-id"] not in found
        found[headers["warc-record-id"]] = (headers["warc-type"], headers.get("warc-refers-to"),
                                            bytes(r["block"]).partition(b"\r\n\r\n")[2].decode())
    page = "<urn:page:{}>".format
    last = {h or "": i for i, h in enumerate(html)}
    assert found == {page(i): ("response", None, h or "") if last[h or ""] == i else ("revisit", page(last[h or ""]), "")
                     for i, h in enumerate(html)}


@pytest.mark.parametrize("block_bytes", [50, 1 << 20])
def test_compressed_archives_read_back(spark, block_bytes, tmp_path):
    # Made-up records; the payload of one is itself a compressed record.
    record = lambda body: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    bodies = [b"", b"a" * 5000, gzip.compress(record(b"inner")), bytes(range(256)) * 9, b"\x1f\x8b\x08" * 50]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record(b)) for b in bodies))
    (tmp_path / "b.warc").write_bytes(b"".join(map(record, bodies)))
    found = warc.read_archives(spark, str(tmp_path), block_bytes).orderBy("path", "at").collect()
    assert [bytes(r["block"]) for r in found] == bodies * 2


def test_archive_report_counts_whole_payloads(spark):
    html = [None, "", "x", "é漢" * 70_000, "x", "\r\n\r\nHTTP/1.1", "x", "WARC/1.1\r\nContent-Length: 1\r\n\r\n"]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    last = {h or "": i for i, h in enumerate(html)}
    due = []
    for i, h in enumerate(h or "" for h in html):
        digest = base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        due.append((i, len(h.encode()), digest, *(("response", None) if last[h] == i else ("revisit", last[h]))))
    assert sorted(map(tuple, warc.archived(pages.repartition(2)).collect())) == due
    assert warc.archived(pages.where("false")).count() == 0


def test_pipeline_stages(spark, odd_docs):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good, "en", "a", 1), (2, good + " more", "en", "a", 1), (3, good[::-1] + " password=abcdef1234", "en", "b", 1),
            (4, "# $ % " * 60, "en", "b", 1), (5, None, None, None, None), (None, good[5:300] * 2, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        path = shared_dir(spark, "test_pipeline")
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    ids = {name: {r["doc_id"] for r in found} for name, found in seen.items()}
    assert 4 not in ids["quality rules"] and 5 not in ids["quality rules"] and {1, 2, 3} <= ids["quality rules"]
    assert ids["near duplicates"] >= {1, 3} and 2 not in ids["near duplicates"]
    redacted = next(r for r in seen["secret scan"] if r["doc_id"] == 3)
    assert redacted["text"].endswith(" <assign>") and redacted["n_chars"] == len(redacted["text"])
    assert len(seen["piece encoding"]) == len(seen["source mixing"]) > 0
    empty = docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
