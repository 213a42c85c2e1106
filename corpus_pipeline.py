"""Prepare a training corpus from the table of documents, stage by stage.

Every stage works on all that the one before it kept, and its result is stored
before the next one starts: a failed run can resume there, and a lost executor
costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.mixing import mix, word_count
from feedrecon.llm.near_duplicates import near_duplicates
from feedrecon.llm.piece_codec import default_model, encode_texts
from feedrecon.llm.quality import keep_good
from feedrecon.llm.secrets import find_secrets, redact
from feedrecon.llm.tables import preselected, read_table, stored
from feedrecon.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects, those without text among them."""
    return keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are nearly alike, keep the one with the smallest doc_id.

    Rows without a doc_id stay, and so do all rows that repeat a kept one.
    """
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "dropped")
    sure, others = preselected(docs, dropped, "doc_id")
    return sure.unionByName(others.join(dropped, "doc_id", "left_anti")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the name of its kind in place of every secret, and adjust n_chars."""
    found = find_secrets(docs, into="__secrets")
    text = F.when(F.size("__secrets") > 0, redact(F.col("text"), F.col("__secrets"))).otherwise(F.col("text"))
    count = F.when(F.size("__secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("text", text).withColumn("n_chars", count).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's weight asks for, copies as rows of their own."""
    mixed = mix(docs.withColumn("size", word_count(F.col("text"))), shared_dir(spark, "mix"))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                                                ).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of texts."""
    return encode_texts(docs, default_model()).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the encoded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
