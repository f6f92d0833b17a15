"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents so far, folder of tables) and returns what it
keeps.  ``run`` writes every stage's result as Parquet and reads it again, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import language, line_quality, near_duplicates, packing, secret_scan
from ordermart.session import scratch_location


def clean_and_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole."""
    others = F.struct([c for c in docs.columns if c != "text"])
    judged = line_quality.judge_texts(docs.select(others.alias("row"), "text"), key="row").where("kept")
    kept = judged.select("row.*", F.col("clean_text").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set the language to the one that the text is in; documents without letters go.

    It is learned from the languages given, so a few wrong or missing ones are put right.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.train(docs, vocabulary)
    predicted = language.predict(docs.select(F.struct("*").alias("row"), "text"), model, vocabulary, key="row")
    known = predicted.where(F.col("lang_pred") != language.UNKNOWN)
    return known.select(*((F.col("lang_pred") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates: that with the least id, or one without id if none has any.

    Documents are told apart by id and text, so ids may be missing or repeated.
    """
    digest = F.md5(F.col("text").cast("string").cast("binary"))
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest")))
    classes = near_duplicates.near_duplicate_classes(keyed, key="_key")
    first = classes.where("_key = class_id").select("_key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    redacted = secret_scan.redact(docs, scratch_location(spark, "secret-ledger"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean_and_filter),
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        kept = scratch_location(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
