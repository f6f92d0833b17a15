"""The operators of this package applied to the standard tables.

Each function takes (spark, folder of tables) and works on whole tables and
whole texts.  Vocabulary files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    byte_bpe,
    filter_audit,
    html_text,
    language,
    line_quality,
    near_duplicates,
    packing,
    secret_scan,
    sentence_pieces,
    token_files,
    top_k,
    whitening,
)
from ordermart.session import scratch_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), ranks)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def token_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to binary files and read all records back."""
    files = scratch_location(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, _vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdicts of every document."""
    return line_quality.judge_texts(_table(spark, folder, "documents")).drop("clean_text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, through a new ledger of scanned contents."""
    ledger = scratch_location(spark, "secret-ledger")
    return secret_scan.findings_digest(secret_scan.scan_texts(_table(spark, folder, "documents"), ledger))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    vocabulary = _vocabulary("piece_bpe_32k.model")
    model = language.train(documents.where(~held_out), vocabulary)
    predicted = language.predict(documents, model, vocabulary)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract_text(pages, key="page").select("page.page_id", "page.url", "text", "n_chars")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters."""
    return filter_audit.audit_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four main components of all different vectors, scaled to unit variance."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text they decode to."""
    return sentence_pieces.round_trip_digests(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))
