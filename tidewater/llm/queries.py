"""Corpus jobs over a folder of Parquet tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import (archives, contamination, fingerprints, language, near_duplicates, near_vectors,
                           packing, personal, quality, tokens, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in as few 1,024-token sequences as the search finds."""
    return packing.packing_digest(_table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and the number of its links."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    return personal.personal_data_digest(_table(spark, folder, "documents"))


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files and describe them as read back."""
    return tokens.token_file_digest(spark, _table(spark, folder, "documents"), tokenizer_file())


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt outside a held-out fifth."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC files and describe their records as read back."""
    return archives.archive_round_trip(spark, _table(spark, folder, "pages"))


def select_quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log ratio of the good to the corpus model, and whether it was drawn."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.importance_resampled(docs, _table(spark, folder, "labels")).drop("text")


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that every document holds (mostly none)."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return contamination.find_benchmark_items(docs, _table(spark, folder, "benchmark")).drop("text")


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt outside a held-out quarter."""
    return language.language_predictions(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links of every embedding to others of its label, and the least id it is connected to."""
    return near_vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))
