"""Bounded samples of labelled documents, the only rows that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, parts: int) -> Column:
    """The part of a document in a split that depends only on its id (NULL: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents.

    The rows are those whose hashed ids are smallest, whatever the size of the
    tables; only their ids are broadcast. NULL labels and ids don't count.
    """
    chosen = (labels.select("doc_id", F.col(label).alias("label")).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
