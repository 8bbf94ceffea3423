"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.contamination import find_benchmark_items
from tidewater.llm.near_duplicates import without_near_duplicates
from tidewater.llm.packing import packed_documents
from tidewater.llm.personal import mask_personal_data
from tidewater.llm.quality import importance_resampled
from tidewater.llm.queries import tokenizer_file
from tidewater.llm.shared import stored


def _apart(docs: DataFrame, operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator while all columns but ``doc_id`` and ``text`` have neutral names, so that none clashes with its own."""
    names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    done = operate(docs.select(*[docs[c].alias(neutral) for c, neutral in names.items()]))
    return done.select(*[F.col(neutral).alias(c) for c, neutral in names.items()])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling draws; the others go."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _apart(docs, lambda d: importance_resampled(d, labels).filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _apart(docs, without_near_duplicates)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _apart(docs, lambda d: find_benchmark_items(d, benchmark).filter(F.size("benchmark_items") == 0))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return _apart(docs, mask_personal_data).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in pieces, with each piece's place in a training sequence."""
    return packed_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
