import os
import re

import corpus_pipeline
from tests.llm import odd


def test_each_stage_keeps_the_columns_and_takes_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes
        docs = corpus_pipeline.stored(after, "test-stage")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.6 * counts[0]
    assert not docs.filter(docs.text.rlike(r"[a-z]@[a-z0-9]+\.")).count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_stages_take_odd_and_empty_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for docs in (odd.documents(spark), odd.documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            got = stage(spark, docs, folder)
            assert got.count() >= 0 and (re.search("pack", stage.__name__) or got.columns == docs.columns)


def test_columns_named_like_an_operators_own_keep_their_values(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    names = ["kept", "log_ratio", "_key", "_text_hash", "benchmark_items", "_found", "_quality", "class_id", "n", "first", "column_3"]
    docs = odd.documents(spark).selectExpr("*", *[f"concat('{name} ', doc_id) as {name}" for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        rows = after.filter("doc_id is not null").collect()
        assert rows and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)
