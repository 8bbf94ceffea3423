import os

import numpy as np
import pytest

from tests.llm import odd
from tidewater.llm.language import language_predictions
from tidewater.llm.quality import accepting_bound, importance_resampled, kth_largest
from tidewater.llm.toxicity import toxicity_scores


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    """All documents of the larger sample with their labels, and the odd rows."""
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))
    docs = read("documents").select("doc_id", "text", "lang")
    return docs.union(odd.documents(spark).selectExpr("doc_id - 1000", "text", "lang")), read("labels")


def test_toxicity_ranks_held_out_documents(tables):
    docs, labels = tables
    scored = toxicity_scores(docs, labels)
    rows = scored.join(labels, "doc_id").filter("held_out").toPandas()
    good, bad = rows["score"][rows["toxic"] == 0], rows["score"][rows["toxic"] == 1]
    assert np.mean(bad.to_numpy()[:, None] > good.to_numpy()) > 0.95
    assert (good >= 0.5).mean() < 0.01 and (bad >= 0.5).mean() > 0.6
    assert scored.filter("score between 0 and 1 and predicted = int(score >= 0.5)").count() == docs.count()


def test_language_of_held_out_documents(tables):
    docs, _ = tables
    rows = language_predictions(docs).toPandas()
    assert len(rows) == docs.count()
    held = rows[rows["held_out"] & (rows["doc_id"] >= 0)].merge(docs.filter("doc_id >= 0").toPandas(), on="doc_id")
    assert (held["lang_pred"] == held["lang"]).mean() > 0.98
    blank = rows[rows["doc_id"].isin([10 - 1000, 11 - 1000, 12 - 1000, 13 - 1000])]
    assert set(blank["lang_pred"]) == {"und"} and not blank["accepted"].any()
    assert rows["score"].between(0, 1).all()


def test_quality_keeps_good_documents_and_drops_junk(tables):
    docs, labels = tables
    drawn = importance_resampled(docs, labels)
    assert drawn.count() == docs.count()
    rows = drawn.select("doc_id", "kept").join(labels, "doc_id").toPandas()
    assert rows["kept"][rows["quality"] == 1].mean() > 0.995 and rows["kept"][rows["quality"] == 0].mean() < 0.05


def test_models_without_rows_to_learn_from(spark):
    docs = odd.documents(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in toxicity_scores(docs, labels).collect()} == {0.5}
    assert importance_resampled(docs, labels).filter("kept").count() == docs.count()
    assert {r.lang_pred for r in language_predictions(docs.selectExpr("doc_id", "text", "string(null) as lang")).collect()} == {"und"}
    none = odd.documents(spark, [])
    assert not (toxicity_scores(none, labels).count() or importance_resampled(none, labels).count() or language_predictions(none).count())


def test_bound_lies_in_the_widest_gap():
    ratios, good = np.array([-9.0, -8.0, 1.0, 2.0, 3.0]), np.array([False, False, True, True, True])
    assert accepting_bound(ratios, good) == -3.5
    assert accepting_bound(ratios, good | True) == float("-inf")


def test_kth_largest_value(spark):
    values = np.random.default_rng(2).normal(size=30_000).round(3)
    keys = spark.createDataFrame([(float(v),) for v in values], "key double")
    for k in (1, 15_000, 29_999, 30_000):
        assert kth_largest(keys, "key", k, few=100) == np.sort(values)[-k]
