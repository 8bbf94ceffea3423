"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with follow-the-regularized-leader (FTRL-proximal): each
coordinate has a learning rate of its own, and the L1 penalty leaves most
weights at zero, so that the rest is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import fold, labelled_sample
from tidewater.llm.words import BASE, fold_case, hash_spans, mix, runs, text_slices, WORD

BITS = 20
SAMPLE_ROWS = 12_000      # labelled documents that the model is fitted on, at most
STEM = 6                  # bytes; inflected and compound words share their beginnings


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed words, word beginnings, word pairs and pairs with one word between, with repeats.

    Yields rows [first, last), the hashes, and the row of each hash.
    """
    for first, last, data, offsets in text_slices(texts, 1 << 21):
        low = fold_case(data)
        starts, ends = runs(WORD[low], offsets)
        word, doc = hash_spans(low, starts, ends), np.searchsorted(offsets, starts, "right") - 1
        stem = hash_spans(low, starts, np.minimum(ends, starts + STEM)) ^ BASE
        found, owner = [word, stem], [doc, doc]
        for gap in (1, 2):
            same = doc[gap:] == doc[:-gap]
            found.append(mix(word[:-gap][same] * BASE + word[gap:][same] + np.uint64(gap)))
            owner.append(doc[gap:][same])
        yield first, last, (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def ftrl(rows: list[tuple[np.ndarray, int]], alpha: float = 0.3, beta: float = 1.0, l1: float = 3.0,
         l2: float = 1.0, passes: int = 2) -> tuple[np.ndarray, float]:
    """Weights and intercept from rows of distinct feature numbers and a 0/1 label, in the given order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    zb = nb = 0.0
    weights = lambda zs, ns: np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(ns)) / alpha + l2))
    for _ in range(passes):
        for at, label in rows:
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            wb = -zb / ((beta + nb ** 0.5) / alpha)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + wb, -30, 30))) - label
            z[at] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
            n[at] = ns + g * g
            zb += g - ((nb + g * g) ** 0.5 - nb ** 0.5) / alpha * wb
            nb += g * g
    return weights(z, n), -zb / ((beta + nb ** 0.5) / alpha)


def train(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers, their weights and the intercept, from rows with ``doc_id``, ``text`` and 0/1 ``label``.

    Only distinct feature numbers of the sample's documents come to the driver.
    A sample without rows gives a model that scores everything 0.5.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, doc in features(batch["text"]):
                pairs = np.unique(doc << BITS | found)
                cuts = np.searchsorted(pairs, np.arange(last - first + 1) << BITS)
                low = (pairs & (1 << BITS) - 1).astype("<i4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, last - first), "label": batch["label"].slice(first, last - first),
                    "found": pa.array([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    rows = sample.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text").mapInArrow(
        hashed, "doc_id long, label int, found binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"] * 0x9E3779B97F4A7C15 % (1 << 64), r["found"]))
    w, intercept = ftrl([(np.frombuffer(r["found"], "<i4"), r["label"]) for r in rows])
    kept = np.flatnonzero(w)
    return kept, w[kept], float(intercept)


def toxicity(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """The probability that a text is toxic; a NULL or empty text gets that of the intercept alone."""
    kept, weights, intercept = model
    shared = None

    def score(texts: pa.Array) -> pa.Array:
        nonlocal shared
        if shared is None:
            shared = np.zeros(1 << BITS)
            shared[kept] = weights
        out = np.full(len(texts), intercept)
        for first, last, found, doc in features(texts):
            used = shared[found] != 0
            pairs = np.unique(doc[used] << BITS | found[used])                # each feature counts once a text
            out[first:last] += np.bincount(pairs >> BITS, shared[pairs & (1 << BITS) - 1], last - first)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return F.arrow_udf(score, "double")(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, parts: int = 5, held_out: int = 0) -> DataFrame:
    """Score every document; labels are learnt only outside the held-out part of the ids.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).
    """
    model = train(labelled_sample(docs, labels.filter(fold(F.col("doc_id"), parts) != held_out), "toxic", SAMPLE_ROWS))
    return docs.select("doc_id", (fold(F.col("doc_id"), parts) == held_out).alias("held_out"),
                       toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
