"""Language identification from averaged embeddings of hashed letter triples.

A text is the mean of the embeddings of its triples; a linear softmax layer
turns the mean into a probability per language. Both are trained by stochastic
gradient descent. As the layer is linear, scoring needs only one number per
triple and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import fold, labelled_sample
from tidewater.llm.words import WORD, fold_case, text_slices

BITS = 14
SAMPLE_ROWS = 4000        # labelled documents that the model is fitted on, at most
UNKNOWN = "und"
_NONE = 1 << BITS         # triples that reach into the next text


def triples(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows [first, last), the hashed byte triple at each byte, and the texts' offsets.

    Case is folded and everything but letters and digits is a blank.
    """
    for first, last, data, offsets in text_slices(texts, 1 << 20):
        low = fold_case(data)
        low = np.where(WORD[low] & ((low < 48) | (low > 57)), low, np.uint8(32)).astype(np.uint32)
        found = np.full(len(low), _NONE, np.int64)
        found[:-2] = (low[:-2] | low[1:-1] << 8 | low[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        for back in (1, 2):
            cut = offsets[1:] - back
            found[cut[cut >= 0]] = _NONE
        yield first, last, found, offsets


@dataclass(frozen=True)
class Model:
    languages: list[str]
    votes: np.ndarray         # (triples + 1, languages); the last row is zero
    intercept: np.ndarray
    sharpness: float          # scales the votes so that scores match observed shares
    least: float              # scores below this are rejected

    def scores(self, votes: np.ndarray) -> np.ndarray:
        shifted = votes * self.sharpness
        shares = np.exp(shifted - shifted.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], size: int = 16, passes: int = 6, rate: float = 0.5,
        accuracy: float = 0.95) -> Model:
    """Train on rows of triple numbers, their shares of the text, and the language.

    Every tenth row is set aside: the sharpness minimises its log loss, and the
    rejection bound is the lowest score from which on its answers reach ``accuracy``.
    """
    languages = sorted({language for *_, language in rows})
    if not rows:
        return Model([UNKNOWN], np.zeros((_NONE + 1, 1)), np.zeros(1), 1.0, 0.0)
    rng = np.random.default_rng(0)
    embedding = rng.normal(0, 0.1, (_NONE + 1, size))
    layer, intercept = np.zeros((size, len(languages))), np.zeros(len(languages))
    target = [languages.index(language) for *_, language in rows]
    for epoch in range(passes):
        step = rate * (1 - epoch / passes)
        for i in rng.permutation(len(rows)):
            if i % 10 == 9:
                continue
            at, share, _ = rows[i]
            mean = share @ embedding[at]
            votes = mean @ layer + intercept
            error = np.exp(votes - votes.max())
            error /= error.sum()
            error[target[i]] -= 1
            embedding[at] -= step * 50 * np.outer(share, layer @ error)      # shares are small, so their rate is larger
            layer -= step * np.outer(mean, error)
            intercept -= step * 0.1 * error
    table = embedding @ layer
    table[_NONE] = 0
    model = Model(languages, table, intercept, 1.0, 0.0)
    aside = range(9, len(rows), 10)
    if not aside:
        return model
    votes = np.array([rows[i][1] @ table[rows[i][0]] + intercept for i in aside])
    truth = np.array([target[i] for i in aside])

    def loss(sharpness: float) -> float:
        shares = Model(languages, table, intercept, sharpness, 0.0).scores(votes)
        one_more_error = -np.log(1 - shares.max(axis=1) + 1e-12).mean()      # so that no score claims certainty
        return one_more_error - np.log(shares[np.arange(len(truth)), truth] + 1e-12).sum()

    model = Model(languages, table, intercept, float(min(np.geomspace(0.02, 16, 40), key=loss)), 0.0)
    scores = model.scores(votes)
    order = np.argsort(-scores.max(axis=1))
    right = np.cumsum(scores.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= accuracy)
    least = float(scores.max(axis=1)[order[good[-1]]]) if len(good) and good[-1] < len(order) - 1 else 0.0
    return Model(model.languages, table, intercept, model.sharpness, least)


def train(sample: DataFrame) -> Model:
    """Fit a model on rows with ``doc_id``, ``text`` and ``label`` (the language)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, offsets in triples(batch["text"]):
                rows = [np.unique(found[a:b][found[a:b] != _NONE], return_counts=True) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, last - first), "label": batch["label"].slice(first, last - first),
                    "found": pa.array([at.astype("<i4").tobytes() for at, _ in rows], pa.binary()),
                    "share": pa.array([(n / max(1, n.sum())).astype("<f4").tobytes() for _, n in rows], pa.binary())})

    rows = sample.select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(
        counted, "doc_id long, label string, found binary, share binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["found"]))
    return fit([(np.frombuffer(r["found"], "<i4"), np.frombuffer(r["share"], "<f4").astype(float), r["label"]) for r in rows])


def language(text: Column, model: Model) -> Column:
    """A struct: ``lang`` (a learnt one), its calibrated ``score`` and whether it is ``accepted``.

    A text that is NULL or has no letter is ``und`` with score 0 and isn't accepted.
    """
    def guess(texts: pa.Array) -> pa.Array:
        votes = np.tile(model.intercept, (len(texts), 1))
        for first, last, found, offsets in triples(texts):
            n = np.maximum(1, np.diff(offsets) - 2)
            long = np.diff(offsets) > 2
            for k in range(len(model.languages) if long.any() else 0):
                sums = np.add.reduceat(model.votes[:, k][found], offsets[:-1][long])
                votes[first:last, k][long] += sums / n[long]
        scores = model.scores(votes)
        best = scores.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[scores.argmax(axis=1)], pa.string()),
                                           pa.array(best), pa.array(best >= model.least)], ["lang", "score", "accepted"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)),
                  F.arrow_udf(guess, "lang string, score double, accepted boolean")(text)).otherwise(unknown)


def language_predictions(docs: DataFrame, parts: int = 4, held_out: int = 2) -> DataFrame:
    """Predict the language of every document; ``lang`` is learnt only outside the held-out part of the ids.

    Columns: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted``.
    """
    known = docs.select("doc_id", "lang").filter(fold(F.col("doc_id"), parts) != held_out)
    model = train(labelled_sample(docs, known, "lang", SAMPLE_ROWS))
    return docs.select("doc_id", (fold(F.col("doc_id"), parts) == held_out).alias("held_out"),
                       language(F.col("text"), model).alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.accepted")
