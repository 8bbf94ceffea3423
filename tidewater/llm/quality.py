"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of documents labelled good and
one of the whole corpus, give each text a log ratio: how much likelier the good
model makes it. Gumbel noise on the ratios and a cut at the k-th largest key
draw k documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import bound_batches, kept_in_worker, stored
from tidewater.llm.words import BASE, SPACE, WORD, fold_case, hash_spans, mix, runs, text_slices

BITS = 14
SAMPLE_ROWS = 20_000      # labelled documents that fit the good model and the bound, at most
_KIND = np.where(SPACE, 0, np.where(WORD, 1, 2)).astype(np.uint8)
_AGAIN = np.uint64(0x5851F42D4C957F2D)


def ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed tokens and token pairs: rows [first, last), the hashes, and the row of each.

    Tokens are words and runs of punctuation. A token that repeats the one
    before it becomes the same "again" token whatever it is, as the words of a
    corpus are too many to learn each one's repeats.
    """
    for first, last, data, offsets in text_slices(texts, 1 << 21):
        low = fold_case(data)
        starts, ends = runs(_KIND[low], offsets)
        token, doc = hash_spans(low, starts, ends), np.searchsorted(offsets, starts, "right") - 1
        same = doc[1:] == doc[:-1]
        again = same & (token[1:] == token[:-1])
        token[1:][again] = _AGAIN
        pair = mix(token[:-1][same] * BASE + token[1:][same])
        yield first, last, (np.concatenate([token, pair]) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([doc, doc[1:][same]])


def ratio_table(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratios of the good model to the corpus model per hashed n-gram.

    The corpus model counts the n-grams of all documents. ``good`` is a bounded
    table of ``doc_id``. Tasks add up their counts first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_in_worker()
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            chosen = np.asarray(batch["good"].fill_null(False))
            for first, last, found, doc in ngrams(batch["text"]):
                total[0] += np.bincount(found, minlength=1 << BITS)
                total[1] += np.bincount(found[chosen[first:last][doc]], minlength=1 << BITS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"ngram": used, "n": total[0][used], "n_good": total[1][used]})

    marked = docs.select("doc_id", "text").join(F.broadcast(good.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left")
    rows = (marked.select("text", "good").mapInArrow(count, "ngram long, n long, n_good long")
            .groupBy("ngram").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).toPandas())   # at most 2**BITS rows
    counts = np.full((2, 1 << BITS), 0.1)
    counts[:, rows["ngram"]] += rows[["n", "n_good"]].to_numpy().T
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def log_ratio(text: Column, table: np.ndarray) -> Column:
    """How much likelier the good model makes a text, as a sum over its n-grams (empty: 0)."""
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, last, found, doc in ngrams(texts):
            out[first:last] = np.bincount(doc, table[found], last - first)
        return pa.array(out)

    return F.arrow_udf(score, "double")(text)


def accepting_bound(ratios: np.ndarray, good: np.ndarray, caution: float = 10.0) -> float:
    """The log ratio that separates labelled good documents best from the others.

    Losing a share of the good documents costs ``caution`` times as much as
    keeping that share of the others. Among equally good bounds, the middle of
    the widest gap is taken. Without examples of both kinds everything is accepted.
    """
    if good.all() or not good.any():
        return float("-inf")
    order = np.argsort(ratios, kind="stable")
    x, y = ratios[order], good[order]
    missed = np.concatenate([[0], np.cumsum(y)]) / y.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~y)]) / (~y).sum()
    cost = caution * missed + passed
    gaps = np.concatenate([[0], np.diff(x), [0]])
    best = np.flatnonzero(cost <= cost.min() + 1e-9)
    at = best[np.argmax(gaps[best])]
    return float(x[0] - 1 if at == 0 else x[-1] + 1 if at == len(x) else (x[at - 1] + x[at]) / 2)


def kth_largest(keys: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value of a column, found by counting in ever finer ranges."""
    low, high = keys.agg(F.min(column), F.max(column)).first()
    while True:
        inside = keys.filter(F.col(column).between(low, high))
        width = (high - low) / 1000
        if width <= abs(high) * 1e-14:
            return low
        part = F.least(F.floor((F.lit(high) - F.col(column)) / width), F.lit(999))
        ranges = sorted(tuple(r) for r in inside.groupBy(part.alias("part")).agg(
            F.count(F.lit(1)), F.min(column), F.max(column)).collect())                        # at most 1,000 rows
        for _, n, least, most in ranges:
            if k <= n:
                break
            k -= n
        low, high = least, most
        if n <= few:
            rest = keys.filter(F.col(column).between(low, high)).select(column).orderBy(F.desc(column)).limit(k)
            return rest.agg(F.min(column)).first()[0]


def importance_resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``log_ratio`` and ``kept`` to documents: the draw of good documents from all.

    k is the number of documents whose ratio passes the bound learnt from
    labels; Gumbel top-k then draws k of them all. The noise depends only on
    ``doc_id``, so a repeated task draws alike. Ratios differ by far more than
    the noise where quality differs, so it decides only near the bound. Rows
    with equal ids and texts share their fate. NULL texts are empty. The
    result is a stored table with all columns of ``docs``.
    """
    bound_batches(docs.sparkSession)
    known = (labels.select("doc_id", F.col("quality").alias("_quality")).dropna().dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).toPandas())            # numbers only
    sample = docs.sparkSession.createDataFrame(known, "doc_id long, _quality int")
    table = ratio_table(docs, sample.filter("_quality = 1"))
    uniform = (F.pmod(F.xxhash64(F.lit("gumbel"), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = stored(docs.withColumn("log_ratio", log_ratio(F.col("text"), table))
                    .withColumn("_key", F.col("log_ratio") - F.log(-F.log(uniform))), "importance")
    seen = scored.select("doc_id", "log_ratio").join(F.broadcast(sample), "doc_id").toPandas()   # at most SAMPLE_ROWS documents
    bound = accepting_bound(seen["log_ratio"].to_numpy(), seen["_quality"].to_numpy() == 1)
    k = scored.filter(F.col("log_ratio") >= bound).count()
    cut = kth_largest(scored, "_key", k) if k else float("inf")
    return scored.withColumn("kept", F.col("_key") >= cut).drop("_key")
