"""Links between embeddings that point in nearly the same direction.

Vectors are compared where random hyperplanes put them in one bucket, in enough
tables for the stated recall. First only codes travel: one bit per dimension of
the randomly rotated vector, with a factor that corrects for what the bits lose.
Code and rotated vector of a pair give an unbiased estimate of its cosine, and an
error bound says which pairs may reach the threshold. Only their vectors are then
brought together and compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.shared import stored
from tidewater.llm.whitening import usable

RECALL = 0.9999                 # of pairs right at the threshold; closer pairs are missed far more rarely
BUCKET = 1024                   # vectors that a bucket should hold when directions are spread evenly
PART = 2048                     # fuller buckets are split into parts, which are compared two by two
ERRORS = 5.5                    # standard errors that an estimate may lie below the threshold
TILE = 512                      # rows compared with all others at once

KEY = ["label", "size", "table", "bucket", "low", "high"]


@lru_cache(maxsize=8)
def _rotations(size: int, count: int) -> np.ndarray:
    """``count`` random rotations of a space, stacked: the same in every task."""
    rng = np.random.default_rng(size)
    return np.vstack([np.linalg.qr(rng.standard_normal((size, size)))[0].T for _ in range(count)])


def _units(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length, scaled to length one; first by their largest entry, so that no square overflows."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_codes(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Codes of vectors with ``id``, ``label``, ``size`` and ``vector``.

    ``code`` holds the signs of the rotated unit vector and ``factor`` their inner
    product with it; ``levels`` and ``step`` keep the rotated vector itself, in 8 bits
    a dimension. ``buckets`` has the vector's bucket in each table, of ``bits`` hyperplanes.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["size"])
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                turned = _units(some["vector"], size) @ _rotations(size, 1 + ceil(bits * tables / size)).T
                planes = turned[:, size:size + bits * tables].reshape(len(turned), tables, bits) > 0
                turned = turned[:, :size]
                step = np.abs(turned).max(axis=1) / 127
                yield pa.RecordBatch.from_arrays([
                    some["id"], some["label"], some["size"],
                    pa.array(list(planes @ (1 << np.arange(bits)))),
                    pa.array([row.tobytes() for row in np.packbits(turned > 0, axis=1)]),
                    pa.array(np.abs(turned).sum(axis=1) / np.sqrt(size)),
                    pa.array([row.tobytes() for row in np.rint(turned / step[:, None]).astype("i1")]),
                    pa.array(step)], ["id", "label", "size", "buckets", "code", "factor", "levels", "step"])

    return vectors.select("id", "label", "size", "vector").mapInArrow(
        encode, "id long, label string, size int, buckets array<long>, code binary, factor double, levels binary, step double")


def _bucketed(codes: DataFrame) -> DataFrame:
    """Each vector once per table, with ``low`` and ``high``: the two parts of its bucket that are compared.

    Buckets of up to ``PART`` vectors have one part.
    """
    placed = codes.select("*", F.posexplode("buckets").alias("table", "bucket"))
    own = KEY[:4]
    large = (placed.groupBy(own).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > PART)
             .select(*own, F.ceil(F.col("n") / PART).alias("parts")))
    return (placed.join(large, own, "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))


def _pairs(table: pa.Table, near) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, a tile at a time, that ``near`` accepts and no earlier table has brought together.

    In a comparison of two parts, pairs within one part are left to that part's own comparison.
    """
    part = np.asarray(table["part"])
    nth = table["table"][0].as_py()
    buckets = np.array(table["buckets"].to_pylist())[:, :nth]
    two = table["low"][0] != table["high"][0]
    for first in range(0, len(part), TILE):
        a, b = np.nonzero(near(slice(first, first + TILE)))
        a += first
        keep = (a < b) & ((part[a] != part[b]) if two else True)
        a, b = a[keep], b[keep]
        new = np.ones(len(a), bool)
        for t in range(nth):
            new &= buckets[a, t] != buckets[b, t]
        yield a[new], b[new]


def _promising(table: pa.Table, threshold: float) -> pa.Table:
    """The rows of a bucket that, as far as their codes tell, may have a partner in it."""
    size = table["size"][0].as_py()
    signs = np.unpackbits(np.frombuffer(b"".join(table["code"].to_pylist()), "u1").reshape(len(table), -1), axis=1, count=size)
    signs = (signs * np.float32(2) - 1) / np.float32(np.sqrt(size))
    turned = np.frombuffer(b"".join(table["levels"].to_pylist()), "i1").reshape(-1, size) * np.asarray(table["step"], "f4")[:, None]
    factor = np.asarray(table["factor"])
    error = np.sqrt((1 - threshold ** 2) * np.maximum(1 - factor ** 2, 0) / max(size - 1, 1)) / factor
    least = (threshold - 0.01 - ERRORS * error).astype("f4")                       # 0.01 for the rounding to 8 bits
    scaled = (signs / factor[:, None].astype("f4")).T
    found = np.zeros(len(table), bool)
    for a, b in _pairs(table, lambda rows: turned[rows] @ scaled >= least):
        found[a] = found[b] = True
    return table.select(["id", *KEY, "part", "buckets"]).filter(pa.array(found))


def _linked(table: pa.Table, threshold: float) -> pa.Table:
    """Exact links within a bucket: each linked vector's number of them and the least id it is connected to here."""
    units = _units(table["vector"].combine_chunks(), table["size"][0].as_py())
    ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    for a, b in _pairs(table, lambda rows: units[rows] @ units.T >= threshold):
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while (root[a] != root[b]).any():                                          # spread the least id over this tile's links
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "root": root[some]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked with it), ``component_id`` (the least ``vec_id`` reachable by links) and
    ``kept`` (whether it is that one). Vectors link with nothing if their label or
    id is NULL, or if they are NULL, empty, all zero, or hold NULL or non-finite numbers;
    so do vectors of different length. Rows that repeat a vector and its label are
    copies of each other. Different vectors under one ``vec_id`` share their links.
    """
    fit = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    named = stored(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.when(fit, F.col("embedding")).alias("vector"))
                   .withColumn("twin", F.when(F.col("vector").isNotNull(), F.struct(
                       F.xxhash64("label", "vector").alias("a"), F.xxhash64("vector", F.lit(1)).alias("b")))), "vectors")
    distinct = stored(named.filter("twin is not null").groupBy("twin").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector")), "distinct-vectors")

    most = distinct.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, ceil(log2(most / BUCKET)))
    tables = 1 if not bits else ceil(log(1 - RECALL) / log(1 - (1 - acos(threshold) / pi) ** bits))
    codes = stored(vector_codes(distinct, bits, tables), "vector-codes")

    promising = _bucketed(codes).groupBy(KEY).applyInArrow(
        lambda table: _promising(table, threshold),
        "id long, label string, size int, table int, bucket long, low long, high long, part long, buckets array<long>")
    found = stored(promising.join(distinct.select("id", "vector", "copies"), "id").groupBy(KEY).applyInArrow(
        lambda table: _linked(table, threshold), "id long, links long, root long"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select("id", "root"))
    result = (distinct.select("twin", "id", "copies").join(counts, "id", "left").join(roots, "id", "left")
              .select("twin", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")))
    return (named.select("vec_id", "twin").join(result, "twin", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
