"""Near-duplicate documents: a Jaccard join on five-word shingles by chosen paths.

Each text is embedded as 64 min-hash values. A path samples one of its values,
chosen by the path so far, and splits the texts by it, again and again until the
buckets are small; at each step it goes on with 1 / 0.8 values on average, so
that similar texts keep meeting. Buckets are compared by brute force. Runs
repeat until a pair of similarity 0.8 is missed with a probability of one in a
hundred at most; more similar pairs are missed far more rarely. The groups of
candidates that this gives are then compared exactly, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.shared import bound_batches, stored
from tidewater.llm.words import BASE, mix, shingles, text_slices, words

SIMILARITY = 0.8
VALUES = 64
CANDIDATE = 40            # equal values of 64 from which on two texts may be similar
ALIKE = 58                # equal values from which on one text may stand for another in a bucket
BLOCK = 256               # texts of a group that are compared with as many others in one piece of work

_rng = np.random.default_rng(7)
_FACTORS = (_rng.integers(0, 1 << 31, VALUES, np.uint32) << np.uint32(1)) | np.uint32(1)


# --------------------------------------------------------------------- sketches
def _sketch(text: Column) -> Column:
    """A struct: ``same``, a hash of all words in order, and ``values``, a byte for each min-hash value.

    Both are NULL for a text without words.
    """
    def sketch(texts: pa.Array) -> pa.Array:
        same, values, none = [], [], np.zeros(len(texts), bool)
        for first, last, data, offsets in text_slices(texts, 1 << 21):
            found, bounds = words(data, offsets)
            runs, run_bounds = shingles(found, bounds)
            some = np.flatnonzero(np.diff(bounds))
            none[first:last] = np.diff(bounds) == 0
            place = np.arange(len(found)) - np.repeat(bounds[:-1], np.diff(bounds))
            mixed = mix((found + np.uint64(1)) * (2 * place.astype(np.uint64) + np.uint64(1)))
            whole = np.zeros((last - first, 2), np.uint64)
            least = np.zeros((last - first, VALUES), np.uint8)
            if len(some):
                whole[some, 0] = np.add.reduceat(mixed, bounds[:-1][some])
                whole[some, 1] = np.add.reduceat(mixed * mixed, bounds[:-1][some])
                low = (runs >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    value = np.minimum.reduceat(low * factor, run_bounds[:-1][some])
                    least[some, k] = value * np.uint32(0x9E3779B1) >> np.uint32(24)
            same += [row.tobytes() for row in whole]
            values += [row.tobytes() for row in least]
        return pa.StructArray.from_arrays([pa.array(same, pa.binary(), mask=none), pa.array(values, pa.binary(), mask=none)], ["same", "values"])

    return F.arrow_udf(sketch, "same binary, values binary")(text)


def _matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, VALUES)


# ------------------------------------------------------------------ chosen paths
def depth_and_runs(texts: int, recall: float = 0.99) -> tuple[int, int]:
    """Values on a path, so that few unrelated texts share it, and runs for the wanted recall."""
    depth = max(2, round(math.log(max(texts, 8) / 4) / math.log(1 / 0.06)))
    lost = 0.0
    for _ in range(depth):                                    # one value goes on, a second one in a quarter of the cases
        step = 1 - SIMILARITY + SIMILARITY * lost
        lost = 0.75 * step + 0.25 * step * step
    return depth, math.ceil(math.log(1 - recall) / math.log(lost))


def chosen_paths(values: np.ndarray, depth: int, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the paths that each row's values take."""
    row = np.tile(np.arange(len(values)), runs)
    path = np.repeat(mix(np.arange(1, runs + 1, dtype=np.uint64) * BASE), len(values))
    for _ in range(depth):
        draw = mix(path * BASE + np.uint64(1))
        first = (draw >> np.uint64(8) & np.uint64(63)).astype(np.int64)
        second = (first + 1 + (draw >> np.uint64(16)).astype(np.int64) % 63) % 64
        more = draw >> np.uint64(62) == 0                     # a quarter
        row, path = np.concatenate([row, row[more]]), np.concatenate([path, path[more]])
        value = np.concatenate([first, second[more]])
        path = mix(path * BASE + (value.astype(np.uint64) << np.uint64(8)) + values[row, value] + np.uint64(1))
    return row, path


def _stand_ins(path: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For rows sorted by path the row that stands for each: the first of its bucket if alike, else itself."""
    first = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
    leader = np.repeat(first, np.diff(first, append=len(path)))
    alike = (values[leader] == values).sum(axis=1) >= ALIKE
    return np.where(alike, leader, np.arange(len(path)))


def _linked(path: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For rows sorted by path the first row of each one's group of similar rows in its bucket."""
    root = np.arange(len(path))
    for apart in range(1, len(path)):
        i = np.flatnonzero(path[apart:] == path[:-apart])
        if not len(i):
            break
        i = i[root[i] != root[i + apart]]
        i = i[(values[i] == values[i + apart]).sum(axis=1) >= CANDIDATE]
        while len(i):
            a, b = root[i], root[i + apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            i = i[root[i] != root[i + apart]]
    return root


def candidate_links(texts: DataFrame, depth: int, runs: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all texts which meet on a path and look similar.

    ``texts`` has ``id`` and ``values``. Within each batch, near copies are
    linked to one of them, which alone goes on; a bucket of countless near copies
    thus sends a few rows per batch. What a bucket keeps in memory are texts
    that no other one stands for.
    """
    names, schema = ["path", "id", "values", "link"], "path long, id long, values binary, link long"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values = np.asarray(batch["id"]), _matrix(batch["values"])
            row, path = chosen_paths(values, depth, runs)
            order = np.lexsort((row, path))
            row, path = row[order], path[order]
            leader = _stand_ins(path, values[row])
            own = leader == np.arange(len(row))
            links = np.unique(np.stack([ids[row[~own]], ids[row[leader[~own]]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(path[own].view(np.int64)), pa.array(ids[row[own]]),
                                              pa.array([v.tobytes() for v in values[row[own]]], pa.binary()),
                                              pa.nulls(int(own.sum()), pa.int64())], names)
            yield pa.RecordBatch.from_arrays([pa.array(mix(links[0].astype(np.uint64)).view(np.int64)), pa.array(links[0]),
                                              pa.nulls(links.shape[1], pa.binary()), pa.array(links[1])], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, ids, values = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, VALUES), np.uint8)

        def links(of: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": of[of != to], "b": to[of != to]})

        for batch in batches:
            ready = batch.filter(batch["link"].is_valid())
            yield links(np.asarray(ready["id"]), np.asarray(ready["link"]))
            batch = batch.filter(batch["link"].is_null())
            path = np.concatenate([path, np.asarray(batch["path"])])
            ids, values = np.concatenate([ids, np.asarray(batch["id"])]), np.concatenate([values, _matrix(batch["values"])])
            if not len(path):
                continue
            done = int(np.searchsorted(path, path[-1]))        # the last bucket may go on in the next batch
            yield links(ids[:done], ids[_linked(path[:done], values[:done])])
            path, ids, values = path[done:], ids[done:], values[done:]
            leader = _stand_ins(path, values)
            yield links(ids, ids[leader])
            own = leader == np.arange(len(path))
            path, ids, values = path[own], ids[own], values[own]
        yield links(ids, ids[_linked(path, values)])

    return (texts.select("id", "values").mapInArrow(spread, schema).repartition("path").sortWithinPartitions("path")
            .mapInArrow(compare, "a long, b long").distinct())


# ------------------------------------------------------------- exact comparison
def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of 0.8 or more."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = np.array([[size[0], n := len(np.intersect1d(*sets, assume_unique=True))], [n, size[1]]])
    else:
        member, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
        _, number, count = np.unique(member, return_inverse=True, return_counts=True)
        shared = count[number] > 1
        owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
        order = np.argsort(number, kind="stable")
        owner, number = owner[order], number[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
            a, b = np.searchsorted(number, [low, low + 4096])
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[a:b], number[a:b] - low] = 1
            both += has @ has.T
        both[np.diag_indices(len(sets))] = size
    return both >= SIMILARITY * (size[:, None] + size - both) - 1e-6


def exact_links(groups: DataFrame) -> DataFrame:
    """Compare the texts of each candidate group exactly.

    ``groups`` has ``id``, ``root`` (the group), ``copies`` and ``text``. Large
    groups are split into blocks, and each pair of blocks is a piece of work of its
    own. Returns rows ``id``, ``links`` (documents similar to it in the piece,
    copies counted) and ``near``, the least id that links lead to within the piece.
    """
    def sets(texts: pa.Array) -> pa.Array:
        out = []
        for first, last, data, offsets in text_slices(texts, 1 << 21):
            runs, bounds = shingles(*words(data, offsets))
            out += [np.unique(runs[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
        return pa.array(out, pa.binary())

    def piece(rows: list[dict]) -> list[tuple[int, int, int]]:
        near = _similar([np.frombuffer(r["set"], np.uint64) for r in rows])
        own, ids = np.array([r["own"] for r in rows]), np.array([r["id"] for r in rows])
        if rows[0]["i"] != rows[0]["j"]:
            near &= own[:, None] != own
        np.fill_diagonal(near, False)
        links = near @ np.array([r["copies"] for r in rows])
        np.fill_diagonal(near, True)
        least, before = ids, None
        while before is None or (least != before).any():
            least, before = np.where(near, least, np.iinfo(np.int64).max).min(axis=1), least
        return list(zip(ids.tolist(), links.tolist(), least.tolist()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, key = [], None
        pack = lambda found: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "links", "near"])
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["root"], row["i"], row["j"]) != key:
                    found += piece(rows) if len(rows) > 1 else []
                    rows, key = [], (row["root"], row["i"], row["j"])
                rows.append(row)
            if found:
                yield pack(found)
        if len(rows) > 1:
            yield pack(piece(rows))

    blocks = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own, other = F.col("own"), F.col("other")
    pieces = (groups.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("set", F.arrow_udf(sets, "binary")("text"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("root", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "own", "id", "copies", "set"))
    return pieces.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").mapInArrow(compare, "id long, links long, near long")


def _classified(docs: DataFrame) -> DataFrame:
    """For every row ``doc_id``, ``text_hash``, ``n_links``, and ``class_id`` and ``class_hash``: the class's first row."""
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = stored(docs.select("doc_id", "text_hash", _sketch(F.col("text")).alias("sketch")).select(
        "doc_id", "text_hash", "sketch.*"), "sketches")
    # Texts are numbered in the order of their first documents, so the least number of a class leads to its first row.
    distinct = stored(sketches.filter("doc_id is not null and same is not null").groupBy("same").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count(F.lit(1)).alias("copies"), F.min("values").alias("values"))
        .orderBy("first").select(F.monotonically_increasing_id().alias("id"), "same", "first.*", "copies", "values"), "distinct-texts")
    groups = components(candidate_links(distinct, *depth_and_runs(distinct.count())))
    members = groups.join(distinct.select("id", "doc_id", "text_hash", "copies"), "id")
    key = ["doc_id", "text_hash"]
    exact = stored(exact_links(members.join(docs.dropna(), key).dropDuplicates(key)), "exact-links")
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))
    heads = distinct.select(F.col("id").alias("root"), F.col("doc_id").alias("class_id"), F.col("text_hash").alias("class_hash"))
    classes = components(exact.select("id", "near")).join(heads, "root").drop("root")
    of = (distinct.join(links, "id", "left").join(classes, "id", "left")
          .select("same", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_hash", "text_hash").alias("class_hash"),
                  (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return sketches.select(*key, F.when(F.col("doc_id").isNotNull(), F.col("same")).alias("same")).join(of, "same", "left").select(
        *key, F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_hash", "text_hash").alias("class_hash"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of near-duplicates of every document: ``doc_id``, ``class_id`` and ``n_links``.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more, or if their words are the same; ``n_links`` counts
    the documents linked to this one. Classes are connected by links;
    ``class_id`` is the least ``doc_id`` in the class. Case and punctuation don't
    matter. Texts of fewer than five words have one shingle; texts without any
    word, NULL ones included, are alone. A row without ``doc_id`` has no class and
    no links. Repeated rows count as copies; different texts under one ``doc_id``
    are compared like those of different documents.
    """
    return _classified(docs).select("doc_id", "class_id", "n_links")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class of near-duplicates, that with the least id.

    Of repeated rows (equal ``doc_id`` and text) one stays. Rows without ``doc_id`` all stay.
    """
    key = ["doc_id", "_text_hash"]
    rows = stored(_classified(docs).filter("doc_id is not null").withColumnRenamed("text_hash", "_text_hash").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.expr("class_id = doc_id and class_hash = _text_hash")).alias("first"))
        .filter("n > 1 or not first"), "repeated-documents")
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    once = hashed.join(rows, key, "left_anti")
    repeated = hashed.join(rows.filter("first"), key, "left_semi").dropDuplicates(key)
    return once.unionByName(repeated).select(*docs.columns)
