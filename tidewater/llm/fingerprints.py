"""Fingerprints of documents from locally consistent parsing.

A text is parsed into phrases whose borders depend only on the bytes around
them: deterministic coin tossing reduces neighbouring symbols to a few labels
that always differ, and a phrase starts at every local maximum. Hashes of the
phrases are the symbols of the next level. Equal passages therefore get equal
phrase names, except at their ends, wherever they stand in a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import BASE, mix, text_slices

KEPT = 64         # smallest phrase names that a fingerprint keeps of a level
ENOUGH = 32       # names from which on a level describes a text without the finer ones
LEVELS = 3        # phrases of about 3, 8 and 25 bytes

_pair = np.arange(128)
_differ = _pair[:, None] ^ _pair[None, :]
_bit = np.bitwise_count((_differ & -_differ) - 1) % 8
_COIN = (2 * _bit + (_pair[None, :] >> _bit & 1)).astype(np.uint8)      # [previous, own] label
_PLACE = np.cumprod(np.full(64, BASE, np.uint64), dtype=np.uint64)


def parse(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: names of all phrases, and for each text where its phrases begin."""
    if not len(symbols):
        return symbols, bounds
    inner = bounds[:-1][bounds[:-1] < len(symbols)]
    first = np.ones(len(symbols), bool)                                  # runs of one symbol become one symbol
    np.not_equal(symbols[1:], symbols[:-1], out=first[1:])
    first[inner] = True
    at = np.flatnonzero(first)
    length = np.diff(at, append=len(symbols))
    x = symbols[at]
    long = length > 1
    x[long] = mix(x[long] * BASE + length[long].astype(np.uint64))
    bounds = np.searchsorted(at, bounds)
    inner = bounds[:-1][bounds[:-1] < len(x)]

    before = np.empty_like(x)
    before[0], before[1:] = 0, x[:-1]
    before[inner] = 0
    differ = before ^ x
    bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) % 64
    label = (2 * bit + (x >> bit.astype(np.uint64) & np.uint64(1)).astype(np.uint8)).astype(np.uint8)
    for _ in range(3):
        before = np.concatenate([label[:1], label[:-1]])
        before[inner] = 0
        label = _COIN[before, label]
    peak = np.ones(len(x), bool)
    peak[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] >= label[2:])
    peak[inner - 1] = peak[-1] = False                                   # what follows a text doesn't count
    peak[inner] = True
    starts = np.flatnonzero(peak)
    place = np.arange(len(x)) - np.repeat(starts, np.diff(starts, append=len(x)))
    names = np.add.reduceat((x + np.uint64(1)) * _PLACE[place % 64], starts)
    return mix(names), np.searchsorted(starts, bounds)


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; NULL counts as empty.

    Hexadecimal: the 64 smallest distinct 32-bit phrase names, coarsest level
    first, levels separated by a dot. Finer levels follow while the text has
    fewer than 32 names on the last one. Equal texts have equal fingerprints.
    """
    out: list[str] = []
    for first, last, data, bounds in text_slices(texts, 1 << 20):
        names, levels = mix(data.astype(np.uint64) + np.uint64(1)), []
        for _ in range(LEVELS):
            names, bounds = parse(names, bounds)
            levels.append((names, bounds))
        parts: list[list[str]] = [[] for _ in range(last - first)]
        wanted = np.ones(last - first, bool)
        for names, bounds in reversed(levels):
            count = np.diff(bounds)
            text = np.repeat(np.arange(last - first, dtype=np.uint64), count)
            keys = names >> np.uint64(32) | text << np.uint64(32)
            keys = np.unique(keys if wanted.all() else keys[np.repeat(wanted, count)])
            cuts = np.searchsorted(keys, np.arange(last - first + 1, dtype=np.uint64) << np.uint64(32))
            low = (keys & np.uint64(0xFFFFFFFF)).astype(">u4")
            for i in np.flatnonzero(wanted):
                parts[i].append(low[cuts[i]:min(cuts[i] + KEPT, cuts[i + 1])].tobytes().hex())
            wanted &= np.diff(cuts) < ENOUGH
            if not wanted.any():
                break
        out += [".".join(p) for p in parts]
    return out


def likeness(one: str, other: str) -> float:
    """The estimated share of phrases that two texts have in common, from 0 to 1.

    It compares the coarsest level on which both have 16 names or more, else
    the finest that both fingerprints hold. Two texts without phrases are alike.
    """
    if one == other:
        return 1.0
    for a, b in list(zip(one.split("."), other.split("."))):
        if min(len(a), len(b)) >= 16 * 8:
            break
    x, y = ({t[i:i + 8] for i in range(0, len(t), 8)} for t in (a, b))
    union = x | y
    if max(len(x), len(y)) == KEPT:
        union = set(sorted(union)[:KEPT])
    same = len(union & x & y) / max(1, len(union))
    return 2 * same / (1 + same)


def with_successor(docs: DataFrame) -> DataFrame:
    """Rows ``part``, ``extra``, ``doc_id``, ``text`` in which each document is followed by the next one.

    Documents are dealt to parts by ranges of ``doc_id`` (NULL first). Each part
    is sorted and ends with an extra row: the first document of the next part,
    after the last part the very first. Only one row a part is sent twice.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("_order"))
    ids = docs.select("_order")
    cuts = sorted(set(ids.filter("doc_id is not null").approxQuantile("_order", [i / parts for i in range(1, parts)], 0.1 / parts))) or [0.0]
    dealt = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_order", outputCol="_part").transform
    firsts = sorted(tuple(r) for r in dealt(ids).groupBy("_part").agg(F.min("_order")).collect())  # a row for each part
    heads = [(order, firsts[i - 1][0]) for i, (_, order) in enumerate(firsts)]
    heads = F.broadcast(spark.createDataFrame(heads, "_order double, _part double"))
    rows = dealt(docs).withColumn("extra", F.lit(False)).unionByName(
        docs.join(heads, "_order").withColumn("extra", F.lit(True)))
    return (rows.select(F.col("_part").cast("int").alias("part"), "extra", "doc_id", "text")
            .repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "extra", "doc_id", "text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited copy has the last half of its characters (rounded down) replaced
    by as many from the start of the next document. Columns: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited copy and to the
    next document). NULL texts are empty; a NULL ``doc_id`` comes first; rows
    with equal ids follow each other by text; an only document follows itself.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids, extra, texts = part["doc_id"].to_pylist(), part["extra"].to_pylist(), part["text"].to_pylist()
                prints = fingerprints(part["text"])
                rows = list(zip(ids, extra, texts, prints))
                if last:
                    rows.insert(0, last)
                last = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
                edited = [t[:len(t) - len(t) // 2] + u[:len(t) // 2] for (_, _, t, _), (_, _, u, _) in pairs]
                changed = fingerprints(pa.array(edited, pa.string()))
                out = [(a[0], len(a[2]), hashlib.sha256(e.encode()).hexdigest(), a[3], c, likeness(a[3], c), likeness(a[3], b[3]))
                       for (a, b), e, c in zip(pairs, edited, changed)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [
                        pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])], names)

    return with_successor(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                           "edited_fingerprint string, near_edited double, near_next double")
