"""A trie of the opening turns that conversations share.

Each prefix of a conversation is named by a digest chained over its turns. A
count-min sketch of all digests never estimates too low, so an estimate of one
proves that a single conversation has the prefix: such nodes are complete where
they are found. Only the other prefixes are shuffled and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import stored

ROOT = bytes(16)                # the digest of the empty prefix
BLOCK = 1 << 16                 # neighbouring counters that are merged and collected together
MOST_CELLS = 1 << 26            # a sketch has two rows of at most so many one-byte counters


class PrefixTrie(NamedTuple):
    """``nodes``: one row per distinct prefix. ``ends``: where each conversation ends.

    A node is named by ``conv_id``, the smallest conversation that starts with
    its prefix, and ``depth``, its number of turns. ``ends`` has ``member`` (a
    conversation) and the ``conv_id`` and ``depth`` of the node of its last turn.
    """
    nodes: DataFrame
    ends: DataFrame


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every prefix of sorted conversations; a row waits until it is known whether another turn follows."""
    conv = held = None
    for batch in batches:
        out = []
        for conv_id, turn, size in zip(*(column.to_pylist() for column in batch.columns)):
            if held:
                out.append((*held, conv_id != conv))
            parent, depth = (held[2], held[1] + 1) if conv_id == conv else (ROOT, 1)
            conv, held = conv_id, (conv_id, depth, blake2b(parent + turn, digest_size=16).digest(), parent, size)
        if out:
            yield _prefix_batch(out)
    if held:
        yield _prefix_batch([(*held, True)])


def _prefix_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["conv_id", "depth", "node", "parent", "bytes", "ends"])


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and prefix: ``depth``, the digests ``node`` and ``parent``,
    the UTF-8 ``bytes`` of its last text, and whether the conversation ``ends`` there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return (turns.filter("conv_id is not null")
            .select(F.col("conv_id").cast("long"), "turn", F.unhex(F.sha2(said, 256)).alias("said"), F.octet_length(text).alias("bytes"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said")
            .select("conv_id", "said", F.col("bytes").cast("long"))
            .mapInArrow(_chained, "conv_id long, depth long, node binary, parent binary, bytes long, ends boolean"))


def _cells(digests: pa.Array, cells: int) -> np.ndarray:
    """The two counters of each digest, those of the second row ``cells`` further on."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    return (words & np.uint64(cells - 1)).astype(np.int64) + [0, cells]


def prefix_sketch(prefixes: DataFrame) -> np.ndarray:
    """A count-min sketch of the ``node`` digests, with two rows of counters that stop at two.

    It has about eight counters per prefix, up to ``MOST_CELLS`` a row. A fuller
    sketch proves fewer singletons, so that more prefixes are counted exactly.
    """
    cells = 1 << min(max(8 * prefixes.count(), BLOCK).bit_length(), MOST_CELLS.bit_length() - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, times = np.unique(_cells(batch.column(0), cells), return_counts=True)
            blocks, first = np.unique(cell // BLOCK, return_index=True)
            ends = [*first[1:], len(cell)]
            yield pa.RecordBatch.from_pydict({
                "block": blocks,
                "cells": [(cell[a:b] % BLOCK).astype("<u2").tobytes() for a, b in zip(first, ends)],
                "times": [np.minimum(times[a:b], 2).astype("u1").tobytes() for a, b in zip(first, ends)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, "u1")
        for batch in batches:
            for cell, times in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                at = np.frombuffer(cell, "<u2")
                total[at] = np.minimum(total[at] + np.frombuffer(times, "u1"), 2)
        yield pa.RecordBatch.from_pydict({"block": batch.column(0)[:1], "counts": [total.tobytes()]})

    merged = (prefixes.select("node").mapInArrow(count, "block long, cells binary, times binary")
              .groupBy("block").applyInArrow(add, "block long, counts binary"))
    sketch = np.zeros(2 * cells, "u1")
    for block, counts in merged.toLocalIterator():
        sketch[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(counts, "u1")
    return sketch


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all prefixes of all conversations.

    ``turns`` has ``conv_id``, ``turn`` (sorted by, NULL first), ``role`` and
    ``text``; other columns are ignored. NULL roles and texts are empty. Turns with equal
    numbers follow each other in a fixed order. Rows without a ``conv_id`` are
    left out. ``conversations`` may name further ``conv_id`` that have no turns:
    they end at the root. Without any conversation the trie is empty.

    Nodes carry ``parent_conv_id`` (the root: NULL), ``n_convs`` (conversations
    that start with the prefix), ``n_children``, ``n_leaves`` (childless nodes in
    the subtree) and ``saved_bytes``: text bytes that a store of shared prefixes
    saves in the subtree, each node's last text counted for all its conversations but one.
    """
    spark = turns.sparkSession
    prefixes = stored(conversation_prefixes(turns), "prefixes")
    sketch = spark.sparkContext.broadcast(prefix_sketch(prefixes))

    @F.arrow_udf("boolean")
    def alone(digests: pa.Array) -> pa.Array:
        cell = _cells(digests, len(sketch.value) // 2)
        return pa.array(sketch.value[cell].min(axis=1, initial=2) == 1)

    screened = stored(prefixes.withColumn("alone", alone("node"))
                      .withColumn("below_alone", (F.col("depth") > 1) & alone("parent")), "screened-prefixes")
    single, maybe = screened.filter("alone"), screened.filter("not alone")
    shared = stored(maybe.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("bytes").alias("bytes"), F.min("below_alone").alias("below_alone"),
        F.count(F.lit(1)).alias("n_convs"), F.min("ends").alias("childless")), "shared-prefixes")

    # What a node adds to all nodes above it is credited to its smallest conversation, which passes through them all.
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    credits = (shared.select("conv_id", "depth", F.lit(None).cast("binary").alias("node"), saved.alias("saved"), F.col("childless").cast("long").alias("leaves"))
               .union(single.filter("ends").select("conv_id", "depth", F.lit(None), F.lit(0), F.lit(1))))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = (maybe.select("conv_id", "depth", "node", F.lit(0).alias("saved"), F.lit(0).alias("leaves")).union(credits)
             .select("node", F.sum("saved").over(deeper).alias("saved"), F.sum("leaves").over(deeper).alias("leaves"))
             .filter("node is not null").groupBy("node").agg(F.sum("saved").alias("saved_bytes"), F.sum("leaves").alias("n_leaves")))

    columns = ["conv_id", "depth", "parent", "below_alone", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    lone = single.select("conv_id", "depth", "parent", "below_alone", F.lit(1).alias("n_convs"), (~F.col("ends")).cast("long").alias("n_children"),
                         F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_bytes"))
    children = (shared.select("parent", "below_alone").union(single.select("parent", "below_alone")).filter("not below_alone")
                .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")))
    counted = (shared.join(below, "node").join(children, "node", "left")
               .withColumn("n_children", F.coalesce("n_children", F.lit(0))).select(columns))
    nodes = lone.union(counted)

    ids = prefixes.filter("depth = 1").select("conv_id")
    turnless = None
    if conversations is not None:
        turnless = conversations.select(F.col("conv_id").cast("long")).dropna().distinct().join(ids, "conv_id", "left_anti")
        ids = ids.union(turnless)
    first, n_convs = ids.agg(F.min("conv_id"), F.count("conv_id")).first()
    top = (shared.select("depth", "childless", saved.alias("saved")).union(single.select("depth", "ends", F.lit(0)))
           .agg(F.count_if(F.col("depth") == 1), F.count_if("childless"), F.sum("saved")).first())
    root = spark.createDataFrame([(first, 0, None, n_convs, top[0], top[1] or 1, top[2] or 0)] if n_convs else [],
                                 "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long")

    # A parent that is no singleton is found by its digest; that of a singleton belongs to the same conversation.
    named = nodes.filter("depth > 1 and not below_alone").join(
        shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    near = nodes.filter("depth = 1 or below_alone").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(first).cast("long")).otherwise(F.col("conv_id")))
    ends = (single.filter("ends").select(F.col("conv_id").alias("member"), "conv_id", "depth")
            .union(maybe.filter("ends").select(F.col("conv_id").alias("member"), "node")
                   .join(shared.select("node", "conv_id", "depth"), "node").select("member", "conv_id", "depth")))
    if turnless is not None:
        ends = ends.union(turnless.select("conv_id", F.lit(first).cast("long"), F.lit(0)))
    return PrefixTrie(root.union(named.select(root.columns)).union(near.select(root.columns)), ends)
