"""Packing pieces of documents into training sequences of fixed capacity.

Only the number of pieces of each length matters for how they fit together, so
the search runs on that table (at most ``capacity`` rows, however large the
corpus) and its plan is then carried out on all pieces in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import stored
from tidewater.llm.tokens import cut_documents

SALTS = 256
Plan = list[tuple[tuple[tuple[int, int], ...], int]]   # ((length, copies), ...), times


def fewest(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below."""
    sizes = np.arange(capacity + 1)
    above = np.concatenate([np.cumsum(counts[::-1])[::-1], [0]])            # pieces of at least a length
    volume = np.concatenate([np.cumsum((counts * sizes)[::-1])[::-1], [0]])
    half, k = capacity // 2 + 1, np.arange(1, capacity // 2 + 1)
    alone = above[capacity - k + 1]                                         # share with nothing of length k or more
    large, room = above[half] - alone, 0
    room = large * capacity - (volume[half] - volume[capacity - k + 1])
    rest = volume[k] - volume[half]
    bound = alone + large + np.maximum(0, -((room - rest) // capacity))
    return int(max(-(-volume[0] // capacity), bound.max(initial=0)))


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that still takes it."""
    groups: dict[int, list] = {}                                            # room: [pattern, times]
    for length in range(capacity, 0, -1):
        n = int(counts[length])
        for room in sorted(r for r in groups if r >= length) if n else ():
            most, waiting = room // length, groups.pop(room)
            while waiting:
                pattern, times = waiting.pop()
                full = min(times, n // most)
                for copies, number in ((most, full), (n - full * most if full < times else 0, 1)):
                    if copies and number:
                        groups.setdefault(room - copies * length, []).append((pattern + ((length, copies),), number))
                        n, times = n - copies * number, times - number
                if times:
                    groups.setdefault(room, []).append((pattern, times))
                if not n:
                    break
            groups.setdefault(room, []).extend(waiting)
            if not n:
                break
        most = capacity // length
        for copies, number in ((most, n // most), (n % most, 1)):
            if copies and number:
                groups.setdefault(capacity - copies * length, []).append((((length, copies),), number))
    return [g for same in groups.values() for g in same]


def fillings(counts: np.ndarray, room: int, width: int, tries: int = 400) -> list[tuple[int, ...]]:
    """Sets of pieces that fill ``room`` best and that no single piece could replace.

    One piece of exactly that length dominates every other set. Otherwise a set
    counts only if it wastes less than the longest single piece that fits.
    """
    have = np.flatnonzero(counts[:room + 1])
    if not len(have):
        return [()]
    if have[-1] == room:
        return [(room,)]
    found, left = {(int(have[-1]),): room - int(have[-1])}, tries
    stack = [((), room)]
    while stack and left and len(found) < 4 * width:
        chosen, space = stack.pop()
        left -= 1
        top = min(space, chosen[-1] if chosen else room)
        fits = have[:np.searchsorted(have, top, "right")]
        if counts[space] > (chosen.count(space) if chosen else 0) and (not chosen or space <= chosen[-1]):
            found[(*chosen, space)] = 0
            continue
        for length in fits[-6:]:                                            # the longest is looked at first
            if counts[length] > chosen.count(length):
                stack.append(((*chosen, int(length)), space - int(length)))
        if chosen and space < room - have[-1]:
            found[chosen] = space
    return sorted(found, key=lambda f: (found[f], len(f)))[:width]


def bin_completion(counts: np.ndarray, capacity: int, nodes: int = 6000, width: int = 3) -> Plan:
    """Search for a packing in fewer sequences than best fit needs.

    Each step completes the sequence of the longest remaining piece by one of
    its undominated fillings, as often as the pieces last. Branches that waste
    too much to beat the best packing so far are cut. ``nodes`` bounds the
    steps; the best packing found by then, at first the best-fit one, is returned.
    """
    best, counts = best_fit(counts, capacity), counts.astype(np.int64)
    used = sum(times for _, times in best)
    bound = fewest(counts, capacity)
    sizes = np.arange(capacity + 1)
    stack: list[tuple] = [(counts, None, 0, None)]                          # remaining, filling, sequences, path
    while stack and nodes and used > bound:
        left, filling, opened, path = stack.pop()
        nodes -= 1
        if filling is not None:
            lengths, copies = np.unique(filling, return_counts=True)
            times = int((left[lengths] // copies).min())
            left = left.copy()
            left[lengths] -= times * copies
            opened += times
            path = (path, (tuple(zip(lengths.tolist()[::-1], copies.tolist()[::-1])), times))
        if not left.any():
            if opened < used:
                used, best = opened, []
                while path:
                    path, step = path
                    best.append(step)
            continue
        if opened - (-int(left @ sizes) // capacity) >= used:
            continue
        longest = int(np.flatnonzero(left)[-1])
        left_over = left.copy()
        left_over[longest] -= 1
        for rest in reversed(fillings(left_over, capacity - longest, width)):
            stack.append((left, (longest, *rest), opened, path))
    return best


def places(plan: Plan) -> np.ndarray:
    """Where the pieces of each length go, in runs sorted by length and first rank.

    Columns: length, first rank, copies in a sequence, first sequence, offset.
    """
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length, copies in pattern:
            rank = taken.get(length, 0)
            rows.append((length, rank, copies, sequence, offset))
            taken[length] = rank + copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces fill each sequence without gaps from offset 0, in as few sequences as
    the search finds. ``pieces`` is read twice, so it should be a stored table.
    Lengths lie between 1 and ``capacity``. Rows may repeat; each gets its own place.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    table = salted.groupBy("length", "_salt").count().toPandas()            # at most capacity x SALTS rows
    counts = np.zeros((capacity + 1, SALTS), np.int64)
    counts[table["length"], table["_salt"]] = table["count"]
    before = np.cumsum(counts, axis=1) - counts
    runs = places(bin_completion(counts.sum(axis=1), capacity))
    keys = (runs[:, 0] << 44) + runs[:, 1]
    ordered = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")

    @F.pandas_udf("sequence_id long, offset long")
    def place(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for length, salt, number in columns:
            rank = before[length, salt] + number.to_numpy() - 1
            run = runs[np.searchsorted(keys, (length.to_numpy() << 44) + rank, "right") - 1]
            nth = rank - run[:, 1]
            yield pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 2],
                                "offset": run[:, 4] + nth % run[:, 2] * run[:, 0]})

    return (salted.withColumn("_number", F.row_number().over(ordered))
            .withColumn("_place", place("length", "_salt", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """All documents as pieces with their token ids and places in sequences."""
    return assign_sequences(stored(cut_documents(docs, tokenizer, capacity), "pieces"), capacity)


def packing_digest(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Places of all pieces in sequences, with a checksum instead of their ids."""
    pieces = cut_documents(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(stored(pieces, "pieces"), capacity)
