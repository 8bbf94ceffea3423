"""Benchmark passages in documents.

Every few words of a benchmark item a window of seven words, or of the whole
item if that is shorter, gets a SimHash. So does every such window of the
documents. Fingerprints are looked up by their four 16-bit blocks: two that
differ in at most three bits agree in one block, so none within that radius is
missed. For every hit the document's words around it are compared with the item exactly.
"""

from __future__ import annotations

import math
import pickle
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import bound_batches, kept_in_worker, new_folder, open_folder, stored
from tidewater.llm.words import shingles, text_slices, words

WINDOW = 7                      # words
STEP = 4                        # words from one window of an item to the next, so ten unchanged words hold one
RADIUS = 3                      # bits
SIMILARITY = 0.8                # share of an item's five-word shingles, by weight
ITEMS_AT_ONCE = 10_000          # items, about, whose tables a task holds together


def simhashes(found: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of every ``size`` neighbouring words: the bits that more than half of them have."""
    out = np.empty(max(len(found) - size + 1, 0), np.uint64)
    for low in range(0, len(out), 1 << 13):
        part = np.unpackbits(found[low:low + (1 << 13) + size - 1].view(np.uint8)).reshape(-1, 64)
        n = len(part) - size + 1
        sums = part[:n].copy()
        for k in range(1, size):
            sums += part[k:k + n]
        out[low:low + n] = np.packbits(sums > size // 2, axis=1).view(np.uint64).ravel()
    return out


class Windows:
    """Item windows of one size, found by any of the four blocks of their fingerprints."""

    def __init__(self, pairs: list[tuple[np.ndarray, int]]):
        self.prints = np.concatenate([prints for prints, _ in pairs])
        self.items = np.repeat([item for _, item in pairs], [len(prints) for prints, _ in pairs])
        self.blocks = []
        for k in range(4):
            value = self._block(self.prints, k)
            count = np.bincount(value, minlength=1 << 16)
            self.blocks.append((np.argsort(value, kind="stable"), np.cumsum(count) - count, count))

    @staticmethod
    def _block(prints: np.ndarray, k: int) -> np.ndarray:
        return (prints >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64)

    def hits(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``prints`` that are within the radius of an item's window, each with the item."""
        found = []
        for k, (order, starts, counts) in enumerate(self.blocks):
            value = self._block(prints, k)
            place = np.flatnonzero(counts[value])
            count = counts[value[place]]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            known = order[np.repeat(starts[value[place]], count) + nth]
            place = np.repeat(place, count)
            close = np.bitwise_count(prints[place] ^ self.prints[known]) <= RADIUS
            found.append(np.stack([place[close], self.items[known[close]]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


class Passages:
    """Lookup tables for a bounded number of benchmark items.

    ``shared`` gives for each item the shingles that other items have too, and how many have them.
    """

    def __init__(self, ids: list[int], items: pa.Array, shared: list[tuple[np.ndarray, np.ndarray]]):
        self.ids, self.size, self.shingles, self.weights = ids, [], [], []
        windows: dict[tuple[int, int], list] = {}                                # by words in a window and in a shingle
        for first, last, data, offsets in text_slices(items):
            found, bounds = words(data, offsets)
            runs, run_bounds = shingles(found, bounds)
            for i in range(last - first):
                own, text = np.unique(runs[run_bounds[i]:run_bounds[i + 1]]), found[bounds[i]:bounds[i + 1]]
                known, holders = shared[first + i]
                weights = np.ones(len(own))
                weights[np.searchsorted(own, known)] = 1 / holders                # shared phrases say less
                self.size.append(len(text))
                self.shingles.append(own)
                self.weights.append(weights)
                if len(text):
                    prints = simhashes(text, min(WINDOW, len(text)))
                    prints = np.unique(np.append(prints[::STEP], prints[-1]))
                    windows.setdefault((min(WINDOW, len(text)), min(5, len(text))), []).append((prints, first + i))
        self.windows = {sizes: Windows(pairs) for sizes, pairs in windows.items()}

    def _holds(self, runs: np.ndarray, item: int, longest: int) -> bool:
        """Whether some ``longest`` neighbouring shingles have enough of an item's."""
        own, weights = self.shingles[item], self.weights[item]
        at = np.minimum(np.searchsorted(own, runs), len(own) - 1)
        place = np.flatnonzero(own[at] == runs)
        which, enough = at[place], SIMILARITY * weights.sum() - 1e-9
        if weights[np.unique(which)].sum() < enough:
            return False
        if place[-1] - place[0] < longest:
            return True
        place, which, weights = place.tolist(), which.tolist(), weights.tolist()
        copies, held, first = [0] * len(weights), 0.0, 0
        for p, s in zip(place, which):
            while p - place[first] >= longest:
                copies[which[first]] -= 1
                held -= 0 if copies[which[first]] else weights[which[first]]
                first += 1
            held += 0 if copies[s] else weights[s]
            copies[s] += 1
            if held >= enough:
                return True
        return False

    def find(self, texts: pa.Array) -> list[list[int]]:
        """For each text the ids of the items it holds, in ascending order."""
        out: list[list[int]] = []
        for first, last, data, offsets in text_slices(texts, 1 << 21):
            found, bounds = words(data, offsets)
            held: list[set[int]] = [set() for _ in range(last - first)]
            for (size, words_each), windows in self.windows.items():
                runs, run_bounds = shingles(found, bounds, words_each)
                place, item = windows.hits(simhashes(found, size))
                text = np.searchsorted(bounds, place, "right") - 1
                inside = place + size <= bounds[text + 1]                         # no window crosses from one text to the next
                place, item, text = place[inside], item[inside], text[inside]
                place += run_bounds[text] - bounds[text]
                order = np.lexsort((place, item, text))
                place, item, text = place[order], item[order], text[order]
                new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(item, prepend=-1))
                ends = np.append(new, len(place))[1:] - 1
                for t, i, low, high in zip(text[new].tolist(), item[new].tolist(), place[new].tolist(), place[ends].tolist()):
                    if self.ids[i] in held[t]:
                        continue
                    longest = self.size[i] + 2 * (2 + self.size[i] // 8) - words_each + 1
                    region = runs[max(run_bounds[t], low - longest):min(run_bounds[t + 1], high + longest)]
                    if self._holds(region, i, longest):
                        held[t].add(self.ids[i])
            out += [sorted(h) for h in held]
        return out


def _own_shingles(texts: pa.Array) -> pa.Array:
    out = []
    for _, _, data, offsets in text_slices(texts):
        runs, bounds = shingles(*words(data, offsets))
        out += [np.unique(runs[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def _tables(rows: pd.DataFrame) -> pd.DataFrame:
    """The lookup tables of one block of items as one row."""
    shared = []
    for known, holders in zip(rows["shared"], rows["holders"]):
        some = known is not None
        shared.append((np.array(known if some else [], np.int64).view(np.uint64), np.array(holders if some else [], float)))
    passages = Passages(rows["item_id"].tolist(), pa.array(rows["text"], pa.string()), shared)
    return pd.DataFrame({"block": rows["block"].iloc[:1], "tables": [pickle.dumps(passages)]})


def store_tables(benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> tuple[str, int]:
    """Write the items' lookup tables to the shared folder, in blocks of bounded size.

    Returns the folder and the number of blocks. Shingles are weighed by how many
    items of the whole benchmark share them, so the blocks' size changes no result.
    """
    key = ["item_id", "text"]
    items = stored(benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
                   .withColumn("shingles", F.arrow_udf(_own_shingles, "array<long>")("text")), "benchmark-items")
    blocks = max(1, math.ceil(items.count() / items_at_once))
    each = items.select(*key, F.explode("shingles").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = each.join(holders, "shingle").groupBy(*key).agg(F.collect_list(F.struct("shingle", "n")).alias("of"))
    folder = new_folder(benchmark.sparkSession, "benchmark-tables")
    (items.join(shared, key, "left")
     .select(*key, F.col("of.shingle").alias("shared"), F.col("of.n").alias("holders"), F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int").alias("block"))
     .groupBy("block").applyInPandas(_tables, "block int, tables binary").write.parquet(folder))
    return folder, blocks


def _load(folder: str, block: int) -> Passages | None:
    store, path = open_folder(folder)
    found = pyarrow.dataset.dataset(path, filesystem=store, format="parquet").to_table(
        columns=["tables"], filter=pyarrow.dataset.field("block") == block)
    return pickle.loads(found["tables"][0].as_py()) if found.num_rows else None


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Add ``benchmark_items``: ids of the benchmark items whose text a document holds.

    A document holds an item if a passage, at most about a quarter longer than
    the item, has at least 0.8 of the item's five-word shingles, weighted by how
    few items share them; case and punctuation don't matter. An item of fewer than five words must occur in
    full. Items without words, NULL texts and empty texts match nothing; repeated items count once. A task
    reads the benchmark's tables from the shared folder, one block at a time, so
    neither the driver nor a worker ever holds the whole benchmark.
    """
    bound_batches(docs.sparkSession)
    folder, blocks = store_tables(benchmark, items_at_once)

    def find(texts: pa.Array) -> pa.Array:
        held: list[set[int]] = [set() for _ in range(len(texts))]
        for block in range(blocks):
            passages = kept_in_worker((folder, block), partial(_load, folder, block))
            if passages:
                for own, new in zip(held, passages.find(texts)):
                    own.update(new)
        return pa.array([sorted(own) for own in held], pa.list_(pa.int64()))

    return docs.withColumn("benchmark_items", F.arrow_udf(find, "array<long>")(F.col(text)))
