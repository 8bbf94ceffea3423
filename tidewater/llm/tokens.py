"""Token ids of documents: encoding, binary token files and pieces of bounded length.

Token files: each shard is a flat file of little-endian unsigned integers (16
bits where the vocabulary allows it, else 32) and an index file of 64-bit
integers: the document count n, n document ids, and n + 1 offsets into the
shard. Shards follow the order of document ids; a shard's first id is at the
sum of all earlier shards' lengths.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import attempt_name, bound_batches, kept_in_worker, new_folder, open_folder

NO_ID = -(1 << 63)   # stands for a NULL document id in index files
KEPT_WORDS = 400_000          # about 100 MB in each Python worker

# White space, letters and digits up to U+024F, and ASCII punctuation.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_ALNUM = "A-Za-z0-9\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u024f"
_PUNCTUATION = "!-/:-@\\[-`{-~"
_PARTS = re.compile(f"[{_SPACE}]*+[{_ALNUM}]++(?![^{_SPACE}{_PUNCTUATION}])"
                    f"|[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+").findall


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct word only once.

    Texts are cut where the tokenizer's own split into words always cuts: before
    white space and between a letter or digit and ASCII punctuation. The parts
    can then be encoded on their own. A special token of the tokenizer, such as
    ``<|endoftext|>``, is a part too: it has one id, and the text on each side of
    it is encoded as if it stood alone. About ``KEPT_WORDS`` parts are remembered;
    beyond that, those are forgotten that have not come up again.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.cut_special = re.compile(f"({'|'.join(map(re.escape, self.special))})").split
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str | None, int] = {None: 0}
        self.flat, self.used = np.zeros(1 << 16, self.width), 1
        self.starts, self.counts, self.uses = np.zeros(1 << 14, np.int64), np.ones(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _keep_common(self) -> None:
        """Forget all parts that were met only once since the last time."""
        parts = list(self.codes)                              # in the order of their codes
        common = np.flatnonzero(self.uses[1:len(parts)] > 1) + 1
        if len(common) > KEPT_WORDS // 2:
            return self._forget()
        starts, counts = self.starts[common], self.counts[common]
        after = np.cumsum(counts)
        ids = self.flat[np.repeat(starts - after + counts, counts) + np.arange(counts.sum())]
        self._forget()
        self._add([parts[i] for i in common], ids, counts)

    def _learn(self, parts: list[str]) -> None:
        for low in range(0, len(parts), 2048):                # few at a time, so that their memory is used again
            self._learn_some(parts[low:low + 2048])

    def _learn_some(self, parts: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self._add(parts, np.fromiter(chain.from_iterable(encoded), self.width, counts.sum()), counts)

    def _add(self, parts: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        first, end = len(self.codes), self.used + len(ids)
        if end > len(self.flat):
            self.flat = np.resize(self.flat, 2 * end)
        if first + len(parts) > len(self.counts):
            size = 2 * (first + len(parts))
            self.starts, self.counts = np.resize(self.starts, size), np.resize(self.counts, size)
            self.uses = np.append(self.uses, np.zeros(size - len(self.uses), np.int64))
        self.flat[self.used:end] = ids
        self.counts[first:first + len(parts)] = counts
        self.starts[first:first + len(parts)] = self.used + np.cumsum(counts) - counts
        self.codes.update(zip(parts, range(first, first + len(parts))))
        self.used = end

    def encode(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the id ``end``, and where each text begins.

        NULL counts as the empty text. The last offset is the number of ids.
        """
        collects = gc.isenabled()
        gc.disable()                                          # the many lists made here hold no cycles to look for
        try:
            return self._encode(texts, end)
        finally:
            if collects:
                gc.enable()

    def _encode(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        parts: list[str | None] = []
        last = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            text = text or ""
            if any(map(text.__contains__, self.special)):
                for k, piece in enumerate(self.cut_special(text)):
                    parts += [piece] if k % 2 else _PARTS(piece)
            else:
                parts += _PARTS(text)
            last[i] = len(parts)
            parts.append(None)                                # stands for the end id
        if len(self.codes) > KEPT_WORDS:
            self._keep_common()
        codes = list(map(self.codes.get, parts))
        new = [i for i, code in enumerate(codes) if code is None]
        if new:
            self._learn(list(dict.fromkeys(parts[i] for i in new)))
            for i in new:
                codes[i] = self.codes[parts[i]]
        at = np.array(codes, np.int64)
        self.uses += np.bincount(at, minlength=len(self.uses))
        counts = self.counts[at]
        after = np.cumsum(counts)
        ids = self.flat[np.repeat(self.starts[at] - after + counts, counts) + np.arange(after[-1] if len(at) else 0)]
        ids[after[last] - 1] = end
        return ids, np.concatenate([[0], after[last]])

    def slices(self, column: pa.Array, end: int, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Rows [first, last) of a text column with their ids and offsets, about ``most`` characters at a time."""
        texts, held, first = [], 0, 0
        for i, text in enumerate(column):
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held >= most or i == len(column) - 1:
                yield (first, i + 1, *self.encode(texts, end))
                texts, held, first = [], 0, i + 1


def encoder(path: str) -> Encoder:
    return kept_in_worker(path, lambda: Encoder(path))


# ------------------------------------------------------------------ token files
def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> list[dict]:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    Returns the shards in order (``path`` without suffix, ``tokens``, ``base``),
    one per non-empty partition. A NULL id sorts first, a NULL text is empty and
    still gets its end id; documents with equal ids follow each other in any
    order. An empty table gives no shard. Files of failed or repeated task
    attempts stay unlisted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, doc_ids, lengths, codec = None, [], [], encoder(tokenizer)
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store, path = open_folder(folder)
                name = attempt_name("tokens")
                out = store.open_output_stream(f"{path}/{name}.bin")
            doc_ids.append(np.asarray(batch.column(0).fill_null(NO_ID)))
            for _, _, ids, bounds in codec.slices(batch.column(1), end_id):
                lengths.append(np.diff(bounds))
                out.write(ids)
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        with store.open_output_stream(f"{path}/{name}.idx") as index:
            index.write(np.concatenate([[len(offsets) - 1], *doc_ids, offsets]).astype("<i8"))
        yield pa.RecordBatch.from_pydict({
            "shard": [TaskContext.get().partitionId()], "name": [name], "tokens": [int(offsets[-1])]})

    bound_batches(docs.sparkSession)
    shards = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(write, "shard long, name string, tokens long").collect())
    out, base = [], 0
    for row in sorted(shards):
        out.append({"path": f"{folder}/{row.name}", "tokens": row.tokens, "base": base})
        base += row.tokens
    return out


def read_token_files(spark, shards: list[dict], wide: bool = False) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids before it in all files), ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. ``wide`` says
    that the files hold 32-bit integers. Files are memory-mapped where they are local.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                folder, name = shard["path"].rsplit("/", 1)
                store, path = open_folder(folder)
                if isinstance(store, fs.LocalFileSystem):
                    store = fs.LocalFileSystem(use_mmap=True)
                with store.open_input_file(f"{path}/{name}.idx") as index:
                    table = np.frombuffer(index.read(), "<i8")
                n = int(table[0])
                doc_ids, offsets = table[1:n + 1], table[n + 1:]
                size = 4 if wide else 2
                with store.open_input_file(f"{path}/{name}.bin") as flat:
                    i = 0
                    while i < n:
                        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + (1 << 21), "right")) - 1)
                        ids = np.frombuffer(flat.read_at(int(offsets[j] - offsets[i]) * size,
                                                         int(offsets[i]) * size), f"<u{size}").astype("<u4")
                        cuts = ((offsets[i:j + 1] - offsets[i]) * 4).astype(np.int32)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(doc_ids[i:j], mask=doc_ids[i:j] == NO_ID),
                            pa.array(offsets[i:j] + shard["base"]),
                            pa.BinaryArray.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(cuts), pa.py_buffer(ids)]),
                        ], ["doc_id", "start", "ids"])
                        i = j

    rows = [(s["path"], s["base"]) for s in shards]
    return (spark.createDataFrame(rows, "path string, base long").repartition(max(1, len(rows)))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def token_file_digest(spark, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents as token files and describe what reading them back gives."""
    shards = write_token_files(docs, tokenizer, new_folder(spark, "token-files"))
    return read_token_files(spark, shards, encoder(tokenizer).width.itemsize == 4).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


# ------------------------------------------------------------------------ pieces
def cut_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode every text and cut it into pieces of at most ``size`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (binary: little-endian unsigned 32-bit integers).
    All pieces but the first are full. A NULL text is empty: one piece with the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer)
        for batch in batches:
            doc_ids = batch.column(0)
            for first, last, ids, bounds in codec.slices(batch.column(1), end_id):
                lengths = np.diff(bounds)
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(last - first), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                left = lengths[row] - size * (pieces[row] - number)        # below 0 only in first pieces
                start = np.maximum(left, 0)
                cuts = (np.append((bounds[row] + start), bounds[-1]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.take(pa.array(first + row)), pa.array(number.astype(np.int32)), pa.array(start),
                    pa.array(np.diff(cuts).astype(np.int64) // 4),
                    pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))]),
                ], ["doc_id", "piece", "start", "length", "ids"])

    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")

