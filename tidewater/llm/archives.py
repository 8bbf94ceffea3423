"""Web archives (WARC files) written and read as rows of bounded size.

A payload travels as chunk rows, a record identifier and a chunk number each,
so that no step outside the source row holds a whole large record. Readers carry
length and digest along from chunk to chunk; the last chunk of a record has the totals.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import attempt_name, new_folder, open_folder

CHUNK = 1 << 20
SMALLEST_REVISIT = 100       # bytes; smaller payloads are always stored
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_chunks(pages: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Pages as chunk rows with their record type.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    id is the response; the others revisit it and carry one empty chunk. A NULL
    html is an empty payload. A page without id revisits an equal page with one.
    Repeated rows of the smallest id are all responses.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"))
    shared = (pages.filter(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisits = F.coalesce(F.col("first") < F.col("page_id"), F.col("first").isNotNull())
    typed = pages.join(shared, "digest", "left").select(
        "page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"),
        F.when(revisits, F.col("first")).alias("refers_to"), F.when(~revisits, F.col("payload")).alias("payload"))
    count = F.when(F.col("refers_to").isNull(), F.greatest(F.lit(0), F.floor((F.col("bytes") - 1) / chunk))).otherwise(0)
    return typed.withColumn("chunk", F.explode(F.sequence(F.lit(0), count.cast("int")))).withColumn(
        "data", F.coalesce(F.substr("payload", F.col("chunk") * chunk + 1, F.lit(chunk)), F.lit(b""))).drop("payload")


def _head(row: dict, date: str) -> bytes:
    """The header of a record and, as its block's start, that of the web response."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    url = " ".join((row["url"] or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}",
             *([f"WARC-Target-URI: {url}"] if url else []), f"WARC-Payload-Digest: sha256:{row['digest']}",
             *([f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"] if revisit else []),
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['bytes'])}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str) -> list[str]:
    """Write chunk rows, each record's in order and together, as gzip-compressed WARC files.

    Returns the files' paths, one per non-empty partition. Files of failed or
    repeated task attempts are not among them.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = member = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store, path = open_folder(folder)
                    name = attempt_name("pages") + ".warc.gz"
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                if row["chunk"] == 0:
                    if member:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                    member = zlib.compressobj(1, zlib.DEFLATED, 31)         # each record is a gzip member
                    out.write(member.compress(_head(row, date)))
                out.write(member.compress(row["data"]))
        if out is not None:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return sorted(r.path for r in chunks.mapInArrow(write, "path string").collect())


class _Stream:
    """Decompressed bytes of a file with gzip members, read a little at a time."""

    def __init__(self, file):
        self.file, self.member, self.raw, self.held = file, zlib.decompressobj(31), b"", b""

    def fill(self) -> bool:
        """Decompress some more; false at the end of the file."""
        while True:
            if self.member.eof:
                self.raw, self.member = self.member.unused_data, zlib.decompressobj(31)
            self.raw = self.raw or self.member.unconsumed_tail or self.file.read(1 << 18)
            if not self.raw:
                return False
            more = self.member.decompress(self.raw, CHUNK)
            self.raw = b""
            if more:
                self.held += more
                return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.held.find(mark)) < 0:
            if not self.fill():
                return b""
        found, self.held = self.held[:at], self.held[at + len(mark):]
        return found

    def take(self, most: int) -> bytes:
        if not self.held:
            self.fill()
        found, self.held = self.held[:most], self.held[most:]
        return found


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _page(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark, paths: list[str]) -> DataFrame:
    """Records of WARC files as chunk rows.

    ``last`` marks a record's last chunk, on which ``payload_bytes`` and
    ``payload_digest`` are those of the full payload: for responses counted while
    reading, for revisits as their headers say.
    """
    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "chunk": pa.int32(),
             "data": pa.binary(), "last": pa.bool_(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}

    def records(file) -> Iterator[tuple]:
        stream = _Stream(file)
        while head := stream.until(b"\r\n\r\n"):
            fields = _fields(head)
            http = stream.until(b"\r\n\r\n")
            left = int(fields["content-length"]) - len(http) - 4
            kind, chunk, size, digest = fields["warc-type"], 0, 0, hashlib.sha256()
            record = _page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _page(fields.get("warc-refers-to"))
            while True:
                data = stream.take(min(left, CHUNK)) if left else b""
                if left and not data:
                    raise EOFError("a WARC file ends inside a record")
                left, size = left - len(data), size + len(data)
                digest.update(data)
                if kind == "revisit":
                    size, value = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
                else:
                    value = digest.hexdigest()
                yield (*record, chunk, data, not left, size, value)
                chunk += 1
                if not left:
                    break
            stream.until(b"\r\n\r\n")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, folder = open_folder(path.rsplit("/", 1)[0])
                rows, held = [], 0
                with store.open_input_file(f"{folder}/{path.rsplit('/', 1)[1]}") as file:
                    for row in records(file):
                        rows.append(row)
                        held += len(row[5])
                        if held > CHUNK or len(rows) >= 2000:
                            yield build(rows)
                            rows, held = [], 0
                if rows:
                    yield build(rows)

    return (spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths))).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, chunk int, data binary, last boolean, "
        "payload_bytes long, payload_digest string"))


def archive_round_trip(spark, pages: DataFrame) -> DataFrame:
    """Write all pages to archives and describe each record as read back."""
    paths = write_archives(archive_chunks(pages), new_folder(spark, "archives"))
    return read_archives(spark, paths).filter("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
