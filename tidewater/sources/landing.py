"""Landing raw feed files into a raw table.

Files hold JSON lines, in one folder per batch: ``<root>/_batch_id=<batch>/<file>``.
They are read with a declared all-text schema, so values land exactly as
delivered, and appended to the raw table partitioned by batch, and by record
type where a feed has several. A landing becomes visible as a whole: all its
lines, malformed ones included, are one write with one commit. Batches already
landed are skipped, also those in which every line was malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.plans.store import Warehouse
from tidewater.sources.raw import LANDING_COLUMNS, SCHEMAS

CORRUPT = "_corrupt_record"
# What Spark tells about files without opening them; it reads ``content`` only on request.
FILES = "path string, modificationTime timestamp, length long, content binary, _batch_id string"


def business_columns(feed: str) -> list[str]:
    return [f.name for f in SCHEMAS[feed].fields if f.name not in LANDING_COLUMNS]


def read_feed_files(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Feed files as text columns plus batch, source file and the corrupt-line marker."""
    fields = [StructField(c, StringType()) for c in [*business_columns(feed), CORRUPT, "_batch_id"]]
    files = (spark.read.schema(StructType(fields)).option("mode", "PERMISSIVE")
             .option("columnNameOfCorruptRecord", CORRUPT).json(source_dir))
    return files.withColumn("_source_file", F.col("_metadata.file_name"))


def delivered_batches(spark: SparkSession, source_dir: str) -> set[str]:
    """The batches that have files with content, told by the folders' listing alone."""
    files = spark.read.format("binaryFile").schema(FILES).load(source_dir)
    return {r[0] for r in files.filter("length > 0").select("_batch_id").distinct().collect()}


def land_feed(spark: SparkSession, source_dir: str, feed: str, now: str, wh: Warehouse) -> int:
    """Append the files' new batches to the raw table; returns the number of new batches.

    Files already lie by batch, so their lines are read once and written where they are read.
    """
    name, files = f"raw/{feed}", read_feed_files(spark, source_dir, feed)
    batches = delivered_batches(spark, source_dir)
    if wh.has_table(name):
        batches -= {r[0] for r in wh.read(name).select("_batch_id").distinct().collect()}
    if not batches:
        return 0
    record_id = F.sha2(F.concat_ws("|", F.lit(feed), "_batch_id", "_source_file",
                                   F.monotonically_increasing_id().cast("string")), 256)
    rows = files.filter(F.col("_batch_id").isin(sorted(batches))).select(
        record_id.alias("_record_id"), "_batch_id", F.lit(now).cast("timestamp_ntz").alias("_ingested_at"),
        "_source_file", *business_columns(feed), CORRUPT)
    parts = ["_batch_id", *(["_record_type"] if "_record_type" in rows.columns else [])]
    wh.grow(None, name, wh.path(f"{name}-files"), parts, wh, placed=rows)
    return len(batches)


def landed_table(wh: Warehouse, feed: str) -> DataFrame:
    """The raw table: all well-formed lines of landed batches."""
    return wh.read(f"raw/{feed}").filter(F.col(CORRUPT).isNull()).select(*SCHEMAS[feed].fieldNames())


def malformed_lines(wh: Warehouse, feed: str) -> DataFrame:
    """How many lines of each landed file are not valid JSON objects."""
    return (wh.read(f"raw/{feed}").filter(F.col(CORRUPT).isNotNull())
            .groupBy("_batch_id", "_source_file").agg(F.count(F.lit(1)).alias("malformed_lines")))
