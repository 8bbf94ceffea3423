"""Streaming conform of raw feed files with quarantine and exactly-once results.

Raw files are read as a file stream with the feed's declared schema. Every
micro-batch checks each record on its own with the step's rules, keeps the
newest passing version per key within the batch and writes two outputs named
by the batch id (passing versions and quarantine rows), so a retried batch
overwrites its own output instead of adding to it. The silver table is the
newest passing version per key over all batches, a grouped ``max_by`` that
aggregates partially on the map side. Progress lives in the stream's
checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import dedup_latest
from tidewater.operators.rules import QUARANTINE_COLUMNS
from tidewater.plans import silver_specs as specs
from tidewater.plans.silver import check, clean, quarantine_of, silver_rows
from tidewater.sources.raw import SCHEMAS


def raw_stream(spark: SparkSession, source_dir: str, feed: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of a raw feed, read with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def checked_records(spec: specs.ConformSpec, records: DataFrame,
                    parents: dict[str, DataFrame]) -> DataFrame:
    """Each record cleaned and checked on its own (no cross-record dedup)."""
    return check(spec, clean(spec, records), parents)


def conform_batch(spec: specs.ConformSpec, batch: DataFrame, parents: dict[str, DataFrame],
                  out_root: str, batch_id: int) -> None:
    """Write one micro-batch's passing versions and quarantine rows, named by batch id."""
    staged = checked_records(spec, batch, parents).cache()
    try:
        newest = dedup_latest(staged.filter(F.size("_failed") == 0), spec.keys)
        passing = silver_rows(spec, newest, parents, "1970-01-01 00:00:00",
                              conformed_at=F.col("_ingested_at"))
        passing.write.mode("overwrite").parquet(f"{out_root}/passing/batch_id={batch_id}")
        quarantine = (quarantine_of(spec, staged, "1970-01-01 00:00:00")
                      .withColumn("quarantined_at", F.col("_ingested_at"))
                      .select(*QUARANTINE_COLUMNS))
        quarantine.write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}")
    finally:
        staged.unpersist()


def run_stream_conform(spark: SparkSession, step: str, source_dir: str, out_root: str,
                       checkpoint: str, parents: dict[str, DataFrame],
                       max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, in micro-batches, and stop."""
    spec = specs.SPECS[step]()
    stream = raw_stream(spark, source_dir, spec.feed, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: conform_batch(spec, batch, parents, out_root,
                                                                  batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_silver(spark: SparkSession, step: str, out_root: str) -> DataFrame:
    """The silver table of a streamed step: newest passing version per key."""
    spec = specs.SPECS[step]()
    passing = spark.read.parquet(f"{out_root}/passing").drop("batch_id")
    newest = (passing.groupBy(*spec.keys)
              .agg(F.max_by(F.struct(*[c for c in passing.columns if c not in spec.keys]),
                            F.struct("_source_modified_at", "_bronze_record_id")).alias("_r"))
              .select(*spec.keys, "_r.*"))
    return newest.select(*passing.columns)


def stream_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Quarantine rows of a streamed step, one per (record, rule)."""
    q = spark.read.parquet(f"{out_root}/quarantine").drop("batch_id")
    return q.dropDuplicates(["source_table", "source_record_id", "failed_rule"])


def run_quarantine_counts(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                          parents: dict[str, DataFrame], step: str = "position_transaction",
                          max_files_per_trigger: int | None = None) -> None:
    """Running count of rule failures per rule, kept in checkpointed streaming state.

    A record fails a rule at most once, so per rule the failure count is also
    the number of distinct failing records.
    """
    spec = specs.SPECS[step]()
    failures = (checked_records(spec, raw_stream(spark, source_dir, spec.feed,
                                                 max_files_per_trigger), parents)
                .select(F.explode("_failed").alias("failed_rule"), "_ingested_at"))
    counts = (failures.groupBy("failed_rule")
              .agg(F.count(F.lit(1)).alias("failures"), F.count(F.lit(1)).alias("records"),
                   F.max("_ingested_at").alias("last_ingested_at")))
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(out_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
