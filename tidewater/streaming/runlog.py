"""Maintaining the folded run log continuously from a stream of run events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.raw import SCHEMAS

STREAM_RUN_COLUMNS = ["run_id", "pipeline_code", "target_table", "status", "start_time",
                      "end_time", "rows_read", "rows_quarantined", "error_message"]


def fold_run_stream(events: DataFrame) -> DataFrame:
    """Per run: earliest START and latest FINISH (ties: greatest event id), as streaming state.

    A FINISH may arrive before its START; the run stays out of the result
    until its START has arrived.
    """
    is_start = F.col("event_type") == "START"
    is_finish = F.col("event_type") == "FINISH"
    order = F.struct("event_time", "event_id")
    agg = events.groupBy("run_id").agg(
        F.min_by(F.when(is_start, F.struct("pipeline_code", "target_table",
                                           F.col("event_time").alias("start_time"))),
                 F.when(is_start, order)).alias("_s"),
        F.max_by(F.when(is_finish, F.struct("status", F.col("event_time").alias("end_time"),
                                            "rows_read", "rows_quarantined", "error_message")),
                 F.when(is_finish, order)).alias("_f"))
    return agg


def finish_run_log(folded: DataFrame) -> DataFrame:
    return (folded.filter(F.col("_s").isNotNull())
            .select("run_id", "_s.pipeline_code", "_s.target_table",
                    F.coalesce(F.col("_f.status"), F.lit("RUNNING")).alias("status"),
                    "_s.start_time", F.col("_f.end_time").alias("end_time"),
                    F.col("_f.rows_read").alias("rows_read"),
                    F.col("_f.rows_quarantined").alias("rows_quarantined"),
                    F.col("_f.error_message").alias("error_message")))


def run_stream_run_log(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Fold every event file available now into the run log table at ``out_path``."""
    reader = spark.readStream.schema(SCHEMAS["run_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folded = fold_run_stream(reader.parquet(source_dir))
    query = (folded.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _: finish_run_log(df).write.mode("overwrite")
                           .parquet(out_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
