"""Folding appended start and finish events of load steps into one row per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTERS = ["rows_read", "rows_inserted", "rows_updated", "rows_deleted", "rows_quarantined"]
RUN_LOG_COLUMNS = ["run_id", "pipeline_code", "target_layer", "target_table", "operation",
                   *COUNTERS, "start_time", "end_time", "status", "error_message", "executed_by"]
STALE_MESSAGE = "Marked as failed by stale run cleanup after {minutes} minutes"


def fold_runs(events: DataFrame) -> DataFrame:
    """One row per run that has a START event.

    Descriptive columns and the start time come from the earliest START, the
    outcome from the FINISH with the latest time (ties: greatest event id). A
    run without FINISH is RUNNING. Both sides are grouped aggregates, so each
    map task sends at most one row per run through the shuffle.
    """
    starts = (events.filter(F.col("event_type") == "START").groupBy("run_id")
              .agg(F.min_by(F.struct("pipeline_code", "target_layer", "target_table",
                                     "operation", "executed_by",
                                     F.col("event_time").alias("start_time")),
                            F.struct("event_time", "event_id")).alias("_s")))
    finishes = (events.filter(F.col("event_type") == "FINISH").groupBy("run_id")
                .agg(F.max_by(F.struct(*COUNTERS, F.col("event_time").alias("end_time"),
                                       "status", "error_message"),
                              F.struct("event_time", "event_id")).alias("_f")))
    runs = starts.join(finishes, "run_id", "left")
    return runs.select(
        "run_id", "_s.pipeline_code", "_s.target_layer", "_s.target_table", "_s.operation",
        *[F.col("_f")[c].alias(c) for c in COUNTERS], "_s.start_time",
        F.col("_f.end_time").alias("end_time"),
        F.coalesce(F.col("_f.status"), F.lit("RUNNING")).alias("status"),
        F.col("_f.error_message").alias("error_message"), "_s.executed_by")


def seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from start to end (both truncated to the second)."""
    return F.timestamp_diff("SECOND", F.date_trunc("second", start),
                           F.date_trunc("second", end)).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from start to end."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start),
                           F.date_trunc("minute", end)).cast("bigint")


def with_duration(runs: DataFrame, now: str | None) -> DataFrame:
    """Add duration_seconds; open runs are measured up to ``now`` (or NULL without it)."""
    end = F.col("end_time")
    if now is not None:
        end = F.coalesce(end, F.lit(now).cast("timestamp_ntz"))
    return runs.withColumn("duration_seconds", seconds_between(F.col("start_time"), end))


def close_stale_runs(runs: DataFrame, now: str, minutes: int = 120) -> DataFrame:
    """RUNNING runs older than ``minutes`` become FAILED with end time ``now``."""
    now_ts = F.lit(now).cast("timestamp_ntz")
    stale = (F.col("status") == "RUNNING") & (minutes_between(F.col("start_time"), now_ts)
                                              > minutes)
    return runs.select(*[
        (F.when(stale, F.lit("FAILED")).otherwise(F.col(c)) if c == "status" else
         F.when(stale, now_ts).otherwise(F.col(c)) if c == "end_time" else
         F.when(stale, F.lit(STALE_MESSAGE.format(minutes=minutes))).otherwise(F.col(c))
         if c == "error_message" else F.col(c)).alias(c)
        for c in runs.columns])


def duration_stats(runs: DataFrame) -> DataFrame:
    """Counts, failures and durations per pipeline code and target table."""
    secs = F.when(F.col("end_time").isNotNull(),
                  seconds_between(F.col("start_time"), F.col("end_time")))
    return (runs.groupBy("pipeline_code", "target_table")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status") == "FAILED").alias("failed"),
                 F.count_if(F.col("status") == "RUNNING").alias("open_runs"),
                 F.min(secs).alias("min_seconds"), F.max(secs).alias("max_seconds"),
                 F.avg(secs).cast("double").alias("avg_seconds"),
                 F.sum("rows_read").cast("bigint").alias("rows_read")))


def execution_log(runs: DataFrame, pipelines: DataFrame):
    """Pipeline execution rows for runs whose pipeline code is known, and the rejects."""
    codes = (pipelines.groupBy("pipeline_code")
             .agg(F.min("pipeline_id").alias("pipeline_id")))
    joined = runs.join(codes, "pipeline_code", "left")
    logged = joined.filter(F.col("pipeline_id").isNotNull()).select(
        F.col("run_id").alias("execution_id"), "pipeline_id",
        F.lit(None).cast("bigint").alias("step_id"),
        F.col("operation").alias("execution_type"), "status", "target_table",
        F.col("rows_read").alias("rows_extracted"), "rows_inserted", "rows_updated",
        "rows_deleted", F.col("rows_quarantined").alias("rows_rejected"), "start_time",
        "end_time",
        F.when(F.col("end_time").isNotNull(),
               seconds_between(F.col("start_time"), F.col("end_time"))).alias("duration_seconds"),
        "error_message", "executed_by")
    rejects = joined.filter(F.col("pipeline_id").isNull()).drop("pipeline_id")
    return logged, rejects
