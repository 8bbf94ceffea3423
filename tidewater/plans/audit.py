"""Run-audit jobs over the run-event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import runlog
from tidewater.plans.store import Warehouse
from tidewater.sources.raw import data_version, read_table

DEFAULT_NOW = "2026-01-01 00:00:00"


def run_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One audit row per load run, folded from its start and finish events."""
    return runlog.fold_runs(read_table(spark, raw_dir, "run_events"))


def recent_runs(spark: SparkSession, raw_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """All runs with duration in seconds; open runs measured up to ``now``."""
    return runlog.with_duration(run_log(spark, raw_dir).drop("executed_by"), now)


def stale_runs(spark: SparkSession, raw_dir: str, now: str = DEFAULT_NOW,
               minutes: int = 120) -> DataFrame:
    """The run log after marking runs RUNNING for over ``minutes`` as FAILED.

    The updated log is written as a new table and returned from storage.
    """
    cleaned = runlog.close_stale_runs(run_log(spark, raw_dir), now, minutes)
    wh = Warehouse.for_run(spark, "stale_runs", data_version(spark, raw_dir), now, minutes)
    if not wh.has_table("audit/etl_run_log"):
        return wh.write(cleaned, "audit/etl_run_log")
    return wh.read("audit/etl_run_log")


def run_duration_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run counts, failures and durations per pipeline code and target table."""
    return runlog.duration_stats(run_log(spark, raw_dir))


def log_executions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Execution-log rows for runs with a known pipeline code, appended to the log.

    Runs already in the log are not added again, except one that was still open
    and has finished since; the log's newest row of each run is returned.
    Runs with an unknown pipeline code are kept apart as rejects
    (``log_execution_rejects``).
    """
    logged, _ = runlog.execution_log(run_log(spark, raw_dir),
                                     read_table(spark, raw_dir, "pipelines"))
    wh, name = Warehouse.for_run(spark, "execution_log", raw_dir), "meta/pipeline_execution_log"
    if wh.has_table(name):
        logged = logged.join(wh.read(name), ["execution_id", "status"], "left_anti").select(*logged.columns)
    log = logged if not wh.has_table(name) and logged.isEmpty() else (
        wh.write(logged, name, append=True) if not logged.isEmpty() else wh.read(name))
    finished = log.filter("status != 'RUNNING'").select("execution_id")
    return log.filter("status != 'RUNNING'").union(
        log.filter("status = 'RUNNING'").join(finished, "execution_id", "left_anti").select(*log.columns))


def log_execution_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs whose pipeline code is not in the pipeline catalog."""
    _, rejects = runlog.execution_log(run_log(spark, raw_dir),
                                      read_table(spark, raw_dir, "pipelines"))
    return rejects


# Independent SQL (DuckDB dialect) stating what the run-audit jobs return, used to test them.
RUN_LOG_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) AS rn
  FROM run_events WHERE event_type = 'START'),
f AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn
  FROM run_events WHERE event_type = 'FINISH')
SELECT s.run_id, s.pipeline_code, s.target_layer, s.target_table, s.operation,
       f.rows_read, f.rows_inserted, f.rows_updated, f.rows_deleted, f.rows_quarantined,
       s.event_time AS start_time, f.event_time AS end_time,
       coalesce(f.status, 'RUNNING') AS status, f.error_message, s.executed_by
FROM s LEFT JOIN f ON f.run_id = s.run_id AND f.rn = 1
WHERE s.rn = 1
"""

RECENT_RUNS_SQL = f"""
SELECT * EXCLUDE (executed_by),
       datediff('second', date_trunc('second', start_time),
                date_trunc('second', coalesce(end_time, TIMESTAMP '{DEFAULT_NOW}')))
         AS duration_seconds
FROM ({RUN_LOG_SQL})
"""

STALE_RUNS_SQL = f"""
SELECT run_id, pipeline_code, target_layer, target_table, operation, rows_read, rows_inserted,
       rows_updated, rows_deleted, rows_quarantined, start_time,
       CASE WHEN stale THEN TIMESTAMP '{DEFAULT_NOW}' ELSE end_time END AS end_time,
       CASE WHEN stale THEN 'FAILED' ELSE status END AS status,
       CASE WHEN stale THEN 'Marked as failed by stale run cleanup after 120 minutes'
            ELSE error_message END AS error_message,
       executed_by
FROM (SELECT *, status = 'RUNNING' AND datediff('minute', start_time,
                                                 TIMESTAMP '{DEFAULT_NOW}') > 120 AS stale
      FROM ({RUN_LOG_SQL}))
"""

RUN_DURATION_STATS_SQL = f"""
SELECT pipeline_code, target_table, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS open_runs,
       min(secs) AS min_seconds, max(secs) AS max_seconds, avg(secs)::DOUBLE AS avg_seconds,
       sum(rows_read)::BIGINT AS rows_read
FROM (SELECT *, CASE WHEN end_time IS NOT NULL THEN
                  datediff('second', date_trunc('second', start_time),
                           date_trunc('second', end_time)) END AS secs
      FROM ({RUN_LOG_SQL}))
GROUP BY pipeline_code, target_table
"""
