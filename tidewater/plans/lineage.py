"""What a failed load affects, following tables through the pipeline steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.graph import reachable
from tidewater.operators.runlog import fold_runs
from tidewater.plans.catalog import listed_tables
from tidewater.plans.store import Warehouse
from tidewater.sources.raw import read_table

FAILED_LOAD_IMPACT_SQL = """
WITH RECURSIVE starts AS (
  SELECT run_id, arg_min(target_table, (event_time, event_id)) AS target_table, min(event_time) AS start_time
  FROM run_events WHERE event_type = 'START' GROUP BY run_id),
ends AS (
  SELECT run_id, arg_max(status, (event_time, event_id)) AS status, max(event_time) AS end_time
  FROM run_events WHERE event_type = 'FINISH' GROUP BY run_id),
runs AS (SELECT * FROM starts JOIN ends USING (run_id)),
edges AS (
  SELECT DISTINCT trim(unnest(string_split(input_reference, ','))) AS source, output_reference AS target
  FROM ingestion_pipeline_steps WHERE output_reference IS NOT NULL),
reached AS (
  SELECT DISTINCT target_table AS first, target_table AS affected FROM runs
  UNION
  SELECT first, target FROM reached JOIN edges ON affected = source),
listed AS (
  SELECT DISTINCT consumer_id, unnest(from_json(consuming_tables, '["VARCHAR"]')) AS affected
  FROM consumers WHERE is_active AND json_valid(consuming_tables) AND json_type(consuming_tables) = 'ARRAY'),
hit AS (
  SELECT first, consumer_id, count(DISTINCT affected) AS affected_tables
  FROM reached JOIN listed USING (affected) GROUP BY ALL)
SELECT r.run_id, h.consumer_id, r.target_table, r.start_time,
       (SELECT min(s.end_time) FROM runs s WHERE s.status = 'SUCCESS'
        AND s.target_table = r.target_table AND s.start_time > r.start_time) AS recovered_at,
       c.consumer_name, c.criticality, c.notification_channel, h.affected_tables
FROM runs r JOIN hit h ON h.first = r.target_table JOIN consumers c USING (consumer_id)
WHERE r.status = 'FAILED'
"""


def table_edges(steps: DataFrame) -> DataFrame:
    """(source, target) from every table a pipeline step reads to the one it writes."""
    return (steps.filter("output_reference is not null")
            .select(F.explode(F.split("input_reference", ",")).alias("source"),
                    F.col("output_reference").alias("target"))
            .select(F.trim("source").alias("source"), "target").distinct())


def with_recovery(runs: DataFrame) -> DataFrame:
    """Add ``recovered_at``: the earliest end of a later successful run of the same table.

    Windows span one table and day at a time; later days enter as one row each,
    so a long history never gathers in one task.
    """
    ended = F.when(F.col("status") == "SUCCESS", F.col("end_time"))
    days = runs.groupBy("target_table", F.to_date("start_time").alias("_day")).agg(F.min(ended).alias("_first"))
    onward = Window.partitionBy("target_table").orderBy(F.col("_day").desc())
    days = days.select("target_table", "_day", F.min("_first").over(
        onward.rowsBetween(Window.unboundedPreceding, -1)).alias("_later_day"))
    micros = F.unix_micros(F.col("start_time").cast("timestamp"))
    return (runs.withColumn("_day", F.to_date("start_time")).withColumn("_micros", -micros)
            .withColumn("_same_day", F.min(ended).over(
                Window.partitionBy("target_table", "_day").orderBy("_micros")
                .rangeBetween(Window.unboundedPreceding, -1)))
            .join(days, ["target_table", "_day"])
            .withColumn("recovered_at", F.least("_same_day", "_later_day"))
            .drop("_day", "_micros", "_same_day", "_later_day"))


def failed_load_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active consumers to notify of each failed load, most critical first.

    A run affects the table it loads and every table derived from it; a consumer
    is listed once per run with the number of affected tables it reads.
    """
    runs = with_recovery(fold_runs(read_table(spark, raw_dir, "run_events")))
    failed = runs.filter("status = 'FAILED'")
    wh = Warehouse.scratch(spark, "lineage")
    affected = reachable(failed.select(F.col("target_table").alias("start")),
                         table_edges(read_table(spark, raw_dir, "ingestion_pipeline_steps")), wh.write)
    consumers = read_table(spark, raw_dir, "consumers").filter("is_active")
    hit = (affected.join(listed_tables(consumers), F.col("reached") == F.col("requested_table"))
           .groupBy(F.col("start").alias("target_table"), "consumer_id", "consumer_name", "criticality",
                    "notification_channel")
           .agg(F.count(F.lit(1)).alias("affected_tables")))
    return (failed.join(hit, "target_table")
            .select("run_id", "consumer_id", "target_table", "start_time", "recovered_at", "consumer_name",
                    "criticality", "notification_channel", "affected_tables")
            .orderBy("criticality", "start_time"))
