"""The full history of dimensions: one row per version of a record, with its period of validity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.hashing import row_hash
from tidewater.operators.dedup import dedup_latest
from tidewater.operators.rules import failed_rules
from tidewater.plans import silver_specs as specs
from tidewater.plans.silver import all_rules, clean
from tidewater.plans.store import Warehouse, locked
from tidewater.sources.raw import data_version, read_table

HISTORIES = {"entity": ("entity_name", "entity_status"), "security": ("security_name", "security_status")}


def version_starts(records: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """The records whose ``value`` differs from that of the key's record before them, and each key's first.

    Records are compared within each month, and each month's first with the last
    one of an earlier month, so a key with very many records is spread over its months.
    """
    month = Window.partitionBy(key, "_month").orderBy(time)
    dated = records.withColumn("_month", F.trunc(time, "MM"))
    last = dated.groupBy(key, "_month").agg(F.max_by(value, time).alias("_last"))
    earlier = last.select(key, "_month", F.lag("_last").over(Window.partitionBy(key).orderBy("_month")).alias("_earlier"))
    return (dated.withColumn("_before", F.lag(value).over(month)).join(earlier, [key, "_month"])
            .filter(~F.col(value).eqNullSafe(F.coalesce("_before", "_earlier")))
            .drop("_month", "_before", "_earlier"))


def valid_records(spec: specs.ConformSpec, raw: DataFrame) -> DataFrame:
    """Cleaned records that pass all rules, one per key and landing time (the greatest record id)."""
    valid = (clean(spec, raw, payload=False).withColumn("_failed", failed_rules(all_rules(spec)))
             .filter(F.size("_failed") == 0))
    return dedup_latest(valid, [*spec.keys, "_ingested_at"], order=("_record_id",)).select(
        *spec.business, F.col("_ingested_at").alias("effective_from"), F.col("_record_id").alias("_bronze_record_id"),
        row_hash(*spec.business).alias("_row_hash"))


def load_history(wh: Warehouse, dimension: str, raw: DataFrame) -> DataFrame:
    """Add the records that landed after the last load to a dimension's history table.

    Closed versions are never written again: the load adds the versions that it
    closes and replaces the current ones, in one step. The landing time it has reached
    is kept with the table, so a load that was stopped, or has nothing new, changes nothing.
    """
    spec, name = specs.SPECS[dimension](), f"history/{dimension}"
    key, = spec.keys
    reached = wh.note(name)
    if reached:
        raw = raw.filter(F.col("_ingested_at") > F.lit(reached).cast("timestamp_ntz"))
    latest = raw.agg(F.max("_ingested_at").cast("string")).first()[0]
    if latest is None and reached:
        return wh.read(name)

    starts = valid_records(spec, raw).withColumn("version", F.lit(None).cast("long"))
    if reached:
        current = wh.read(name).filter("is_current").select(starts.columns)
        starts = current.unionByName(starts)
    starts = version_starts(starts, key, "effective_from", "_row_hash")
    in_time = Window.partitionBy(key).orderBy("effective_from")
    first = F.first("version").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    until = F.lead("effective_from").over(in_time)
    versions = starts.select(*spec.business, (F.coalesce(first, F.lit(1)) + F.row_number().over(in_time) - 1).cast("long").alias("version"),
                             "effective_from", until.alias("effective_to"), until.isNull().alias("is_current"), "_bronze_record_id", "_row_hash")
    return wh.grow(versions, name, wh.path(f"{name}-files"), ["is_current"], wh, {"true"}, note=latest or reached)


def load_dimension_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All versions of all entities and securities, from one history table each."""
    wh = Warehouse.for_run(spark, "dimension_history", data_version(spark, raw_dir, ["entity_raw", "security_raw"]))
    parts = []
    with locked():
        for dimension, (name, status) in HISTORIES.items():
            spec = specs.SPECS[dimension]()
            history = load_history(wh, dimension, read_table(spark, raw_dir, spec.feed))
            parts.append(history.select(
                F.lit(dimension).alias("dimension"), F.col(spec.keys[0]).alias("enterprise_key"), "version", "effective_from", "effective_to",
                "is_current", F.col(name).alias("name"), F.col(status).alias("status"), "_bronze_record_id"))
    return reduce(DataFrame.unionByName, parts)
