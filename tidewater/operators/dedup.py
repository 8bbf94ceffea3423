"""Keeping one version per business key."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import broadcast_if_small


def dedup_latest(df: DataFrame, keys: list[str],
                 order: tuple[str, ...] = ("_ingested_at", "_record_id"),
                 record_id: str = "_record_id") -> DataFrame:
    """Keep the newest row per key; rows with a NULL key part are all kept.

    "Newest" is the greatest ``order`` tuple, so ties on the ingestion time go
    to the greatest record id. The choice is a grouped ``max_by``, which Spark
    aggregates partially on the map side: a key holding a large share of the
    rows sends one row per map partition through the shuffle instead of all of
    them. Rows with a NULL key part are grouped by their own record id, so
    they pass through unchanged and do not pile up in one task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    others = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys, F.when(any_null, F.col(record_id)).alias("_null_group"))
              .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row")))
    return picked.select(*keys, "_row.*").select(*df.columns)


def latest_where_repeated(df: DataFrame, keys: list[str], **how) -> tuple[DataFrame, list[DataFrame]]:
    """``dedup_latest`` for a stored table in which most keys come once.

    Only hashes of the keys are shuffled, to find those that come again. All
    other rows stay where they are read, and just the rows of repeated keys are
    grouped. Different keys with the same hash are grouped too, by the keys
    themselves, so the result is exact. When too many keys repeat for a
    broadcast of their hashes, all rows are grouped. Returns the rows and the
    cached frames they build on, which the caller releases.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    repeated = (df.filter(complete).groupBy(F.xxhash64(*keys).alias("_key_hash"))
                .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key_hash").persist())
    number = repeated.count()
    hashes = broadcast_if_small(df.sparkSession, repeated, number)
    if not number or hashes is repeated:
        repeated.unpersist()
        grouped = dedup_latest(df, keys, **how).persist(StorageLevel.MEMORY_AND_DISK) if number else df
        return grouped, [grouped] if number else []
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    once = hashed.join(hashes, "_key_hash", "left_anti").drop("_key_hash")
    grouped = dedup_latest(hashed.join(hashes, "_key_hash", "left_semi").drop("_key_hash"), keys, **how).persist(
        StorageLevel.MEMORY_AND_DISK)
    return once.unionByName(grouped), [repeated, grouped]


def dedup_by_priority(df: DataFrame, keys: list[str], rank: F.Column,
                      tiebreak: list[str]) -> DataFrame:
    """One row per key, preferring the lowest ``rank`` and then the lowest ``tiebreak``."""
    others = [c for c in df.columns if c not in keys]
    order = F.struct(rank.alias("_rank"), *[F.col(c) for c in tiebreak])
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_row"))
            .select(*keys, "_row.*").select(*df.columns))
