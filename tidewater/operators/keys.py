"""Surrogate keys and resolving enterprise keys to them."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_new_keys(new_rows: DataFrame, ek: str, sk: str, base: int,
                    materialise: Callable[[DataFrame, str], DataFrame],
                    buckets: int) -> DataFrame:
    """Give ``new_rows`` surrogate keys base+1, base+2, ... in ascending ``ek`` order.

    A global row number would run in one task. Instead the rows are range
    partitioned on the enterprise key into ``buckets`` ordered buckets, which
    are written once (``materialise``) so that every later pass sees the same
    bucket bounds; each bucket is numbered on its own, and a key's number is
    its bucket's offset (the rows in all earlier buckets, from a table of at
    most ``buckets`` rows) plus its number within the bucket.
    """
    ranged = (new_rows.repartitionByRange(buckets, F.col(ek))
              .withColumn("_bucket", F.spark_partition_id()))
    fixed = materialise(ranged, "_numbering")
    sizes = fixed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(ek)))
    return (fixed.join(F.broadcast(offsets), "_bucket")
            .withColumn(sk, (F.lit(base) + F.col("_offset") + within).cast("bigint"))
            .drop("_bucket", "_offset"))


def resolve_keys(df: DataFrame, lookups: list[tuple[str, DataFrame, str, str]]):
    """Swap enterprise keys for surrogate keys by inner joins.

    ``lookups`` holds (column in df, dimension, its enterprise key, its
    surrogate key). Returns (resolved rows with the surrogate key columns
    added, rows that did not resolve).
    """
    flagged = df
    for col, dim, ek, sk in lookups:
        flagged = flagged.join(dim.select(F.col(ek).alias(f"_lk_{col}"), F.col(sk)),
                               F.col(col) == F.col(f"_lk_{col}"), "left").drop(f"_lk_{col}")
    ok = F.lit(True)
    for _, _, _, sk in lookups:
        ok = ok & F.col(sk).isNotNull()
    return flagged.filter(ok), flagged.filter(~ok)
