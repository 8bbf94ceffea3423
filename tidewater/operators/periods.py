"""Sums of overlapping validity periods over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods_above(df: DataFrame, keys: list[str], start: str, end: str, weight: str, limit: float) -> DataFrame:
    """Every unbroken period in which a group's valid rows have weights of more than ``limit`` in sum.

    A row is valid from ``start`` up to, but not including, ``end``; NULL means for
    ever. Returns the keys, ``period_start``, ``period_end`` (the first day after it,
    NULL if it never ends), ``peak_weight`` and ``peak_rows``: the greatest sum and
    the most rows on any of its days. The sum changes only on days on which a row begins or
    ends, so each group comes down to one row per such day before its days are put in order.
    """
    change = F.explode(F.array(
        F.struct(F.col(start).alias("day"), F.col(weight).alias("weight"), F.lit(1).alias("rows")),
        F.struct(F.col(end).alias("day"), (-F.col(weight)).alias("weight"), F.lit(-1).alias("rows"))))
    days = (df.select(*keys, change.alias("_c")).filter("_c.day is not null").groupBy(*keys, F.col("_c.day").alias("_day"))
            .agg(F.sum("_c.weight").alias("_weight"), F.sum("_c.rows").alias("_rows")))
    in_order = Window.partitionBy(*keys).orderBy("_day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    levels = (days.withColumn("_until", F.lead("_day").over(in_order))
              .withColumn("_weight", F.sum("_weight").over(so_far)).withColumn("_rows", F.sum("_rows").over(so_far))
              .withColumn("_above", F.col("_weight") > limit))
    starts = F.col("_above") & ~F.coalesce(F.lag("_above").over(in_order), F.lit(False))
    return (levels.withColumn("_starts", starts).withColumn("_period", F.count_if("_starts").over(so_far))
            .filter("_above").groupBy(*keys, "_period")
            .agg(F.min("_day").alias("period_start"), F.max_by("_until", "_day").alias("period_end"),
                 F.max("_weight").alias("peak_weight"), F.max("_rows").alias("peak_rows")).drop("_period"))
