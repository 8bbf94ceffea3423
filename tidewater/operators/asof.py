"""Values as of given days, by grouping instead of a join on date ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_day_from(day: str, days: list[date]) -> Column:
    """The first of ``days`` on or after the date column ``day``; NULL after the last."""
    return F.array_min(F.filter(F.array(*map(F.lit, days)), lambda d: d >= F.col(day)))


def carried_forward(df: DataFrame, keys: list[str], day: str, days: list[date]) -> DataFrame:
    """Repeat each row on every one of ``days`` until the key's next row.

    ``df`` has at most one row per key and day, each on one of ``days``, so a key
    takes up at most as many rows as there are days, whatever its history.
    """
    after = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    held = F.filter(F.array(*map(F.lit, days)),
                    lambda d: (d >= F.col(day)) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return df.withColumn("_until", after).withColumn(day, F.explode(held)).drop("_until")


def latest_on(df: DataFrame, keys: list[str], day: str, values: list[str], days: list[date]) -> DataFrame:
    """Each key's values of its latest row on or before each of ``days``, once it has one."""
    newest = (df.groupBy(*keys, first_day_from(day, days).alias("_on"))
              .agg(F.max_by(F.struct(*values), day).alias("_row")).filter("_on is not null"))
    return carried_forward(newest, keys, "_on", days).select(*keys, F.col("_on").alias(day), "_row.*")


def running_sum_on(df: DataFrame, keys: list[str], day: str, value: Column, days: list[date]) -> DataFrame:
    """The sum of ``value`` over each key's rows on or before each of ``days``, as ``total``."""
    added = (df.groupBy(*keys, first_day_from(day, days).alias("_on")).agg(F.sum(value).alias("_added"))
             .filter("_on is not null"))
    so_far = Window.partitionBy(*keys).orderBy("_on").rowsBetween(Window.unboundedPreceding, 0)
    return (carried_forward(added.withColumn("total", F.sum("_added").over(so_far)).drop("_added"), keys, "_on", days)
            .withColumnRenamed("_on", day))
