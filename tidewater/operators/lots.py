"""Matching sales to the purchases they came from, first in, first out.

Put all purchases of a holding end to end: each lot then covers a stretch of
quantity, and every sale takes the stretch after the one before. What a sale
cost is the difference of the running cost at the two ends of its stretch, so no
sale is ever paired with its lots. Running values are taken within ranges of
rows and completed from a small table with one row per holding and range, so
that a holding with a large share of all trades is spread over many tasks.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Materialise = Callable[[DataFrame, str], DataFrame]


def _in_ranges(df: DataFrame, order: list[str], materialise: Materialise, name: str) -> DataFrame:
    """The rows with ``_range``, the number of their range in the given order; written, so that it stays."""
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialise(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), name)


def _quantity(value: Column) -> Column:
    return value.cast("decimal(38,6)")


def _stretches(trades: DataFrame, keys: list[str], materialise: Materialise) -> DataFrame:
    """Each trade with its stretch [``start``, ``end``) of its holding's purchases, and the cost of all lots before.

    A purchase adds its stretch; a sale takes what is next, as far as there is any.
    """
    order = ["day", "sale", "id"]
    ranged = _in_ranges(trades.withColumn("sale", F.col("kind") == "SELL"), [*keys, *order], materialise, "trades")
    within = Window.partitionBy(*keys, "_range").orderBy(*order)
    so_far, before = within.rowsBetween(Window.unboundedPreceding, 0), within.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    running = (ranged.withColumn("bought", _quantity(F.sum(F.when(F.col("sale"), zero).otherwise(F.col("quantity"))).over(so_far)))
               .withColumn("sold", _quantity(F.sum(F.when(F.col("sale"), F.col("quantity")).otherwise(zero)).over(so_far)))
               .withColumn("cost", F.sum(F.when(F.col("sale"), zero).otherwise(F.col("amount"))).over(so_far).cast("decimal(38,4)"))
               .withColumn("low", F.min(F.col("bought") - F.col("sold")).over(so_far))
               .withColumn("low_before", F.min(F.col("bought") - F.col("sold")).over(before)))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (running.groupBy(*keys, "_range")
               .agg(F.max("bought").alias("b"), F.max("sold").alias("s"), F.sum(F.when(~F.col("sale"), F.col("amount"))).alias("c"), F.min("low").alias("l"))
               .select(*keys, "_range", "l", *[F.coalesce(F.sum(c).over(earlier), zero).alias(f"{c}0") for c in "bsc"])
               .withColumn("l0", F.coalesce(F.min(F.col("l") + F.col("b0") - F.col("s0")).over(earlier), zero)).drop("l"))
    # Sales beyond the stock are never covered later, so the least balance so far tells how much went unmatched.
    balance = F.col("b0") - F.col("s0")
    unmatched, unmatched_before = (-F.least(zero, "l0", F.col(low) + balance) for low in ("low", "low_before"))
    bought, sold = F.col("b0") + F.col("bought"), F.col("s0") + F.col("sold")
    return running.join(offsets, [*keys, "_range"]).select(
        *keys, "id", "day", "sale", "quantity", "amount",
        _quantity(F.when(F.col("sale"), sold - F.col("quantity") - unmatched_before).otherwise(bought - F.col("quantity"))).alias("start"),
        _quantity(F.when(F.col("sale"), sold - unmatched).otherwise(bought)).alias("end"),
        F.when(~F.col("sale"), F.col("c0") + F.col("cost") - F.col("amount")).cast("decimal(38,4)").alias("cost_before"))


def _costs(stretches: DataFrame, keys: list[str], materialise: Materialise) -> DataFrame:
    """For each sale that got something the cost of its stretch: ``id`` and ``cost``."""
    lot = F.struct("start", "quantity", "amount", "cost_before")
    lots = stretches.filter("not sale").select(*keys, F.col("start").alias("at"), F.lit(0).alias("side"), F.lit(None).cast("string").alias("id"), lot.alias("lot"))
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(-1).alias("side")), F.struct(F.col("end").alias("at"), F.lit(1).alias("side"))))
    points = (stretches.filter("sale and end > start").select(*keys, "id", ends.alias("of"))
              .select(*keys, "of.at", "of.side", "id", F.lit(None).cast(lots.schema["lot"].dataType).alias("lot")))
    order = ["at", "last"]
    ranged = _in_ranges(lots.unionByName(points).withColumn("last", F.col("id").isNotNull()), [*keys, *order, "id"], materialise, "ends")
    here = F.last("lot", ignorenulls=True).over(Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys, "_range").agg(F.max("lot").alias("newest")).select(
        *keys, "_range", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    found = (ranged.withColumn("here", here).filter("id is not null").join(offsets, [*keys, "_range"])
             .select("id", "side", "at", F.coalesce("here", "carried").alias("lot")))
    part = F.col("lot.amount").cast("double") * (F.col("at") - F.col("lot.start")).cast("double") / F.col("lot.quantity").cast("double")
    return found.groupBy("id").agg((F.sum(F.col("side") * F.col("lot.cost_before")).cast("double") + F.sum(F.col("side") * part)).alias("cost"))


def first_in_first_out(trades: DataFrame, keys: list[str], materialise: Materialise) -> tuple[DataFrame, DataFrame]:
    """Sales with what they cost, and the lots that are still open.

    ``trades`` has the columns ``keys`` that name a holding, ``id`` (unique text), ``day``,
    ``kind`` (BUY or SELL), ``quantity`` (above 0) and ``amount``. Within a day
    purchases come first, then ids decide. Returns

    - sales: keys, ``id``, ``day``, ``quantity``, ``amount``, ``matched`` (the quantity that purchases
      covered) and ``cost`` (of that quantity);
    - lots: keys, ``id``, ``day``, ``quantity``, ``left`` (quantity not sold yet) and ``cost`` (of what is left).
    """
    stretches = materialise(_stretches(trades, keys, materialise), "stretches")
    sales = stretches.filter("sale").join(_costs(stretches, keys, materialise), "id", "left").select(
        *keys, "id", "day", "quantity", "amount", _quantity(F.col("end") - F.col("start")).alias("matched"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"))
    taken = stretches.filter("sale").groupBy(*keys).agg(F.max("end").alias("taken"))
    left = F.least(F.col("quantity"), F.col("end") - F.coalesce("taken", F.lit(0)))
    lots = (stretches.filter("not sale").join(taken, keys, "left").withColumn("left", _quantity(left)).filter("left > 0")
            .select(*keys, "id", "day", "quantity", "left",
                    (F.col("amount").cast("double") * F.col("left").cast("double") / F.col("quantity").cast("double")).alias("cost")))
    return sales, lots
