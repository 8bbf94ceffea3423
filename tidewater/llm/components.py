"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Link each node and its neighbours ``b`` to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``id`` and ``root``, its least id.

    ``links`` has two columns of ids in any direction. Rounds of hanging nodes
    below the least of their neighbours turn each component into a star; they end
    when nothing changes. Each round is stored, so a lost executor costs no earlier one.
    """
    links = stored(links.toDF("a", "b").filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        mark = state
        both = links.union(links.select("b", "a"))
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").distinct()
        small = _to_least(large)
        links = stored(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                       .filter("a != b").distinct(), "links")
