from pyspark.sql import functions as F

from tests.conftest import rows
from tidewater.plans.store import Warehouse


def test_placed_rows_and_derived_columns_keep_the_table_whole(spark):
    wh = Warehouse.scratch(spark, "grown")
    days = spark.range(90).select("id", F.sha2(F.col("id").cast("string"), 256).alias("key"),
                                  F.format_string("2025-%02d", F.col("id") % 3 + 1).alias("month"))
    base, hashed = wh.path("files"), {"key": F.sha2(F.col("id").cast("string"), 256)}
    first = wh.grow(days, "first", base, ["month"], derived=hashed)
    assert rows(first) == rows(days)

    placed = first.filter("id < 60")
    second = wh.grow(days.filter("id >= 60"), "second", base, ["month"], placed=placed, derived=hashed)
    assert rows(second) == rows(days)
    third = wh.grow(None, "third", base, ["month"], placed=placed)
    assert rows(third) == rows(placed)
    assert len(third.inputFiles()) <= 3 * len(first.inputFiles())
