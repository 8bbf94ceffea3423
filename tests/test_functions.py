import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions.clean import (
    blank_to_null, strict_bigint, strict_date, strict_decimal, strict_int, strict_timestamp,
    translate_key, trim_text, upper_text,
)
from tidewater.functions.hashing import row_hash


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr("v").alias("x")).first()["x"]


def test_text_cleaning(spark):
    assert one(spark, "  a b  ", trim_text) == "a b"
    assert one(spark, "\ta\t", trim_text) == "\ta\t"          # spaces only
    assert one(spark, "   ", blank_to_null) is None
    assert one(spark, " usd ", upper_text) == "USD"
    assert one(spark, "  ", upper_text) == ""                 # blank stays blank


def test_translate_key(spark):
    tk = lambda c: translate_key(c, "ENT-IT-", "IT-")
    assert one(spark, " ENT-IT-0001 ", tk) == "IT-0001"
    assert one(spark, "IT-0001", tk) is None                  # wrong prefix
    assert one(spark, "ent-it-0001", tk) is None              # case matters
    assert one(spark, None, tk) is None
    assert one(spark, "", tk) is None


def test_strict_dates_and_numbers(spark):
    assert one(spark, " 2025-01-14 ", strict_date) == datetime.date(2025, 1, 14)
    for bad in ["2025/01/14", "14/01/2025", "20250114", "2025-02-30", "2025-1-5", "", None,
                "2025-01-15 junk"]:
        assert one(spark, bad, strict_date) is None, bad
    assert one(spark, " 2019 ", strict_int) == 2019
    for bad in ["FY2019", "+3", "1.5", "", "99999999999"]:
        assert one(spark, bad, strict_int) is None, bad
    assert one(spark, "1.2E+06", strict_bigint) is None
    assert one(spark, "1200000", strict_bigint) == 1200000
    dec = lambda c: strict_decimal(c, 18, 2)
    assert one(spark, "1.2E+08", dec) == Decimal("120000000.00")
    assert one(spark, "2.345", dec) == Decimal("2.35")        # half-up
    for bad in ["1,234.50", "N/A", "25%", "", "1e40"]:
        assert one(spark, bad, dec) is None, bad
    pct = lambda c: strict_decimal(c, 5, 4)
    assert one(spark, "0.99995", pct) == Decimal("1.0000")
    assert one(spark, "0.00004", pct) == Decimal("0.0000")
    assert one(spark, "2024-01-26 07:37:18", strict_timestamp) == datetime.datetime(2024, 1, 26, 7, 37, 18)
    assert one(spark, "2024-01-26T07:37:18", strict_timestamp) is None


def test_row_hash_distinguishes_nulls_blanks_and_shifts(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("", None), ("a|", ""), ("a", "|")],
                               "x string, y string")
    hashes = [r[0] for r in df.select(row_hash("x", "y")).collect()]
    assert len(set(hashes)) == 5
    assert all(len(h) == 64 for h in hashes)
    again = [r[0] for r in df.select(row_hash(F.col("x"), F.col("y"))).collect()]
    assert hashes == again
