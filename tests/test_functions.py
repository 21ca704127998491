import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.dates import date_key, month_boundaries, year_boundaries
from strata.functions.hashing import row_hash
from strata.functions.parsing import plain_number, rounded_whole, try_boolean


def test_plain_number_and_rounding(spark):
    rows = [("12.5",), ("-2.5",), ("12,345.67",), ("NA",), ("",), (None,), ("-",), ("7",), (".5",)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(rounded_whole(plain_number("s"), "decimal(18,2)").alias("v")).collect()
    assert [r.v for r in out] == [Decimal("13.00"), Decimal("-3.00"), None, None, None, None,
                                  None, Decimal("7.00"), Decimal("1.00")]


def test_try_boolean(spark):
    vals = ["TRUE", "t", "Yes", "y", "ON", "1", "false", "F", "no", "N", "off", "0", "maybe", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.b for r in df.select(try_boolean("s").alias("b")).collect()]
    assert got == [True] * 6 + [False] * 6 + [None] * 3


def test_boundaries_and_date_key(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 31), dt.date(2025, 2, 1))], "a date, b date")
    r = df.select(month_boundaries("a", "b").alias("m"), year_boundaries("a", "b").alias("y"),
                  date_key("a").alias("k")).first()
    assert (r.m, r.y, r.k) == (1, 0, 20250131)


def test_row_hash_keeps_null_positions(spark):
    df = spark.createDataFrame([(None, "1"), ("1", None)], "a string, b string")
    h = [r.h for r in df.select(row_hash(["a", "b"]).alias("h")).collect()]
    assert h[0] != h[1]
    expected = spark.range(1).select(F.md5(F.lit("||1")).alias("m")).first().m
    assert h[0] == expected
