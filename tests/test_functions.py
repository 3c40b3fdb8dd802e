"""Column functions on small hand-made rows, including odd values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxilake.functions import (composite_hash, duration_minutes, month_start, surrogate_key, time_text, to_int,
                                to_money, vendor_name)


def test_double_codes_round_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (2.7,), (3.5,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(to_int("x", source="float")).collect()]
    assert got == [2, 3, 4, -2, None]


def test_text_codes_lenient_and_strict(spark):
    df = spark.createDataFrame([("1.0",), ("2.5",), ("x",), (None,)], "x string")
    got = [r[0] for r in df.select(to_int("x", strict=False, source="text")).collect()]
    assert got == [1, 3, None, None]
    with pytest.raises(Exception):
        df.select(to_int("x", strict=True, source="text")).collect()


def test_strict_integer_overflow_fails(spark):
    df = spark.createDataFrame([(2 ** 40,)], "x bigint")
    with pytest.raises(Exception):
        df.select(to_int("x", source="integer")).collect()
    assert df.select(to_int("x", strict=False, source="integer")).first()[0] is None


def test_money_is_exact_decimal(spark):
    df = spark.createDataFrame([(12.34,), (-0.0,), (None,)], "x double")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    assert got == [Decimal("12.340"), Decimal("0.000"), None]
    assert df.select(to_money("x")).schema[0].dataType.simpleString() == "decimal(18,3)"


def test_all_null_money_sums_to_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.5)], "g string, x double")
    got = dict(df.groupBy("g").agg(F.sum(to_money("x"))).collect())
    assert got == {"a": None, "b": Decimal("1.500")}


@pytest.mark.parametrize("start,end,minutes", [
    ("2020-01-01 10:00:59", "2020-01-01 10:01:00", 1),
    ("2020-01-01 10:00:00", "2020-01-01 10:00:59", 0),
    ("2020-01-01 10:01:00", "2020-01-01 10:00:59", -1),
    ("2019-12-31 23:59:59", "2020-01-01 00:00:00", 1),
    ("1969-12-31 23:59:30", "1970-01-01 00:00:30", 1),
])
def test_duration_counts_minute_boundaries(spark, start, end, minutes):
    df = spark.createDataFrame([(start, end)], "s string, e string").select(
        F.col("s").cast("timestamp_ntz").alias("s"), F.col("e").cast("timestamp_ntz").alias("e"))
    assert df.select(duration_minutes("s", "e")).first()[0] == minutes


def test_times_ignore_the_session_zone(spark):
    # 02:30 on 8 March 2020 does not exist in US Eastern time; zone-less times keep it.
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("select timestamp_ntz'2020-03-08 02:30:10' as ts")
        row = df.select(time_text("ts"), month_start("ts"), duration_minutes("ts", "ts")).first()
        assert row[0] == "2020-03-08 02:30:10"
        assert row[1] == dt.date(2020, 3, 1)
        assert row[2] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_surrogate_key_never_null_composite_hash_null(spark):
    df = spark.createDataFrame([(1, None), (1, "a")], "a int, b string")
    rows = df.select(surrogate_key("a", "b"), composite_hash("a", "b")).collect()
    assert rows[0][0] is not None and len(rows[0][0]) == 32
    assert rows[0][1] is None
    assert rows[1][1] is not None and rows[0][0] != rows[1][0]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    import hashlib
    df = spark.createDataFrame([(2, "2020-01-01 10:00:00", 161, "Yellow")], "v int, t string, z int, s string")
    got = df.select(surrogate_key("v", F.col("t").cast("timestamp_ntz").cast("string"), "z", "s")).first()[0]
    assert got == hashlib.md5(b"2-2020-01-01 10:00:00-161-Yellow").hexdigest()


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v int")
    assert [r[0] for r in df.select(vendor_name("v")).collect()] == [
        "Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]
