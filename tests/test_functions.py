"""Field splitting and strict value parsing on hand-picked odd values.

Every record here is made up for the test, including the malformed ones.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import (
    file_day,
    java_float,
    price_decimal,
    render_delimited,
    split_fields,
    strict_date,
    strict_long,
    strict_timestamp,
    tokens,
    utc_date_of,
    utc_hour_of,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_drops_trailing_empty_fields_only(spark):
    got = _one(spark, ["a,b,,", "", ",,,", "a,,b", "a,b,\r", "7,", " x , y"], split_fields)
    assert got == [["a", "b"], [""], [], ["a", "", "b"], ["a", "b", "\r"], ["7"],
                   [" x ", " y"]]


def test_strict_long(spark):
    values = ["123", "+123", "-0", "007", " 1", "1 ", "1.0", "1,234", "", "N/A",
              "9223372036854775807", "9223372036854775808", "-9223372036854775808",
              "\uff11\uff12", "123\r", "0x10"]
    assert _one(spark, values, strict_long) == [
        123, 123, 0, 7, None, None, None, None, None, None, 9223372036854775807, None,
        -9223372036854775808, None, None, None]


def test_java_float_syntax(spark):
    values = ["65", "65.0", "65.000001", "65.1", "NaN", "-NaN", "+Infinity", "-Infinity",
              " 80", "70f", "70d", "1e2", "1.", ".5", "fast", "", "0x41", "inf", "nan",
              "1e", ".", "65\r"]
    got = _one(spark, values, java_float)
    assert got[:4] == [65.0, 65.0, 65.0, pytest.approx(65.1)]
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6:14] == [math.inf, -math.inf, 80.0, 70.0, 70.0, 100.0, 1.0, 0.5]
    assert got[14:] == [None] * 8


def test_strict_timestamp_is_utc_and_calendar_checked(spark):
    values = ["2016-03-04 09:05:07", "2016-02-29 23:59:59", "2016-02-30 10:00:00",
              "2015-02-29 00:00:00", "2016-3-4 9:05:07", "2016-03-04T09:05:07",
              "2016-03-04 09:05:07+0530", "2016-03-04", "2016-03-04 24:00:00", "unknown", ""]
    got = _one(spark, values, lambda c: F.unix_seconds(strict_timestamp(c)))
    assert got[0] == int(dt.datetime(2016, 3, 4, 9, 5, 7, tzinfo=dt.UTC).timestamp())
    assert got[1] == int(dt.datetime(2016, 2, 29, 23, 59, 59, tzinfo=dt.UTC).timestamp())
    assert got[2:] == [None] * 9


def test_time_helpers_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = _one(spark, ["2016-03-04 23:40:00"],
                   lambda c: F.struct(utc_date_of(strict_timestamp(c)).cast("string"),
                                      F.unix_seconds(utc_hour_of(strict_timestamp(c)))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    day, hour = got[0]
    assert day == "2016-03-04"
    assert hour == int(dt.datetime(2016, 3, 4, 23, tzinfo=dt.UTC).timestamp())


def test_strict_date_and_file_day(spark):
    assert _one(spark, ["2016-02-29", "2016-02-30", "2016-2-3", " 2016-01-01"], strict_date) == [
        dt.date(2016, 2, 29), None, None, None]
    assert _one(spark, ["quotes/2016-03-04/part-000.csv", "x/2016-13-01/a", "corpus/a/doc.txt"],
                file_day) == [dt.date(2016, 3, 4), None, None]


def test_price(spark):
    values = ["12.50", "12.5", "12", "-3.10", "+1", "$12.50", "12,50", "1.005", "5.", "", " 5",
              "12345678901"]
    assert _one(spark, values, price_decimal) == [
        Decimal("12.50"), Decimal("12.50"), Decimal("12.00"), Decimal("-3.10"), Decimal("1.00"),
        None, None, None, None, None, None, None]


def test_tokens_break_only_on_five_separators(spark):
    line = "\ta  b\u000bc\u00a0d\fe\rf\n.g. "
    assert _one(spark, [line, "", "   "], tokens) == [
        ["a", "b\u000bc\u00a0d", "e", "f", ".g."], [], []]


def test_render_prints_missing_values(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    assert df.select(render_delimited(["x", "y", "z"], ",")).first()[0] == "a,null,3"


def test_elapsed_minutes_truncate_toward_zero(spark):
    from tallyloom.functions import elapsed_minutes

    df = spark.createDataFrame([("2016-12-01 10:00:00", "2016-12-01 10:30:59"),
                                ("2016-12-01 12:01:30", "2016-12-01 12:00:00"),
                                ("2016-12-01 23:40:00", "2016-12-02 00:20:00"),
                                ("2016-12-01 10:00:00", "2016-12-01 10:00:59")], "s string, e string")
    got = [r[0] for r in df.select(elapsed_minutes(strict_timestamp("s"),
                                                   strict_timestamp("e"))).collect()]
    assert got == [30, -1, 40, 0]


def test_project_positions_gives_nulls_for_short_lines(spark):
    from tallyloom.functions import project_positions, with_fields

    df = with_fields(spark.createDataFrame([("x,AAA,x,x,x,x,x,100",), ("x,BAD",)], "line string"))
    got = project_positions(df, {"symbol": 1, "volume": 7}).collect()
    assert [tuple(r) for r in got] == [("AAA", "100"), ("BAD", None)]
