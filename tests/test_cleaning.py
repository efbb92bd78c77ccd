"""Edge cases of the column expressions, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import cleaning as C


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_to_int(spark, ansi):
    assert one_column(spark, ["12", "12.0", "-12.7", "n/a", "", None, " 7 ", "1e2", "99999999999"],
                      C.text_to_int) == [12, 12, -12, None, None, None, 7, None, None]


def test_text_to_double(spark, ansi):
    assert one_column(spark, ["12.5", "NA", "", None, "-3", "NaN"], C.text_to_double) == [12.5, None, None, None, -3.0, None]


def test_status_flags(spark, ansi):
    cancelled = one_column(spark, ["Not Cancelled", "Cancelled", "Not Cancelled ", None],
                           lambda c: C.differs_flag(c, "Not Cancelled"))
    diverted = one_column(spark, ["Diverted", "diverted", None], lambda c: C.equals_flag(c, "Diverted"))
    assert cancelled == [False, True, True, False]
    assert diverted == [True, False, False]


def test_durations(spark, ansi):
    got = one_column(spark, ["01:30", "25:00", "01:30:45", "-01:30", "90", "-", "a:b", None], C.duration_to_minutes)
    assert got == [90.0, 1500.0, 90.0, -30.0, 0.0, 0.0, 0.0, 0.0]


def test_clock_on_date(spark, ansi):
    df = spark.createDataFrame([(c,) for c in [" 08:30 ", "-", "", None, "24:00", "9:05", "09:05:00", "23:30", "01:10"]],
                               "c string")
    got = [r[0] for r in df.select(C.date_at_clock(F.lit(dt.date(2023, 1, 15)), F.col("c"))).collect()]
    day = dt.datetime(2023, 1, 15)
    assert got == [day.replace(hour=8, minute=30), None, None, None, None, None, None,
                   day.replace(hour=23, minute=30), day.replace(hour=1, minute=10)]


def test_parse_date(spark, ansi):
    got = one_column(spark, ["2023-01-15", "2023/01/15", "2023-02-30", "2023-1-5", None], C.parse_date)
    assert got == [dt.date(2023, 1, 15), None, None, None, None]


def test_month_start(spark, ansi):
    df = spark.createDataFrame([(2023, 1), (2023, 13), (2023, None), (None, 5), (2023, 0)], "y int, m int")
    got = [r[0] for r in df.select(C.month_start("y", "m")).collect()]
    assert got == [dt.date(2023, 1, 1), None, dt.date(2023, 1, 1), None, None]


def test_clean_reading(spark, ansi):
    good = one_column(spark, ["29.92", "-5", ".5", "T"], C.clean_reading)
    assert good == pytest.approx([29.92, -5.0, 0.5, 0.001], rel=1e-6)
    bad = one_column(spark, ["72s", "Ts", "VRB", "+5", " 5", "1-2", "-", None, "*", "M"], C.clean_reading)
    assert bad == [None] * 10


def test_weather_condition(spark, ansi):
    got = one_column(spark, ["TSRA", "-SN BR", "FZFG", "BR", "TS", "HZ", "ra", None], C.weather_condition)
    assert got == [1, 2, 3, 4, 5, 0, 0, 0]


def test_local_datetime(spark, ansi):
    got = one_column(spark, ["2023-01-15 08:30:00", "2023-01-15T08:30:00", "TBD", "", "2023-01-15 08:30"],
                     C.parse_local_datetime)
    assert got == [dt.datetime(2023, 1, 15, 8, 30), dt.datetime(2023, 1, 15, 8, 30), None, None, None]


def test_epoch_seconds_are_utc(spark):
    got = spark.range(1).select(F.timestamp_seconds(F.lit(1700000000))).collect()[0][0]
    assert got == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_safe_ratio(spark, ansi):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (1.0, None), (1.0, 4.0)], "a double, b double")
    assert [r[0] for r in df.select(C.safe_ratio("a", "b")).collect()] == [None, None, None, 0.25]
