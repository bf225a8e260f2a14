import datetime as dt

import pytest
from pyspark.sql import functions as F

from sleighstream.functions.geo import haversine_km
from sleighstream.functions.numeric import half_up
from sleighstream.functions.text import bucketize, with_unit
from sleighstream.functions.timecols import parse_event_time, to_micros, trailing


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-12-24T10:00:00.123456", dt.datetime(2026, 12, 24, 10, 0, 0, 123456)),
        ("2026-12-24T10:00:00", dt.datetime(2026, 12, 24, 10, 0, 0)),
        ("2026-12-24T10:00:00.5", dt.datetime(2026, 12, 24, 10, 0, 0, 500000)),
        ("not-a-time", None),
        ("", None),
        ("24-12-2026T10:00:00", None),
        ("2026-12-24T25:00:00", None),
        ("2026-13-24T10:00:00", None),
        ("2026-02-30T10:00:00", None),
        ("2026-12-24 10:00:00", None),
        ("2026-12-24T10:00:00.1234567", None),
        ("2026-12-24T10:00:00Z", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.unix_micros(parse_event_time("t")).alias("m")).first()["m"]
    assert got == (None if expected is None else to_micros(expected))


def test_half_up_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(4.005,), (45.125,), (1.0049,), (None,), (2.5,)], "x double")
    got = [r[0] for r in df.select(half_up("x", 2)).collect()]
    assert got == [4.01, 45.13, 1.0, None, 2.5]
    assert df.select(half_up("x", 0)).collect()[4][0] == 3.0


def test_with_unit_prints_plain_decimals(spark):
    df = spark.createDataFrame([(123456.7,), (85.25,), (52431000.0,), (None,)], "x double")
    got = [r[0] for r in df.select(with_unit(F.col("x"), 0, " km")).collect()]
    assert got == ["123457.0 km", "85.0 km", "52431000.0 km", None]
    got1 = [r[0] for r in df.select(with_unit(F.col("x"), 1, "%")).collect()]
    assert got1[1] == "85.3%"


def test_bucketize_edges_and_null(spark):
    labels = ["a", "b", "c", "d", "e", "f"]
    df = spark.createDataFrame([(v,) for v in [29, 30, 45, 60, 90, 120, None]], "v int")
    got = [r[0] for r in df.select(bucketize(F.col("v"), [30, 45, 60, 90, 120], labels)).collect()]
    assert got == ["a", "b", "c", "d", "e", "f", "f"]


@pytest.mark.parametrize(
    "a,b,km",
    [
        ((0.0, 0.0), (0.0, 1.0), 111.19),
        ((0.0, 0.0), (90.0, 0.0), 10007.54),
        ((0.0, 0.0), (0.0, 180.0), 20015.09),
        ((0.0, 179.5), (0.0, -179.5), 111.19),
        ((40.7128, -74.0060), (51.5074, -0.1278), 5570.22),
    ],
)
def test_haversine_examples(spark, a, b, km):
    df = spark.createDataFrame([(*a, *b)], "a double, b double, c double, d double")
    got = df.select(F.round(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")), 2)).first()[0]
    assert got == km


def test_haversine_null_coordinate_is_null(spark):
    df = spark.createDataFrame([(0.0, None, 1.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] is None


def test_trailing_bound_is_inclusive_without_upper_bound(spark):
    base = dt.datetime(2026, 12, 24, 10, 0, 0)
    rows = [(base - dt.timedelta(hours=1),), (base - dt.timedelta(hours=1, microseconds=1),), (base + dt.timedelta(minutes=5),)]
    df = spark.createDataFrame(
        [(to_micros(r[0]),) for r in rows], "m long"
    ).select(F.timestamp_micros("m").alias("delivery_timestamp"))
    kept = trailing(df, "1 hour", base).count()
    assert kept == 2
