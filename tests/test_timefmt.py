"""Event-time parsing, UTC text and bucket paths, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidecount.functions.timefmt import (
    bucket_path,
    iso_event_micros,
    iso_utc_from_micros,
    micros_to_seconds,
    to_seconds_by_unit,
)

CASES = [
    ("2025-06-03T14:07:55.123Z", 1748959675, "2025-06-03T14:07:55.123Z"),
    ("2025-06-03T14:07:55Z", 1748959675, "2025-06-03T14:07:55.000Z"),
    ("2025-06-03T4:7:5Z", 1748923625, "2025-06-03T04:07:05.000Z"),
    ("2025-06-03T16:07:55.123+02:00", 1748959675, "2025-06-03T14:07:55.123Z"),
    ("2025-06-03T14:07:55.5-01:30", 1748965075, "2025-06-03T15:37:55.500Z"),
    ("2025-06-31T10:00:00Z", None, None),
    ("2025-06-03T25:00:00Z", None, None),
    ("2025-06-03T10:00:60Z", None, None),
    (" 2025-06-04T10:00:00Z", None, None),
    ("2025-03-09T02:30:00Z", 1741487400, "2025-03-09T02:30:00.000Z"),
    ("2025-06-03 14:07:55", None, None),
    ("03/06/2025 14:07", None, None),
    ("1748959675", None, None),
    ("n/a", None, None),
    ("", None, None),
    (None, None, None),
]


def test_parse_strict_iso(spark):
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, s string")
        m = iso_event_micros(F.col("s"))
        got = {r.i: (r.t, r.dt) for r in df.select("i", micros_to_seconds(m).alias("t"), iso_utc_from_micros(m).alias("dt")).collect()}
        assert got == {i: (c[1], c[2]) for i, c in enumerate(CASES)}, zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hourly_buckets_of_the_archive_fixture(spark):
    rows = [(1493258345,), (1493254865,), (1493258465,), (1493261945,)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    got = [r.b for r in spark.createDataFrame(rows, "t bigint").select(bucket_path("t", "yyyy/MM/dd/HH").alias("b")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2017/04/27/01", "2017/04/27/01", "2017/04/27/02", "2017/04/27/02"]


def test_pattern_keeps_other_letters_literal(spark):
    df = spark.createDataFrame([(1493258345,)], "t bigint")
    got = df.select(bucket_path("t", "at yyyyMMdd T HH:mm/", base="base/").alias("b")).first().b
    assert got == "base/at 20170427 T 01:59/"
    assert df.select(bucket_path("t", "yyyy-MM-dd--HH").alias("b")).first().b == "2017-04-27--01"


def test_units(spark):
    df = spark.createDataFrame([(1500, "ms"), (-1500, "ms"), (7, "s")], "t bigint, u string")
    assert [r.s for r in df.select(to_seconds_by_unit("t", "u").alias("s")).collect()] == [1, -2, 7]
