"""Time helpers give the same instants and days whatever the session zone is."""

import datetime as dt

from pyspark.sql import functions as F

from seqwatch.functions.time import parse_utc_seconds, utc_day, utc_hour, with_event_time


def test_parse_and_truncate(spark):
    df = spark.createDataFrame(
        [("2025-03-19 23:59:58",), ("2025-02-30 00:00:00",), ("2025-03-19 23:59:58 ",), (None,)], "s string"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        rows = df.select(
            F.unix_micros(parse_utc_seconds(F.col("s"))).alias("t"),
            utc_day(parse_utc_seconds(F.col("s"))).alias("d"),
            F.unix_micros(utc_hour(parse_utc_seconds(F.col("s")))).alias("h"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expect = dt.datetime(2025, 3, 19, 23, 59, 58, tzinfo=dt.timezone.utc)
    assert rows[0].t == int(expect.timestamp()) * 1_000_000
    assert rows[0].d == dt.date(2025, 3, 19)
    assert rows[0].h == int(expect.replace(minute=0, second=0).timestamp()) * 1_000_000
    assert [r.t for r in rows[1:]] == [None, None, None]


def test_with_event_time_zone(spark):
    df = spark.createDataFrame([("2024-01-01 08:00:00",), ("junk",)], "s string")
    out = with_event_time(df, "s", zone="Asia/Shanghai").select(F.unix_micros("event_time").alias("t")).collect()
    assert out[0].t == int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert out[1].t is None
