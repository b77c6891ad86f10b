"""Time helpers give the same wall-clock answers in every session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daily_events.functions.times import as_instant, as_wall_clock, hour_start, wall_micros

TIMES = [
    dt.datetime(1970, 1, 1, 0, 0),
    dt.datetime(2026, 3, 9, 23, 59, 59, 999999),
    dt.datetime(2026, 3, 29, 2, 30, 0, 500000),  # inside a daylight-saving gap in Europe
    dt.datetime(1969, 12, 31, 23, 0, 1),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "Europe/Berlin", "America/St_Johns"])
def test_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TIMES], "t timestamp_ntz")
        rows = df.select(
            "t",
            hour_start(F.col("t")).alias("h"),
            wall_micros(F.col("t")).alias("m"),
            as_wall_clock(as_instant(F.col("t"))).alias("back"),
        ).collect()
        for r in rows:
            assert r.h == r.t.replace(minute=0, second=0, microsecond=0)
            assert r.m == (r.t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
            assert r.back == r.t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
