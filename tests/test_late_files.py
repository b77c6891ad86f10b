"""Files, headers and lines that arrive late or in parts."""

import datetime as dt
import os

import pytest

from daily_events.functions.keys import version_digest

HEADER = "event_id,user_id,event_type,amount,event_time,channel,props"
LINES = "file_path string, line_no long, line string"


def path(day: int, part: int = 0) -> str:
    return f"data/raw/events_2026_03_{day}.csv/part-{part:05d}-a-c000.csv"


def file_lines(file: str, rows: int) -> list[tuple]:
    body = [f"{k},1,click,5.0,2026-03-20 10:00:00,web," for k in range(rows)]
    return [(file, n + 1, line) for n, line in enumerate([HEADER, *body])]


def arrivals(spark, files):
    rows = [(f, 10, dt.datetime(2026, 3, 25, 1)) for f in files]
    return spark.createDataFrame(rows, "file_path string, size_bytes long, arrived_at timestamp_ntz")


def test_versions_one_microsecond_apart_differ(spark):
    times = [dt.datetime(2026, 3, 20, 1, 2, 3, 500001), dt.datetime(2026, 3, 20, 1, 2, 3, 500002)]
    df = spark.createDataFrame([(t,) for t in times], "event_time timestamp_ntz")
    assert df.select(version_digest(df, ["event_time"]).alias("v")).distinct().count() == 2
