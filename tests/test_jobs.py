"""The daily jobs: names, views, failures, and the enriched result of a batch."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from daily_events.plans import jobs
from tests import plain_reading as ref
from tests.plans import plan_text


def _nan(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_extract_transform_matches_python(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "event_lines.parquet"))
    rows = [(r.file_path, r.line_no, r.line) for r in lines.collect()]
    prefix = "data/raw/events_2026_03_21.csv/"
    want = []
    for rec in ref.records([r for r in rows if r[0].startswith(prefix)]):
        eid, uid, etype, amount, etime, *_ = ref.typed(rec)
        if etype is not None:
            day = etime.date() if etime else None
            want.append(_nan((eid, uid, etype, amount, etime, day, ref.tier(amount))))
    got = jobs.extract_transform_query(spark, tables)
    assert Counter(_nan(tuple(r)) for r in got.collect()) == Counter(want)
    assert len(want) > 0
    # Both views are published and the raw view keeps every record.
    assert spark.catalog.tableExists("events_2026_03_21")
    assert spark.table("events_transformed_2026_03_21").count() == len(want)
    assert spark.table("events_2026_03_21").count() >= len(want)


def test_run_daily_job_rejects_before_reading(spark):
    with pytest.raises(ValueError, match="unknown job"):
        jobs.run_daily_job(spark, None, None, "events", "2026-03-21", job="load")
    with pytest.raises(ValueError):
        jobs.run_daily_job(spark, None, None, "events", "2026-02-30")
    with pytest.raises(ValueError):
        jobs.run_daily_job(spark, None, None, "Bad-Name", "2026-03-21")


def test_run_daily_job_dispatch(spark, tables):
    both = jobs.run_daily_job_query(spark, tables)
    again = jobs.run_daily_job_query(spark, tables, job="transform")
    assert Counter(map(_nan, both.collect())) == Counter(map(_nan, again.collect()))
    raw = jobs.run_daily_job_query(spark, tables, job="extract")
    assert raw.columns == ["event_id", "user_id", "event_type", "amount", "event_time", "channel", "props"]


def test_extract_failures(spark, tables):
    with pytest.raises(KeyError):
        jobs.extract_query(spark, tables, dataset="web_events", profile="local")
    with pytest.raises(KeyError):
        jobs.extract_query(spark, tables, profile="nowhere")
    with pytest.raises(FileNotFoundError, match="PATH_NOT_FOUND"):
        jobs.extract_query(spark, tables, process_date="2026-01-01")
    with pytest.raises(FileNotFoundError):
        jobs.dated_batch_scan(spark, tables, root="no/such/dir")


def test_dashes_and_underscores_read_the_same_batch(spark, tables):
    a = jobs.dated_batch_scan(spark, tables, process_date="2026-03-21")
    b = jobs.dated_batch_scan(spark, tables, process_date="2026_03_21")
    assert Counter(a.collect()) == Counter(b.collect())


def test_configured_profiles_read_only_their_directory(spark, tables):
    hosted = jobs.configured_dataset_scan(spark, tables, profile="hosted", process_date="2026-03-19")
    assert hosted.count() > 0
    with pytest.raises(FileNotFoundError):
        jobs.configured_dataset_scan(spark, tables, process_date="2026-03-19")


def test_transformed_view_keeps_raw_view(spark, tables):
    enriched = jobs.publish_transformed_view(spark, tables)
    raw = spark.table("events_2026_03_10")
    assert raw.count() >= enriched.count()
    assert raw.where(F.col("event_type").isNull()).count() == raw.count() - enriched.count()


# Made-up batch for the test: the boundary amounts, blanks and NULLs of a day.
GOLDEN = """event_id,user_id,event_type,amount,event_time,channel
1,10,purchase,1000,2026-01-07 00:00:00,web
2,10,purchase,999.99,2026-01-07 23:59:59.999999,web
3,11,purchase,500,2026-01-07 12:00:00,app
4,11,click,499.99,2026-01-07 12:00:01,app
5,12,refund,-1500,2026-01-07 13:00:00,web
6,12,view,,2026-01-07 14:00:00,web
7,13,,2500,2026-01-07 15:00:00,app
8,13,"",2500,2026-01-07 15:00:01,app
9,14," ",0,2026-01-07 16:00:00,web
10,14,NULL,750,2026-01-07 17:00:00,web
11,,signup,20,,app
12,15,purchase,1200,2026-01-06 23:10:00,web
12,15,purchase,1200,2026-01-06 23:10:00,web
13,16,"add,cart",NaN,2026-01-07 18:00:00,app
"""


def test_transform_plan_is_narrow_and_pruned(spark, tables):
    out = jobs.transform_query(spark, tables)
    plan = plan_text(out)
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert "IsNotNull(event_type)" in plan.split("PushedFilters:")[1].split("\n")[0]
    assert "props" not in plan.split("ReadSchema:")[1].split("\n")[0]


def _batch(tmp_path, body, name="events_2026_01_07.csv"):
    (tmp_path / name).write_text(body)
    return str(tmp_path / name)


def test_extract_plan_broadcasts_headers_and_pushes_the_batch_prefix(spark, tables):
    out = jobs.extract_query(spark, tables)
    plan = plan_text(out)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    pushed = re.findall(r"PushedFilters: (.*)", plan)
    assert len(pushed) == 2
    assert all("StringStartsWith(file_path,data/raw/events_2026_03_21.csv/)" in p for p in pushed)
