"""Refreshed totals against SQL, against totals computed afresh, and after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from daily_events.plans import totals
from tests.sql_compare import assert_same_rows, duck


def figures(df):
    return sorted(((str(r.event_date), r.amount_category, r.events, round(r.amount or 0, 4)) for r in df.collect()))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = totals.daily_totals_refresh(spark, tables_dir)
    assert assert_same_rows(got, duck(tables_dir), totals.DAILY_TOTALS_REFRESH_SQL, digits=3) > 0


def test_delivery_without_typed_events_replaces_all(spark, tmp_path):
    day = dt.datetime(2026, 3, 1)
    schema = "event_type string, amount double, event_time timestamp_ntz, loaded_at timestamp_ntz"
    first = spark.createDataFrame([("a", float("nan"), day, day), ("a", None, None, day)], schema)
    second = spark.createDataFrame([(None, 5.0, day, day + dt.timedelta(1))], schema)
    first, second = (d.selectExpr("*", "'events' dataset", "DATE'2026-03-01' batch_date") for d in (first, second))
    table = str(tmp_path / "totals")
    assert totals.refresh_totals(spark, first, table).count() == 2
    got = totals.refresh_totals(spark, first.unionByName(second), table).orderBy(F.desc("event_date")).collect()
    assert [tuple(r) for r in got] == [(day.date(), "HIGH", 1, 0, None, None), (None, "LOW", 1, 0, None, None)]
    assert totals.stored_totals(spark, table).count() == 0
    assert totals.refresh_totals(spark, first.unionByName(second), table).count() == 0
