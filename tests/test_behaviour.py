"""Funnel against a plain search over each user's events; retention against SQL."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

import pytest

from daily_events.plans import behaviour
from tests.sql_compare import assert_same_rows, duck

WEEK = dt.timedelta(days=7)


def plain_funnel(rows, steps, window):
    """Users per day and step, by following every first step on its own."""
    events, reached = defaultdict(set), defaultdict(set)
    for user, kind, time in rows:
        if user is not None and kind is not None and time is not None:
            events[user].add((time, unicodedata.normalize("NFKC", kind).strip().lower()))
    for user, found in events.items():
        ordered = sorted(e for e in found if e[1] in steps)
        for i, (start, kind) in enumerate(ordered):
            if kind != steps[0]:
                continue
            reached[start.date(), 1].add(user)
            step, last = 1, start
            for time, kind in ordered[i:]:
                if time - start > window or step == len(steps):
                    break
                if kind == steps[step] and time > last:
                    step, last = step + 1, time
                    reached[start.date(), step].add(user)
    days = {d for d, _ in reached}
    return sorted((d, k, s, len(reached[d, k])) for d in days for k, s in enumerate(steps, 1))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_funnel_matches_plain_search(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables_dir}/event_rows.parquet").select("user_id", "event_type", "event_time").distinct()
    want = plain_funnel([tuple(r) for r in rows.collect()], behaviour.STEPS, WEEK)
    got = sorted(tuple(r) for r in behaviour.purchase_funnel_by_day(spark, tables_dir).collect())
    assert got == want and max(r[3] for r in got if r[1] == 2) > 0


def test_funnel_edges(spark):
    at = lambda *t: dt.datetime(2026, 3, *t)
    rows = [
        # Both days of a view reach the cart; only the second is near enough to the purchase.
        (1, " View", at(1, 9)), (1, "view", at(2, 9)), (1, "ADD_TO_CART", at(3, 9)), (1, "purchase", at(9, 9)),
        # Equal times are no order.
        (2, "view", at(1, 9)), (2, "add_to_cart", at(1, 9)),
        # Steps in the wrong order, and one microsecond too late.
        (3, "purchase", at(1, 8)), (3, "view", at(1, 9)), (3, "add_to_cart", at(8, 9, 0, 0, 1)),
        (None, "view", at(5, 9)), (4, None, at(5, 9)), (4, "view", None),
    ]
    events = spark.createDataFrame(rows, "user_id long, event_type string, event_time timestamp_ntz")
    got = sorted(tuple(r) for r in behaviour.funnel(events).collect())
    assert [r[3] for r in got] == [3, 1, 0, 1, 1, 1] and got == plain_funnel(rows, behaviour.STEPS, WEEK)
    twice = ("view", "view")
    assert sorted(tuple(r) for r in behaviour.funnel(events, twice).collect()) == plain_funnel(rows, twice, WEEK)
    assert [r.users for r in behaviour.funnel(events, ["view"]).orderBy("event_date").collect()] == [3, 1]
    assert behaviour.funnel(events.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_retention_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = behaviour.user_retention_by_week(spark, tables_dir)
    assert assert_same_rows(got, duck(tables_dir), behaviour.USER_RETENTION_BY_WEEK_SQL) > 5


def test_weeks_start_on_monday(spark):
    rows = [(1, dt.datetime(2026, 3, 1, 23, 59)), (1, dt.datetime(2026, 3, 2)), (2, dt.datetime(2026, 3, 8, 12))]
    events = spark.createDataFrame(rows, "user_id long, event_time timestamp_ntz").selectExpr("*", "'view' event_type")
    got = sorted(tuple(r) for r in behaviour.retention(events).collect())
    first, second = dt.date(2026, 2, 23), dt.date(2026, 3, 2)
    assert got == [(first, 0, 1, 1, 1.0), (first, 1, 1, 1, 1.0), (second, 0, 1, 1, 1.0)]
