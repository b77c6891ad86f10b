"""Visits against the same result in SQL, and at the edges of the pause."""

from __future__ import annotations

import datetime as dt

import pytest

from daily_events.plans.sessions import USER_SESSIONS_SQL, sessions, user_sessions
from tests.sql_compare import assert_same_rows, duck


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert assert_same_rows(user_sessions(spark, tables_dir), duck(tables_dir), USER_SESSIONS_SQL) > 0


def test_pause_and_midnight(spark):
    at = lambda *t: dt.datetime(2026, 3, *t)
    rows = [
        (1, 10, "a", at(1, 23, 0)), (1, 11, "a", at(1, 23, 30)), (1, 11, "a", at(1, 23, 55)),
        (1, None, "a", at(2, 0, 10)), (1, 12, "a", at(2, 0, 40, 0, 1)), (1, 13, None, at(2, 3)), (None, 14, "a", at(2, 3)),
    ]
    events = spark.createDataFrame(rows, "user_id long, event_id long, event_type string, event_time timestamp_ntz")
    got = sorted(tuple(r) for r in sessions(events).collect())
    assert got == [(1, at(1, 23, 0), at(2, 0, 10), 2), (1, at(2, 0, 40, 0, 1), at(2, 0, 40, 0, 1), 1)]
