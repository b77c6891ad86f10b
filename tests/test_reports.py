"""History reports against the same results stated in SQL and run by DuckDB."""

from __future__ import annotations

import pytest

from daily_events.plans import landing_checks, quality, reports
from tests.sql_compare import assert_same_rows, duck


ZONE_SENSITIVE = [
    (reports.derive_event_date, reports.DERIVE_EVENT_DATE_SQL),
    (reports.hourly_event_counts, reports.HOURLY_EVENT_COUNTS_SQL),
    (reports.out_of_window_events, reports.OUT_OF_WINDOW_EVENTS_SQL),
    (reports.late_event_matrix, reports.LATE_EVENT_MATRIX_SQL),
    (landing_checks.arrival_latency, landing_checks.ARRIVAL_LATENCY_SQL),
]


@pytest.mark.parametrize("fn,sql", ZONE_SENSITIVE, ids=[f.__name__ for f, _ in ZONE_SENSITIVE])
def test_same_answer_in_another_zone_without_ansi(spark, tables, fn, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(fn(spark, tables), duck(tables), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.sql.ansi.enabled")
