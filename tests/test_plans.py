"""Plans of the history reports: map-side combining, pruned scans, no Python."""

from __future__ import annotations

import re

import pytest

from daily_events.plans import landing_checks, quality, reports
from daily_events.sources.tables import event_lines
from tests.plans import plan_text

AGGREGATING = [
    reports.tier_counts_by_batch,
    reports.event_type_daily_summary,
    reports.user_daily_spend,
    reports.heavy_users_by_event_count,
    reports.hourly_event_counts,
    reports.first_seen_users_by_day,
    quality.batch_quality_profile,
    quality.duplicate_event_ids,
]


@pytest.mark.parametrize("fn", AGGREGATING, ids=[f.__name__ for f in AGGREGATING])
def test_combines_before_shuffling(spark, tables, fn):
    plan = plan_text(fn(spark, tables))
    assert re.search(r"partial_(count|sum|min|max)", plan), "no map-side partial aggregate"
    assert "EvalPython" not in plan


@pytest.mark.parametrize(
    "fn,unused",
    [
        (reports.tier_counts_by_batch, "props"),
        (reports.heavy_users_by_event_count, "event_type"),
        (reports.hourly_event_counts, "props"),
    ],
)
def test_scans_read_only_used_columns(spark, tables, fn, unused):
    plan = plan_text(fn(spark, tables))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas and all(unused not in s for s in schemas)


def test_top_users_is_a_top_k_not_a_sort(spark, tables):
    plan = plan_text(reports.top_users_by_amount(spark, tables))
    assert "TakeOrderedAndProject" in plan


def test_validation_sends_headers_to_the_lines(spark, tables):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    # Far below the size of the landing text, above that of its headers.
    spark.conf.set(limit, "50000")
    try:
        plan = plan_text(landing_checks.validate_records(event_lines(spark, tables)))
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
