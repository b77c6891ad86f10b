"""Properties of the transform and the landing parser on generated input."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daily_events.functions.tiers import amount_tier
from daily_events.operators.enrich import enrich_events
from daily_events.schema import LANDING_COLUMNS, LINES_SCHEMA
from daily_events.sources import landing

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.one_of(
    st.none(),
    st.sampled_from([0.0, 499.99, 500.0, 999.99, 1000.0, -1500.0, math.inf, -math.inf, math.nan]),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
)


@SETTINGS
@given(st.lists(amounts, min_size=20, max_size=200))
def test_tier_never_falls_as_amount_rises(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    rows = df.select("amount", amount_tier("amount").alias("t")).collect()
    rank = {"LOW": 0, "MEDIUM": 1, "HIGH": 2}
    known = sorted(
        (r.amount, rank[r.t]) for r in rows if r.amount is not None and not math.isnan(r.amount)
    )
    assert all(a[1] <= b[1] for a, b in zip(known, known[1:]))
    assert all(rank[r.t] == 2 for r in rows if r.amount is not None and math.isnan(r.amount))
    assert all(r.t == "LOW" for r in rows if r.amount is None)


event_types = st.one_of(st.none(), st.sampled_from(["", " ", "NULL", "n/a", "view", "Ｖｉｅｗ"]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), event_types, amounts), min_size=1, max_size=150))
def test_transform_keeps_typed_rows_and_is_stable(spark, rows):
    df = spark.createDataFrame(
        [(i, u, t, a, None) for i, (u, t, a) in enumerate(rows)],
        "event_id long, user_id long, event_type string, amount double, event_time timestamp_ntz",
    )
    once = enrich_events(df)
    assert once.count() == sum(1 for _, t, _ in rows if t is not None)
    twice = enrich_events(once)
    shuffled = enrich_events(df.repartition(7))

    def key(d):
        return sorted((r.event_id, r.amount_category) for r in d.collect())

    assert key(once) == key(twice) == key(shuffled)


# Field text with the characters that make CSV hard.  A backslash is left out:
# inside quotes only a backslash before a quote is an escape, so a value ending
# in a backslash has no written form in this dialect.
field_text = st.text(alphabet=st.sampled_from(list('ab ,"\t{}:x1')), max_size=12)


def _quote(v: str | None) -> str:
    if v is None:
        return ""
    return '"' + v.replace('"', '\\"') + '"'


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), field_text), min_size=7, max_size=7), min_size=1, max_size=60))
def test_quoted_records_round_trip(spark, records):
    # Lines written with every value quoted and quotes escaped by a backslash,
    # under a header in reverse column order.
    header = ",".join(reversed(LANDING_COLUMNS))
    path = "t/events_2026_01_07.csv/part-00000-r-c000.csv"
    lines = [(path, 1, header)] + [
        (path, i + 2, ",".join(_quote(v) for v in reversed(rec))) for i, rec in enumerate(records)
    ]
    got = landing.records(spark.createDataFrame(lines, LINES_SCHEMA), keep=("line_no",))
    parsed = {r.line_no: tuple(r)[:7] for r in got.collect()}
    # An empty value reads as NULL, like a missing one.
    want = {i + 2: tuple(None if v in (None, "") else v for v in rec) for i, rec in enumerate(records)}
    assert parsed == want
