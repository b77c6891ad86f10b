"""Landing checks and scans against brute-force Python readings of the same lines."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from daily_events.plans import jobs, landing_checks
from daily_events.schema import LANDING_COLUMNS, STANDARD_HEADER
from tests import plain_reading as ref


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def case(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    df = spark.read.parquet(os.path.join(tables_dir, "event_lines.parquet"))
    return tables_dir, [(r.file_path, r.line_no, r.line) for r in df.collect()]


def _by_file(rows):
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    return {f: sorted(ls) for f, ls in files.items()}


def _nan(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_header_drift(spark, case):
    tables_dir, rows = case
    want = []
    std = list(LANDING_COLUMNS)
    for f, ls in _by_file(rows).items():
        first = [line for n, line in ls if n == 1]
        if not first:
            continue
        header = ref.strip_cr(first[0])
        names = header.lower().split(",")
        present = [c for c in std if c in names]
        want.append((
            f, header, tuple(c for c in std if c not in names), tuple(c for c in names if c not in std),
            [c for c in names if c in std] == present, header == STANDARD_HEADER,
        ))
    got = [
        (r.file_path, r.header, tuple(r.missing_columns), tuple(r.extra_columns), r.same_order, r.exact_match)
        for r in landing_checks.header_drift_by_file(spark, tables_dir).collect()
    ]
    assert Counter(got) == Counter(want)
    assert any(not w[5] for w in want)


def test_malformed_lines(spark, case):
    tables_dir, rows = case
    want = []
    for f, ls in _by_file(rows).items():
        h = {n: len(ref.split_line(ref.strip_cr(line))) for n, line in ls if n == 1}.get(1)
        data = [ref.strip_cr(line) for n, line in ls if n > 1]
        blank = sum(1 for t in data if t == "")
        short = sum(1 for t in data if t != "" and h is not None and len(ref.split_line(t)) < h)
        long_ = sum(1 for t in data if h is not None and len(ref.split_line(t)) > h)
        want.append((f, len(data), blank, short, long_))
    got = [tuple(r) for r in landing_checks.malformed_lines_by_file(spark, tables_dir).collect()]
    assert Counter(got) == Counter(want)


def _infer(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"

    def all_match(p):
        return all(re.fullmatch(p, v) for v in vals)

    if all_match(r"[+-]?[0-9]+"):
        if all(-(2**31) <= int(v) < 2**31 for v in vals):
            return "int"
        if all(-(2**63) <= int(v) < 2**63 for v in vals):
            return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) or v == "NaN" for v in vals):
        return "double"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    if all_match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"):
        return "date"
    ts = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?"
    if all_match(ts):
        return "timestamp"
    return "string"


def test_csv_infer_schema(spark, case):
    tables_dir, rows = case
    want = []
    for f, ls in _by_file(rows).items():
        first = [line for n, line in ls if n == 1]
        if not first:
            continue
        names = ref.strip_cr(first[0]).split(",")
        records = [ref.split_line(ref.strip_cr(line)) for n, line in ls if n > 1 and ref.strip_cr(line) != ""]
        for i, name in enumerate(names):
            values = [ref.value(r[i], False) if i < len(r) else None for r in records]
            want.append((f, i + 1, name, _infer(values)))
    got = [tuple(r) for r in landing_checks.csv_infer_schema(spark, tables_dir).collect()]
    assert Counter(got) == Counter(want)


REASON_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "amount": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    "time": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?",
}


def _reason(fields, names):
    if len(fields) != len(names):
        return "field_count"

    def val(c):
        return ref.value(fields[names.index(c)], True) if c in names else None

    if val("event_type") is None:
        return "missing_event_type"
    eid = val("event_id")
    if eid is None or not re.fullmatch(REASON_PATTERNS["int"], eid):
        return "bad_event_id"
    amount = val("amount")
    if amount is not None and not (
        re.fullmatch(REASON_PATTERNS["amount"], amount.strip(" \t\n\r\f\v")) or amount.strip(" \t\n\r\f\v") == "NaN"
    ):
        return "bad_amount"
    t = val("event_time")
    if t is not None and not re.fullmatch(REASON_PATTERNS["time"], t):
        return "bad_event_time"
    return None


def test_declared_schema_rejects_other_headers(spark, case):
    tables_dir, rows = case
    accepted = {
        f for f, n, line in rows if n == 1 and ref.strip_cr(line).lower() == STANDARD_HEADER
    }
    want = [_nan(ref.typed(r)[:7] + (r[7],)) for r in ref.records(rows) if r[7] in accepted]
    got = jobs.declared_schema_extract(spark, tables_dir)
    assert Counter(_nan(tuple(r)) for r in got.collect()) == Counter(want)
    lines = spark.read.parquet(os.path.join(tables_dir, "event_lines.parquet"))
    rejected = {r.file_path for r in jobs.rejected_headers(lines).collect()}
    assert not rejected & accepted


def test_declared_schema_never_maps_by_position(spark):
    # Made-up lines: one file in the declared order, one with two columns swapped.
    from daily_events.schema import LINES_SCHEMA
    from daily_events.sources import landing

    lines = spark.createDataFrame(
        [
            ("d/events_2026_01_07.csv/part-00000-a-c000.csv", 1, STANDARD_HEADER.upper()),
            ("d/events_2026_01_07.csv/part-00000-a-c000.csv", 2, "1,2,view,3.5,2026-01-07 10:00:00,web,"),
            ("d/events_2026_01_07.csv/part-00001-b-c000.csv", 1, "user_id,event_id,event_type,amount,event_time,channel,props"),
            ("d/events_2026_01_07.csv/part-00001-b-c000.csv", 2, "2,1,view,3.5,2026-01-07 10:00:00,web,"),
        ],
        LINES_SCHEMA,
    )
    accepted = lines.join(jobs.accepted_headers(lines), "file_path", "left_semi")
    rows = landing.typed_records(accepted).collect()
    assert [(r.event_id, r.user_id) for r in rows] == [(1, 2)]
    assert [r.file_path for r in jobs.rejected_headers(lines).collect()] == [
        "d/events_2026_01_07.csv/part-00001-b-c000.csv"
    ]


def test_multi_date_scan(spark, case):
    tables_dir, rows = case
    want = []
    for r in ref.records(rows):
        m = re.search(r"/([^/]+)_([0-9]{4})_([0-9]{2})_([0-9]{2})\.csv/[^/]+$", r[7])
        day = dt.date(int(m.group(2)), int(m.group(3)), int(m.group(4)))
        if m.group(1) == "events" and dt.date(2026, 3, 18) <= day <= dt.date(2026, 3, 24):
            want.append(_nan(ref.typed(r)[:7] + (day,)))
    got = jobs.multi_date_scan(spark, tables_dir)
    assert Counter(_nan(tuple(r)) for r in got.collect()) == Counter(want)
    assert want


def test_history_and_landing_union_counts(spark, case):
    tables_dir, rows = case
    history = spark.read.parquet(os.path.join(tables_dir, "event_rows.parquet"))
    typed_landing = sum(1 for r in ref.records(rows) if r[2] is not None)
    out = jobs.history_and_landing_union(spark, tables_dir)
    by_source = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert by_source["history"] == history.where("event_type IS NOT NULL").count()
    assert by_source["landing"] == typed_landing


def test_quarantine_counts_by_file(spark, case):
    tables_dir, rows = case
    want = Counter()
    for f, ls in _by_file(rows).items():
        first = [line for n, line in ls if n == 1]
        if not first:
            continue
        names = ref.strip_cr(first[0]).lower().split(",")
        for n, line in ls:
            text = ref.strip_cr(line)
            if n > 1 and text != "":
                want[(f, _reason(ref.split_line(text), names))] += 1
    got = {(r.file_path, r.reason): r.records for r in landing_checks.quarantine_counts_by_file(spark, tables_dir).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scan", ["dated", "configured"])
def test_batch_scans_match_python(spark, case, scan):
    tables_dir, rows = case
    prefix = "data/raw/events_2026_03_21.csv/"
    want = Counter(r[:7] for r in ref.records([x for x in rows if x[0].startswith(prefix)]))
    fn = jobs.dated_batch_scan if scan == "dated" else jobs.configured_dataset_scan
    got = Counter(tuple(r) for r in fn(spark, tables_dir).collect())
    assert got == want and want
