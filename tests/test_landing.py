"""The landing CSV parser against a plain-Python reading and hand-built odd lines."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from daily_events.schema import LINES_SCHEMA
from daily_events.sources import landing
from tests import plain_reading as ref
from tests.plans import plan_text


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _lines(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "event_lines.parquet"))
    return df, [(r.file_path, r.line_no, r.line) for r in df.collect()]


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
@pytest.mark.parametrize("doubled", [False, True])
def test_records_match_python_reading(spark, request, which, doubled):
    df, rows = _lines(spark, request.getfixturevalue(which))
    got = Counter(tuple(r) for r in landing.records(df, doubled_quotes=doubled).collect())
    want = Counter(ref.records(rows, doubled_quotes=doubled))
    assert got == want
    assert sum(got.values()) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_typed_records_match_python_reading(spark, request, which):
    df, rows = _lines(spark, request.getfixturevalue(which))
    got = Counter(_norm(tuple(r)) for r in landing.typed_records(df).collect())
    want = Counter(_norm(ref.typed(r)) for r in ref.records(rows))
    assert got == want


# Made-up landing lines for the test, one file per case of odd input.
ODD_FILES = {
    "d/events_2026_01_07.csv/part-00000-a-c000.csv": [
        "event_id,user_id,event_type,amount,event_time,channel,props",
        '1,10,"add,cart",1000,2026-01-07 00:00:00,web,"{\\"a\\":\\"x,y\\"}"',
        '2,10,"",999.99,2026-01-07 23:59:59.999999,web,',
        "3,11,,500,2026-01-07T12:00:00,app",
        "4,11, ,abc,01/07/2026 10:00,app,,extra,fields",
        "",
        "5,12,NULL, 12.5 ,2026-01-07 23:30:00-05:00,web,x\r",
        "### export interrupted at row 6 ###",
        '6,13,"say ""hi""",NaN,2026-01-07 10:00:00Z,web,"{""k"":""v""}"',
    ],
    "d/events_2026_01_08.csv/part-00000-b-c000.csv": [
        "USER_ID,Event_ID,event_time,Event_Type,amount,channel",
        "20,7,2026-01-08 01:02:03.5,view,-3,WEB",
        "### export interrupted at row 2 ###",
    ],
    "d/events_2026_01_09.csv/part-00000-c-c000.csv": [
        "event_id,user_id,event_type,amount,event_time,channel,props,session_id",
    ],
}


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [(f, i + 1, line) for f, ls in ODD_FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_odd_lines_text(odd_lines):
    def key(r):
        return r.file_path.split("/")[1], r.event_id

    got = {key(r): r for r in landing.records(odd_lines, markers_in_event_id=True).collect()}
    jan7, jan8 = "events_2026_01_07.csv", "events_2026_01_08.csv"
    first = got[(jan7, "1")]
    assert first.event_type == "add,cart"
    assert first.props == '{"a":"x,y"}'
    assert got[(jan7, "2")].event_type is None  # quoted empty is NULL
    assert got[(jan7, "2")].props is None
    assert got[(jan7, "3")].event_type is None and got[(jan7, "3")].props is None  # short row
    assert got[(jan7, "4")].event_type == " "  # a blank is a value
    assert got[(jan7, "4")].props is None  # surplus fields dropped
    assert got[(jan7, "5")].props == "x"  # trailing CR removed
    marker = got[(jan7, "### export interrupted at row 6 ###")]
    assert marker.user_id is None and marker.event_type is None
    moved = got[(jan8, "7")]
    assert (moved.user_id, moved.event_type, moved.event_time) == ("20", "view", "2026-01-08 01:02:03.5")
    assert moved.props is None  # column missing from that header
    late_marker = got[(jan8, "### export interrupted at row 2 ###")]
    assert late_marker.user_id is None  # a marker goes to event_id whatever the header
    assert len(got) == 9  # blank line and header-only file add nothing


def test_odd_lines_typed(odd_lines):
    rows = {r.event_id: r for r in landing.typed_records(odd_lines).collect() if r.event_id}
    assert rows[1].amount == 1000.0 and rows[1].event_time == dt.datetime(2026, 1, 7)
    assert rows[3].event_time == dt.datetime(2026, 1, 7, 12)
    assert rows[4].amount is None and rows[4].event_time is None
    assert rows[5].amount == 12.5  # blanks around a number are ignored
    assert rows[5].event_time == dt.datetime(2026, 1, 8, 4, 30)  # offset applied
    assert math.isnan(rows[6].amount)
    assert rows[7].amount == -3.0 and rows[7].event_time == dt.datetime(2026, 1, 8, 1, 2, 3, 500000)


def test_doubled_quotes_only_when_asked(odd_lines):
    strict = {r.event_id: r for r in landing.records(odd_lines).collect()}
    tolerant = {r.event_id: r for r in landing.records(odd_lines, doubled_quotes=True).collect()}
    assert tolerant["6"].event_type == 'say "hi"'
    assert tolerant["6"].props == '{"k":"v"}'
    assert strict["6"].event_type == 'say ""hi""'


def test_path_parts(spark):
    df = spark.createDataFrame(
        [("/x/y/app_events_2026_03_21.csv/part-00012-tok-c000.csv",), ("junk",)], "file_path string"
    )
    b = landing.batch_of_path("file_path")
    rows = df.select(*[c.alias(k) for k, c in b.items()]).collect()
    assert tuple(rows[0]) == ("/x/y", "app_events", dt.date(2026, 3, 21), "00012")
    assert tuple(rows[1]) == (None, None, None, None)


def test_lines_from_files(spark, tmp_path):
    folder = tmp_path / "events_2026_01_07.csv"
    folder.mkdir()
    (folder / "part-00000-a-c000.csv").write_text("event_id,event_type\n1,view\r\n\n2,click\n")
    (folder / "part-00001-b-c000.csv").write_text("")
    lines = landing.lines_from_files(spark, str(folder))
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(1, "event_id,event_type"), (2, "1,view\r"), (3, ""), (4, "2,click")]
    recs = landing.records(lines).select("event_id", "event_type").collect()
    assert sorted(tuple(r) for r in recs) == [("1", "view"), ("2", "click")]


def test_no_python_in_parse_plan(odd_lines):
    plan = plan_text(landing.typed_records(odd_lines))
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_file_records_equal_line_records(spark, tmp_path):
    # Made-up landing files with a reordered header, a CR ending and a blank line.
    folder = tmp_path / "events_2026_01_07.csv"
    folder.mkdir()
    (folder / "part-00000-a-c000.csv").write_text(
        'event_id,user_id,event_type,amount\n1,2,"a,b",3\r\n\n4,5,,6\n'
    )
    (folder / "part-00001-b-c000.csv").write_text("USER_ID,EVENT_ID\n7,8")
    (folder / "part-00002-c-c000.csv").write_text("")
    via_lines = landing.records(landing.lines_from_files(spark, str(folder)))
    direct = landing.file_records(spark, str(folder))
    assert Counter(direct.collect()) == Counter(via_lines.collect())
    assert direct.count() == 3
    assert "Exchange" not in plan_text(direct)


def test_bucketed_lines_parse_without_exchange(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "event_lines.parquet"))
    landing.save_lines_bucketed(lines, "landing_lines_bucketed", 4)
    bucketed = spark.table("landing_lines_bucketed")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parsed = landing.records(bucketed)
        plan = plan_text(parsed)
        # Only the small header table is moved, not the lines.
        assert "SortMergeJoin" in plan and plan.count("- Exchange (") == 1
        assert Counter(parsed.collect()) == Counter(landing.records(lines).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS landing_lines_bucketed")
