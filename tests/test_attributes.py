"""Attributes in props: strict JSON, the last of repeated members, texts only. All texts are made up."""

import pytest

from daily_events.plans import attributes
from tests.sql_compare import assert_same_rows, duck

NONE = (None,) * 4


@pytest.mark.parametrize(
    ("text", "want"),
    [
        (None, (None, *NONE)),
        ("", (False, *NONE)),
        ('{"page":"/a","ref":"","ab":" B ","agent":"x"}', (True, "/a", "", " B ", "x")),
        (' {"page" : "\\u00e9\\n\\/"}\n', (True, "é\n/", None, None, None)),
        ('{"page":"/a","page":"/b"}', (True, "/b", None, None, None)),
        ('{"page":"/a","page":3}', (True, *NONE)),
        ('{"Page":"/a","ref":null,"ab":["x"],"agent":{"agent":"y"},"n":1e400}', (True, *NONE)),
        ('{"page":"/a","ref":"di', (False, *NONE)),
        ('{"page":"/a"} x', (False, *NONE)),
        ('{"page":"/a"}{}', (False, *NONE)),
        ("{'page':'/a'}", (False, *NONE)),
        ('{"page":"/a",}', (False, *NONE)),
        ('{"page":"/a","n":NaN}', (False, *NONE)),
        ('{"page":"/a","n":01}', (False, *NONE)),
        ('{"page":"a\tb"}', (False, *NONE)),
        ('["page"]', (False, *NONE)),
        ('{"n":' + "9" * 9000 + ',"page":"/a"}', (True, "/a", None, None, None)),
        ('{"page":"\\ud800"}', (True, "?", None, None, None)),
    ],
)
def test_members(text, want):
    assert attributes.members(text) == want


def test_attributes_match_sql(spark, tables):
    assert_same_rows(attributes.event_attributes(spark, tables), duck(tables), attributes.EVENT_ATTRIBUTES_SQL)


def test_odd_rows(spark, odd_tables):
    assert_same_rows(attributes.event_attributes(spark, odd_tables), duck(odd_tables), attributes.EVENT_ATTRIBUTES_SQL)
