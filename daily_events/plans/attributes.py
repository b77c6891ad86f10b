"""Attributes that senders put into ``props``, as columns of the events.

Spark's JSON functions also accept text that is cut off or followed by more, so the text is
checked and taken apart by a strict parser, in Arrow batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_events.operators.enrich import drop_untyped
from daily_events.schema import EVENT_COLUMNS
from daily_events.sources.tables import event_rows

ATTRIBUTES = ("page", "ref", "ab", "agent")


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")


# The values of numbers don't matter, and they may have any length.
_STRICT = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=_no_number)


def members(text: str | None) -> tuple:
    """Whether the text is one complete JSON object, and its ``ATTRIBUTES`` that are texts.

    The last of repeated members counts.  Halves of surrogate pairs, which no text can
    hold, become question marks.
    """
    if text is None:
        return (None,) * (1 + len(ATTRIBUTES))
    try:
        found = _STRICT.decode(text)
    except (ValueError, RecursionError):
        found = None
    if not isinstance(found, dict):
        return (False, *(None for _ in ATTRIBUTES))
    values = (found.get(a) for a in ATTRIBUTES)
    return (True, *(v.encode("utf-8", "replace").decode() if isinstance(v, str) else None for v in values))


def with_attributes(events: DataFrame) -> DataFrame:
    """The event columns of ``events``, the attributes in ``props``, and whether it is valid.

    ``props_valid`` is null without ``props``.  Attributes are null if they are absent or no
    texts, or if ``props`` isn't one complete object.
    """
    fields = ", ".join(["props_valid boolean", *(f"{a} string" for a in ATTRIBUTES)])

    @F.pandas_udf(fields)
    def parsed(props: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([members(p) for p in props], columns=["props_valid", *ATTRIBUTES], dtype=object)

    found = events.select(*EVENT_COLUMNS, parsed("props").alias("_p"))
    return found.select(*EVENT_COLUMNS, *(f"_p.{a}" for a in ATTRIBUTES), "_p.props_valid")


def event_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed event of the history with its page, referrer, test group and agent."""
    return with_attributes(drop_untyped(event_rows(spark, tables_dir)))


EVENT_ATTRIBUTES_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN props IS NOT NULL THEN json_valid(props) AND coalesce(json_type(CASE WHEN json_valid(props) THEN props END) = 'OBJECT', false) END AS props_valid
  FROM event_rows WHERE event_type IS NOT NULL
), texts AS (SELECT *, CASE WHEN props_valid THEN props END AS p FROM parsed)
SELECT event_id, user_id, event_type, amount, event_time,
       CASE WHEN json_type(p, '$.page') = 'VARCHAR' THEN p ->> '$.page' END AS page,
       CASE WHEN json_type(p, '$.ref') = 'VARCHAR' THEN p ->> '$.ref' END AS ref,
       CASE WHEN json_type(p, '$.ab') = 'VARCHAR' THEN p ->> '$.ab' END AS ab,
       CASE WHEN json_type(p, '$.agent') = 'VARCHAR' THEN p ->> '$.agent' END AS agent, props_valid
FROM texts
"""
