"""The transform: drop untyped events, keep the event columns, add date and tier.

Every function takes and returns a DataFrame and adds only narrow steps (filter
and projection), so Catalyst pushes the NULL filter and the column choice into
the scan and the whole transform runs in one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daily_events.functions.tiers import amount_tier, day_of
from daily_events.schema import EVENT_COLUMNS


def require(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` naming the columns ``df`` lacks (letter case ignored)."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise ValueError(f"UNRESOLVED_COLUMN: input lacks {', '.join(missing)}; it has {df.columns}")


def project(df: DataFrame, columns: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """Keep ``columns`` in that order, resolved by name ignoring letter case."""
    columns = list(columns)
    require(df, columns)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[c.lower()]).alias(c) for c in columns])


def drop_untyped(df: DataFrame) -> DataFrame:
    """Drop rows whose ``event_type`` is NULL; empty or blank text stays."""
    return df.where(F.col("event_type").isNotNull())


def _amount(df: DataFrame, lenient: bool):
    # An amount that arrived as text is compared as a number, not as text.
    dtype = df.schema[[c for c in df.columns if c.lower() == "amount"][0]].dataType
    a = F.col("amount")
    if isinstance(dtype, T.StringType):
        return a.try_cast("double") if lenient else a.cast("double")
    return a


def _event_time(df: DataFrame, lenient: bool):
    dtype = df.schema[[c for c in df.columns if c.lower() == "event_time"][0]].dataType
    t = F.col("event_time")
    if isinstance(dtype, T.StringType):
        return t.try_cast("timestamp") if lenient else t.cast("timestamp")
    return t


def with_enrichment(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Add ``event_date`` and ``amount_category`` to every row, dropping none."""
    return df.withColumn("event_date", day_of(_event_time(df, lenient))).withColumn(
        "amount_category", amount_tier(_amount(df, lenient))
    )


def enrich_events(
    df: DataFrame, lenient: bool = False, keep: Iterable[str] = ()
) -> DataFrame:
    """The daily transform.

    Drops rows without an event type, keeps the five event columns (plus
    ``keep``), and adds the calendar day of ``event_time`` and the amount tier.
    Repeated rows stay.  With ``lenient``, text that is no valid amount or time
    gives NULL instead of failing the query.
    """
    keep = list(keep)
    base = project(df, list(EVENT_COLUMNS) + keep)
    enriched = with_enrichment(drop_untyped(base), lenient)
    return enriched.select(*EVENT_COLUMNS, "event_date", "amount_category", *keep)
