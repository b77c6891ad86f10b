"""Scalar column expressions of the transform: calendar day and amount tier.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from daily_events.schema import AMOUNT_TIERS, DEFAULT_TIER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp as written; NULL stays NULL.

    For a TIMESTAMP_NTZ column there is no time-zone shift: the last
    microsecond of a day still belongs to that day.
    """
    return F.to_date(_col(ts))


def tier(
    value: Column | str,
    bounds: Sequence[tuple[str, float]] = AMOUNT_TIERS,
    default: str = DEFAULT_TIER,
) -> Column:
    """Label a number with the first tier whose inclusive lower bound it reaches.

    ``bounds`` lists (label, lower bound) from the highest tier down.  NULL gets
    ``default``.  NaN compares above every number in Spark, so it reaches the
    highest tier, and the tier never falls as the value rises.
    """
    v = _col(value)
    expr = None
    for label, lower in bounds:
        cond = v >= F.lit(float(lower))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def amount_tier(amount: Column | str = "amount") -> Column:
    """HIGH from 1000 up or NaN, MEDIUM from 500 to below 1000, else LOW (NULL too)."""
    return tier(amount)


def channel_key(channel: Column | str = "channel") -> Column:
    """Channel without surrounding white space, lower-cased; NULL or empty is 'unknown'."""
    c = F.lower(F.regexp_replace(_col(channel), r"(?U)^\s+|\s+$", ""))
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def real_amount(amount: Column | str = "amount") -> Column:
    """The amount where it is a real number; NULL for NULL and NaN.

    Sums and percentiles use this so that one NaN does not poison a total.
    """
    a = _col(amount)
    return F.when(~F.isnan(a), a)
