"""Time expressions on TIMESTAMP_NTZ that never depend on the session time zone.

Event times are wall-clock values without a zone.  Casting them to Spark's
zoned TIMESTAMP would read them in the session's zone, so these helpers work
on their calendar fields and epoch offsets instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH_NTZ = "1970-01-01 00:00:00"


def hour_start(ts: Column) -> Column:
    """The wall-clock time truncated to its hour, still TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time, as BIGINT."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(_MICROS_PER_DAY)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def as_instant(ts: Column) -> Column:
    """The instant whose UTC wall-clock time is ``ts`` (for event-time watermarks)."""
    return F.timestamp_micros(wall_micros(ts))


def as_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    micros = F.unix_micros(instant)
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    )
