"""Column names and types shared by every job.

An event batch carries five event columns.  Enrichment adds the calendar day of
the event and a three-level amount tier.  Loaded history additionally records
where and when each row arrived.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five event columns, in output order.
EVENT_COLUMNS = ("event_id", "user_id", "event_type", "amount", "event_time")

# Columns a landing CSV file may carry, in the standard header order.
LANDING_COLUMNS = EVENT_COLUMNS + ("channel", "props")

# Standard header line of a landing file.
STANDARD_HEADER = ",".join(LANDING_COLUMNS)

# Columns of the loaded history table, in order.
HISTORY_COLUMNS = LANDING_COLUMNS + ("dataset", "batch_date", "loaded_at")

# Columns of an enriched batch, in order.
ENRICHED_COLUMNS = EVENT_COLUMNS + ("event_date", "amount_category")

# Typed layout of a landing record after parsing.
LANDING_TYPES = {
    "event_id": T.LongType(),
    "user_id": T.LongType(),
    "event_type": T.StringType(),
    "amount": T.DoubleType(),
    "event_time": T.TimestampNTZType(),
    "channel": T.StringType(),
    "props": T.StringType(),
}

LANDING_SCHEMA = T.StructType([T.StructField(c, LANDING_TYPES[c]) for c in LANDING_COLUMNS])

HISTORY_SCHEMA = T.StructType(
    list(LANDING_SCHEMA.fields)
    + [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("batch_date", T.DateType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Amount tiers: the lower bound of each tier, highest first, and the fallback.
# HIGH from 1000 up, MEDIUM from 500 to below 1000, LOW for everything else.
AMOUNT_TIERS = (("HIGH", 1000.0), ("MEDIUM", 500.0))
DEFAULT_TIER = "LOW"
