"""Every version of each event, with the time span in which it was the current one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_events.sources.tables import event_rows

VALUES = ("user_id", "event_type", "amount", "event_time")


def versions(events: DataFrame) -> DataFrame:
    """One row per event id and version: its values, valid_from and valid_to.

    A load starts a new version of an event if it brings other values than the load before;
    loads without the event change nothing.  Of several rows of one load the greatest
    counts, by batch date and then by its values.  valid_to is null for current versions.
    Events without an id have no history and are left out.
    """
    # An id is left with one row per load before its rows meet, however often they repeat.
    loads = (
        events.where("event_id IS NOT NULL")
        .groupBy("event_id", "loaded_at")
        .agg(F.max(F.struct("batch_date", *VALUES)).alias("row"))
        .select("event_id", "loaded_at", F.struct(*[F.col(f"row.{c}").alias(c) for c in VALUES]).alias("now"))
    )
    in_order = Window.partitionBy("event_id").orderBy("loaded_at")
    marked = loads.withColumn("before", F.lag("now").over(in_order))
    starts = marked.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    valid_to = F.lead("loaded_at").over(in_order).alias("valid_to")
    return starts.select("event_id", "now.*", F.col("loaded_at").alias("valid_from"), valid_to)


def events_at(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The events of a version ``history`` as they stood at ``moment``."""
    at = moment if isinstance(moment, Column) else F.lit(str(moment)).cast("timestamp_ntz")
    current = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return history.where((F.col("valid_from") <= at) & current).drop("valid_from", "valid_to")


def event_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all loaded events."""
    return versions(event_rows(spark, tables_dir))


EVENT_VERSION_HISTORY_SQL = """
WITH loads AS (
    SELECT event_id, loaded_at, user_id, event_type, amount, event_time FROM event_rows
    WHERE event_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY event_id, loaded_at
        ORDER BY batch_date DESC, user_id DESC NULLS LAST, event_type DESC NULLS LAST,
                 amount DESC NULLS LAST, event_time DESC NULLS LAST) = 1),
starts AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY event_id ORDER BY loaded_at)
    QUALIFY ROW_NUMBER() OVER w = 1 OR user_id IS DISTINCT FROM LAG(user_id) OVER w
         OR event_type IS DISTINCT FROM LAG(event_type) OVER w OR amount IS DISTINCT FROM LAG(amount) OVER w
         OR event_time IS DISTINCT FROM LAG(event_time) OVER w)
SELECT event_id, user_id, event_type, amount, event_time, loaded_at AS valid_from,
       LEAD(loaded_at) OVER (PARTITION BY event_id ORDER BY loaded_at) AS valid_to
FROM starts
"""
