"""Visits: each user's events split where the user pauses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_events.functions.tiers import day_of
from daily_events.sources.tables import event_rows


def sessions(events: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per visit: user_id, session_start, session_end and distinct event ids.

    An event more than ``pause`` after the user's previous one starts a new visit.
    Events without a user, type or time belong to none.  Events are ordered within a
    user's single days only; what a day needs from earlier ones comes from a table
    with one row per user and day, so a very active user is spread over many tasks.
    """
    times = (
        events.where("user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL")
        .select("user_id", "event_time", "event_id", day_of("event_time").alias("day"))
        .distinct()
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("event_time")
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = times.groupBy("user_id", "day").agg(F.max("event_time").alias("last_event"))
    days = days.select("user_id", "day", F.lag("last_event").over(by_day).alias("day_before"))

    previous = F.coalesce(F.lag("event_time").over(in_day), "day_before")
    marked = times.join(days, ["user_id", "day"]).withColumn("previous", previous)
    starts = F.col("previous").isNull() | (F.col("event_time") - F.col("previous") > F.lit(pause))
    marked = marked.withColumn("start", F.when(starts, F.col("event_time")))
    opened = marked.groupBy("user_id", "day").agg(F.max("start").alias("latest"))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    opened = opened.select("user_id", "day", F.max("latest").over(earlier).alias("carried"))

    started = F.coalesce(F.max("start").over(in_day), "carried")
    placed = marked.join(opened, ["user_id", "day"]).withColumn("session_start", started)
    return placed.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.countDistinct("event_id").alias("events")
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits in the whole loaded history, with pauses of more than 30 minutes between them."""
    return sessions(event_rows(spark, tables_dir))


USER_SESSIONS_SQL = """
WITH marked AS (
    SELECT user_id, event_time, event_id,
           CASE WHEN event_time - LAG(event_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM event_rows
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS n FROM marked)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       COUNT(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, n
"""
