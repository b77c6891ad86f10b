"""How users go on: from viewing to buying, and from their first week to later ones."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_events.functions.tiers import day_of
from daily_events.plans.quality import type_normalizer
from daily_events.session import settled
from daily_events.sources.tables import event_rows

KNOWN = "user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL"
STEPS = ("view", "add_to_cart", "purchase")


# --- Funnel ---------------------------------------------------------------------------------


def _step_times(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """One row per user and time with an event of some step; flags is1, is2, ... tell of which.

    Spellings are normalised once each, not per event.
    """
    wanted = [unicodedata.normalize("NFKC", s).strip().lower() for s in steps]
    spellings = events.select("event_type").distinct().withColumn("step_type", type_normalizer()("event_type"))
    spellings = settled(events.sparkSession, spellings.where(F.col("step_type").isin(wanted)), "step-spellings")
    flags = [F.max(F.col("step_type") == s).alias(f"is{k}") for k, s in enumerate(wanted, 1)]
    found = events.select("user_id", "event_type", "event_time").join(spellings, "event_type")
    return found.groupBy("user_id", day_of("event_time").alias("day"), "event_time").agg(*flags)


def _soonest_after(times: DataFrame, flag: str, values: dict[str, str]) -> DataFrame:
    """Add, by name, the least of each of ``values`` among the user's strictly later rows with ``flag``.

    Rows are ordered within a user's single days only.  What later days offer comes from a
    table with one row per user and day, so a very active user is spread over many tasks.
    """
    later = Window.partitionBy("user_id", "day").orderBy(F.desc("event_time")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    marked = {name: F.when(F.col(flag), F.col(value)) for name, value in values.items()}
    days = times.groupBy("user_id", "day").agg(*[F.min(v).alias(name) for name, v in marked.items()])
    days = days.select("user_id", "day", *[F.min(name).over(later_days).alias(f"{name}_days") for name in marked])
    soonest = {name: F.coalesce(F.min(v).over(later), F.col(f"{name}_days")) for name, v in marked.items()}
    return times.join(days, ["user_id", "day"]).withColumns(soonest).drop(*[f"{name}_days" for name in marked])


def funnel(events: DataFrame, steps: Sequence[str] = STEPS, window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Users who go through ``steps`` in order, by the day of their first step.

    Returns event_date, step (from 1), step_type and users.  A user reaches a step from a
    day if events of all steps up to it follow each other, the first on that day and the
    last at most ``window`` after the first.  Event types are compared without regard to
    letter case, Unicode width and surrounding white space.  Events without a user, type
    or time don't count.
    """
    times = _step_times(events.where(KNOWN), steps)
    # From the last step back: when does each event's user soonest complete every later step?
    for k in range(len(steps) - 1, 0, -1):
        ends = {f"from{k}to{k + 1}": "event_time"} | {f"from{k}to{n}": f"from{k + 1}to{n}" for n in range(k + 2, len(steps) + 1)}
        # Each pass reads its rows twice; written once, they aren't worked out again.
        times = _soonest_after(settled(events.sparkSession, times, "step-times"), f"is{k + 1}", ends)
    in_time = [F.lit(1)] + [
        F.when(F.col(f"from1to{n}") - F.col("event_time") <= F.lit(window), n) for n in range(2, len(steps) + 1)
    ]
    furthest = F.greatest(*in_time) if len(in_time) > 1 else in_time[0]
    users = times.where("is1").groupBy("user_id", "day").agg(F.max(furthest).alias("furthest"))
    reached = users.groupBy("day").agg(*[F.count_if(F.col("furthest") >= n).alias(f"users{n}") for n in range(1, len(steps) + 1)])
    rows = [
        F.struct(F.lit(n).alias("step"), F.lit(s).alias("step_type"), F.col(f"users{n}").alias("users"))
        for n, s in enumerate(steps, 1)
    ]
    return reached.select(F.col("day").alias("event_date"), F.inline(F.array(*rows)))


def purchase_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who go on from viewing to the cart and to a purchase within a week, per day of the view."""
    return funnel(event_rows(spark, tables_dir))


# --- Retention ------------------------------------------------------------------------------


def retention(events: DataFrame) -> DataFrame:
    """Users who are active again some weeks after their first one.

    Returns first_week (its Monday), weeks_later, new_users (all users with that first
    week), active_users and their share, retention.  Weeks without any such user have no
    row.  Events without a user, type or time don't count.
    """
    week = F.trunc(day_of("event_time"), "week")
    # A user's set holds at most one entry per calendar week, and is combined before the shuffle.
    users = events.where(KNOWN).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = active.groupBy("first_week", later).agg(F.count("*").alias("active_users"))
    new = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_week"))
    counts = counts.withColumn("new_users", new)
    share = (F.col("active_users") / F.col("new_users")).alias("retention")
    return counts.select("first_week", "weeks_later", "new_users", "active_users", share)


def user_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users come back in the weeks after their first one."""
    return retention(event_rows(spark, tables_dir))


USER_RETENTION_BY_WEEK_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM event_rows
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT user_id, MIN(week) AS first_week FROM active GROUP BY user_id),
sizes AS (SELECT first_week, COUNT(*) AS new_users FROM firsts GROUP BY first_week)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, new_users,
       COUNT(*) AS active_users, COUNT(*) / new_users AS retention
FROM active JOIN firsts USING (user_id) JOIN sizes USING (first_week)
GROUP BY first_week, week, new_users
"""
