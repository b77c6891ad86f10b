"""Stored totals per event date and amount tier, kept up to date from new deliveries only.

The table holds totals of each batch's counting delivery, the latest one.  A refresh reads
only what was loaded since the last one and replaces the totals of the batches concerned, so
no figure is ever added to or taken from a stored sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_events.functions.tiers import amount_tier, day_of, real_amount
from daily_events.operators.partitions import read_table, replace_partitions
from daily_events.session import fresh_dir, settled
from daily_events.sources.tables import event_rows

BATCH = ("dataset", "batch_date")
CELL = ("event_date", "amount_category")
TOTALS_COLUMNS = ("loaded_at", *CELL, "events", "amount", *BATCH)
TOTALS_SCHEMA = (
    "loaded_at timestamp_ntz, event_date date, amount_category string, events bigint, amount double, "
    "dataset string, batch_date date"
)


def delivery_totals(rows: DataFrame) -> DataFrame:
    """Totals of each batch's latest delivery in ``rows``, by event date and amount tier.

    Untyped events don't count.  They share a row with 0 events, by which the totals still
    know of a delivery that brought nothing else.
    """
    typed = F.col("event_type").isNotNull()
    cell = (F.when(typed, day_of("event_time")).alias(CELL[0]), F.when(typed, amount_tier("amount")).alias(CELL[1]))
    sums = rows.groupBy(*BATCH, "loaded_at", *cell).agg(
        F.count("event_type").alias("events"), F.sum(F.when(typed, real_amount("amount"))).alias("amount")
    )
    latest = F.max("loaded_at").over(Window.partitionBy(*BATCH))
    return sums.withColumn("latest", latest).where("loaded_at = latest").select(*TOTALS_COLUMNS)


def stored_totals(spark: SparkSession, table: str) -> DataFrame:
    """Events and their summed amounts per event date and amount tier, as of the last refresh."""
    held = read_table(spark, table, TOTALS_SCHEMA, TOTALS_COLUMNS).where("events > 0")
    return held.groupBy(*CELL).agg(F.sum("events").alias("events"), F.sum("amount").alias("amount"))


def refresh_totals(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Bring the totals in ``table`` up to date with the deliveries in ``rows``.

    Returns the figures before and after of every event date and tier that a replaced or a
    new delivery has events in.  The latest load in the table tells how far it was refreshed;
    it changes together with the totals.  A refresh that stopped is completed or done again
    by the next one.
    """
    held = read_table(spark, table, TOTALS_SCHEMA, TOTALS_COLUMNS)
    until = held.agg(F.max("loaded_at")).first()[0]
    later = rows if until is None else rows.where(F.col("loaded_at") > F.lit(str(until)).cast("timestamp_ntz"))
    fresh = settled(spark, delivery_totals(later), "delivery-totals")
    touched = fresh.select(*BATCH).distinct()

    replaced = held.join(touched.withColumn("replaced", F.lit(True)), list(BATCH), "left")
    replaced = replaced.withColumns({"before": F.lit(True), "after": F.col("replaced").isNull()})
    both = replaced.drop("replaced").unionByName(fresh.withColumns({"before": F.lit(False), "after": F.lit(True)}))
    figures = [
        F.coalesce(F.sum(F.when(F.col("before"), F.col("events"))), F.lit(0)).alias("old_events"),
        F.coalesce(F.sum(F.when(F.col("after"), F.col("events"))), F.lit(0)).alias("new_events"),
        F.sum(F.when(F.col("before"), F.col("amount"))).alias("old_amount"),
        F.sum(F.when(F.col("after"), F.col("amount"))).alias("new_amount"),
    ]
    changed = F.bool_or(F.col("before") != F.col("after")).alias("changed")
    report = both.where("events > 0").groupBy(*CELL).agg(*figures, changed).where("changed").drop("changed")
    report = settled(spark, report, "changed-totals")  # before the old figures go
    replace_partitions(table, fresh, touched)
    return report


def daily_totals_refresh(
    spark: SparkSession, tables_dir: str, refreshed_until: dt.datetime = dt.datetime(2026, 3, 1)
) -> DataFrame:
    """What changes in totals of all loads up to ``refreshed_until`` once the later ones come in."""
    rows, table = event_rows(spark, tables_dir), fresh_dir(spark, "daily-totals")
    refresh_totals(spark, rows.where(F.col("loaded_at") <= F.lit(str(refreshed_until)).cast("timestamp_ntz")), table)
    return refresh_totals(spark, rows, table)


DAILY_TOTALS_REFRESH_SQL = """
WITH deliveries AS (
    SELECT dataset, batch_date, MAX(loaded_at) AS last_load,
           MAX(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2026-03-01') AS earlier_load
    FROM event_rows GROUP BY ALL),
counted AS (
    SELECT CAST(event_time AS DATE) AS event_date,
           CASE WHEN isnan(amount) OR amount >= 1000 THEN 'HIGH' WHEN amount >= 500 THEN 'MEDIUM' ELSE 'LOW' END AS amount_category,
           CASE WHEN NOT isnan(amount) THEN amount END AS amount,
           loaded_at IS NOT DISTINCT FROM earlier_load AS before, loaded_at = last_load AS after
    FROM event_rows JOIN deliveries USING (dataset, batch_date) WHERE event_type IS NOT NULL)
SELECT event_date, amount_category, COUNT(*) FILTER (WHERE before) AS old_events, COUNT(*) FILTER (WHERE after) AS new_events,
       SUM(amount) FILTER (WHERE before) AS old_amount, SUM(amount) FILTER (WHERE after) AS new_amount
FROM counted GROUP BY ALL HAVING bool_or(before <> after)
"""
