"""Reports over the loaded event history (``event_rows``).

Each report is a function of (spark, tables_dir) returning a DataFrame.  Next to
most of them sits SQL stating the same result over tables registered under their
names; the test suite runs that SQL in DuckDB and compares.

Every aggregation is planned with map-side partial aggregation, so a hot key
(one load-test user holds about a tenth of all rows) is combined inside each
input task before the shuffle and never lands whole on one reducer.  Exact
distinct counts use Spark's single-distinct rewrite, which shuffles on
(group, user) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_events.functions.tiers import amount_tier, channel_key, day_of, real_amount, tier
from daily_events.functions.times import hour_start
from daily_events.operators.enrich import drop_untyped, project, with_enrichment
from daily_events.operators.stats import approx_percentile_accuracy, exact_percentiles
from daily_events.schema import EVENT_COLUMNS, HISTORY_COLUMNS
from daily_events.sources.tables import event_rows

# Shared SQL pieces: the amount tier and the NaN-free amount.
TIER_SQL = (
    "CASE WHEN amount IS NULL THEN 'LOW' WHEN isnan(amount) OR amount >= 1000 THEN 'HIGH' "
    "WHEN amount >= 500 THEN 'MEDIUM' ELSE 'LOW' END"
)
REAL_AMOUNT_SQL = "CASE WHEN NOT isnan(amount) THEN amount END"


def _enriched_history(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """History rows with an event type, tiered and dated, with ``extra`` columns."""
    rows = drop_untyped(event_rows(spark, tables_dir).select(*EVENT_COLUMNS, *extra))
    return with_enrichment(rows)


# --- Per-row operators over the whole history ------------------------------------


def categorize_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's amount tier: HIGH from 1000 or NaN, MEDIUM from 500, else LOW."""
    rows = event_rows(spark, tables_dir)
    return rows.select("event_id", "amount", amount_tier("amount").alias("amount_category"))


CATEGORIZE_AMOUNT_SQL = f"SELECT event_id, amount, {TIER_SQL} AS amount_category FROM event_rows"


def derive_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's calendar day of ``event_time``, with no time-zone shift."""
    rows = event_rows(spark, tables_dir)
    return rows.select("event_id", "event_time", day_of("event_time").alias("event_date"))


DERIVE_EVENT_DATE_SQL = (
    "SELECT event_id, event_time, CAST(event_time AS DATE) AS event_date FROM event_rows"
)


def project_event_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five event columns of every row, in order; the scan reads only these."""
    return project(event_rows(spark, tables_dir), EVENT_COLUMNS)


PROJECT_EVENT_COLUMNS_SQL = "SELECT event_id, user_id, event_type, amount, event_time FROM event_rows"


def filter_event_type_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with an event type, unchanged; the NULL test is pushed into the scan."""
    return drop_untyped(event_rows(spark, tables_dir))


FILTER_EVENT_TYPE_NOT_NULL_SQL = "SELECT * FROM event_rows WHERE event_type IS NOT NULL"


def out_of_window_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose time is missing or implausibly far from their batch date.

    The first reason that applies: no time, before 2000, more than seven days
    before the batch date, or more than one day after it.
    """
    rows = event_rows(spark, tables_dir)
    t, day, batch = F.col("event_time"), day_of("event_time"), F.col("batch_date")
    reason = (
        F.when(t.isNull(), "no_time")
        .when(t < F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), "before_2000")
        .when(day < F.date_sub(batch, 7), "too_early")
        .when(day > F.date_add(batch, 1), "too_late")
    )
    return rows.select(*HISTORY_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


OUT_OF_WINDOW_EVENTS_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN event_time IS NULL THEN 'no_time'
      WHEN event_time < TIMESTAMP '2000-01-01 00:00:00' THEN 'before_2000'
      WHEN CAST(event_time AS DATE) < batch_date - INTERVAL 7 DAY THEN 'too_early'
      WHEN CAST(event_time AS DATE) > batch_date + INTERVAL 1 DAY THEN 'too_late'
    END AS reason
  FROM event_rows) WHERE reason IS NOT NULL
"""


def exact_duplicate_rows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row once; NULL equals NULL and NaN equals NaN.

    Planned as a hash aggregate on all columns with partial aggregation, so
    re-sent copies collapse inside each input task before the shuffle.
    """
    return event_rows(spark, tables_dir).select(*HISTORY_COLUMNS).dropDuplicates()


EXACT_DUPLICATE_ROWS_REMOVED_SQL = "SELECT DISTINCT * FROM event_rows"


# --- Tier and type counts ----------------------------------------------------------


def tier_counts_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and amount totals per event date and tier (NULL date its own group)."""
    e = _enriched_history(spark, tables_dir)
    return e.groupBy("event_date", "amount_category").agg(
        F.count(F.lit(1)).alias("events"), F.sum(real_amount()).alias("amount_sum")
    )


TIER_COUNTS_BY_EVENT_DATE_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, {TIER_SQL} AS amount_category,
       COUNT(*) AS events, SUM({REAL_AMOUNT_SQL}) AS amount_sum
FROM event_rows WHERE event_type IS NOT NULL GROUP BY 1, 2
"""


def tier_counts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily control totals: events and amounts per dataset, batch date and tier."""
    e = _enriched_history(spark, tables_dir, "dataset", "batch_date")
    return e.groupBy("dataset", "batch_date", "amount_category").agg(
        F.count(F.lit(1)).alias("events"), F.sum(real_amount()).alias("amount_sum")
    )


TIER_COUNTS_BY_BATCH_SQL = f"""
SELECT dataset, batch_date, {TIER_SQL} AS amount_category,
       COUNT(*) AS events, SUM({REAL_AMOUNT_SQL}) AS amount_sum
FROM event_rows WHERE event_type IS NOT NULL GROUP BY 1, 2, 3
"""


def channel_tier_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per normalised channel (trimmed, lower-cased, 'unknown' if empty) and tier."""
    e = _enriched_history(spark, tables_dir, "channel")
    return e.groupBy(channel_key("channel").alias("channel_key"), "amount_category").agg(
        F.count(F.lit(1)).alias("events")
    )


CHANNEL_TIER_BREAKDOWN_SQL = f"""
SELECT CASE WHEN channel IS NULL OR trim(channel, ' \t\n\r\f\v') = '' THEN 'unknown'
            ELSE lower(trim(channel, ' \t\n\r\f\v')) END AS channel_key,
       {TIER_SQL} AS amount_category, COUNT(*) AS events
FROM event_rows WHERE event_type IS NOT NULL GROUP BY 1, 2
"""


def event_type_tier_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per exact event type and tier; spellings are not merged."""
    e = _enriched_history(spark, tables_dir)
    return e.groupBy("event_type", "amount_category").agg(F.count(F.lit(1)).alias("events"))


EVENT_TYPE_TIER_MATRIX_SQL = f"""
SELECT event_type, {TIER_SQL} AS amount_category, COUNT(*) AS events
FROM event_rows WHERE event_type IS NOT NULL GROUP BY 1, 2
"""


def event_type_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch date and exact event type: rows, distinct users and amount total."""
    rows = drop_untyped(event_rows(spark, tables_dir))
    return rows.groupBy("batch_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.sum(real_amount()).alias("amount_sum"),
    )


EVENT_TYPE_DAILY_SUMMARY_SQL = f"""
SELECT batch_date, event_type, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       SUM({REAL_AMOUNT_SQL}) AS amount_sum
FROM event_rows WHERE event_type IS NOT NULL GROUP BY 1, 2
"""


# --- Lateness ----------------------------------------------------------------------


def late_event_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per batch and days between event date and batch date (NULL its own group)."""
    e = _enriched_history(spark, tables_dir, "dataset", "batch_date")
    days_late = F.datediff("batch_date", "event_date").cast("int")
    return e.groupBy("dataset", "batch_date", days_late.alias("days_late")).agg(
        F.count(F.lit(1)).alias("events")
    )


LATE_EVENT_MATRIX_SQL = """
SELECT dataset, batch_date, CAST(batch_date - CAST(event_time AS DATE) AS INTEGER) AS days_late,
       COUNT(*) AS events
FROM event_rows WHERE event_type IS NOT NULL GROUP BY 1, 2, 3
"""


def late_event_share_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each batch's events dated before the batch date."""
    e = _enriched_history(spark, tables_dir, "dataset", "batch_date")
    late = F.coalesce(F.col("event_date") < F.col("batch_date"), F.lit(False))
    agg = e.groupBy("dataset", "batch_date").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(late, 1)).alias("late_events")
    )
    return agg.withColumn("late_share", F.col("late_events") / F.col("events"))


LATE_EVENT_SHARE_BY_BATCH_SQL = """
SELECT dataset, batch_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) < batch_date) AS late_events,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) < batch_date) / COUNT(*) AS late_share
FROM event_rows WHERE event_type IS NOT NULL GROUP BY 1, 2
"""


# --- Users -------------------------------------------------------------------------


def user_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and event date: events, amount total and the tier of that total."""
    rows = drop_untyped(event_rows(spark, tables_dir)).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    agg = rows.groupBy("user_id", day_of("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(real_amount()).alias("amount_sum")
    )
    return agg.withColumn("day_category", tier("amount_sum"))


USER_DAILY_SPEND_SQL = """
SELECT user_id, event_date, events, amount_sum,
       CASE WHEN amount_sum >= 1000 THEN 'HIGH' WHEN amount_sum >= 500 THEN 'MEDIUM'
            ELSE 'LOW' END AS day_category
FROM (
  SELECT user_id, CAST(event_time AS DATE) AS event_date, COUNT(*) AS events,
         SUM(CASE WHEN NOT isnan(amount) THEN amount END) AS amount_sum
  FROM event_rows
  WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1, 2)
"""


def top_users_by_amount(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the greatest amount total; ties go to the smaller id.

    The ranking is a top-k: each task keeps its best ``k`` and one task merges
    them (``TakeOrderedAndProject``), so no full sort of all users happens.
    """
    rows = drop_untyped(event_rows(spark, tables_dir)).where(F.col("user_id").isNotNull())
    per_user = (
        rows.groupBy("user_id")
        .agg(F.sum(real_amount()).alias("amount_sum"), F.count(F.lit(1)).alias("events"))
        .where(F.col("amount_sum").isNotNull())
    )
    top = per_user.orderBy(F.desc("amount_sum"), F.asc("user_id")).limit(k)
    return _ranked(top, [F.desc("amount_sum"), F.asc("user_id")]).select(
        "rank", "user_id", "amount_sum", "events"
    )


TOP_USERS_BY_AMOUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount_sum DESC, user_id) AS INTEGER) AS rank,
       user_id, amount_sum, events
FROM (
  SELECT user_id, SUM(CASE WHEN NOT isnan(amount) THEN amount END) AS amount_sum,
         COUNT(*) AS events
  FROM event_rows WHERE event_type IS NOT NULL AND user_id IS NOT NULL GROUP BY 1)
WHERE amount_sum IS NOT NULL
ORDER BY amount_sum DESC, user_id LIMIT 100
"""


def _ranked(top: DataFrame, order) -> DataFrame:
    # ``top`` holds at most k rows after the limit, so one window partition is fine.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def heavy_users_by_event_count(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most rows and their share of all rows (key skew).

    The per-user counts are combined map-side, so the hot user is never one
    reducer's whole input.  The total row count is a scalar subquery over the
    same counts, NULL users included.
    """
    rows = event_rows(spark, tables_dir).select("user_id")
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = per_user.agg(F.sum("events")).scalar()
    top = per_user.where(F.col("user_id").isNotNull()).orderBy(
        F.desc("events"), F.asc("user_id")
    ).limit(k)
    ranked = _ranked(top, [F.desc("events"), F.asc("user_id")])
    return ranked.select("rank", "user_id", "events", (F.col("events") / total).alias("share"))


HEAVY_USERS_BY_EVENT_COUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank,
       user_id, events, events / (SELECT COUNT(*) FROM event_rows) AS share
FROM (SELECT user_id, COUNT(*) AS events FROM event_rows WHERE user_id IS NOT NULL GROUP BY 1)
ORDER BY events DESC, user_id LIMIT 20
"""


def first_seen_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users per date: users whose earliest event falls on that date."""
    rows = event_rows(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    first = rows.groupBy("user_id").agg(F.min("event_time").alias("_first"))
    return first.groupBy(day_of("_first").alias("event_date")).agg(
        F.count(F.lit(1)).alias("new_users")
    )


FIRST_SEEN_USERS_BY_DAY_SQL = """
SELECT CAST(first_time AS DATE) AS event_date, COUNT(*) AS new_users
FROM (SELECT user_id, MIN(event_time) AS first_time FROM event_rows
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
GROUP BY 1
"""


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per clock hour of event time, with no zone shift."""
    rows = event_rows(spark, tables_dir).where(F.col("event_time").isNotNull())
    return rows.groupBy(hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, COUNT(*) AS events,
       COUNT(DISTINCT user_id) AS users
FROM event_rows WHERE event_time IS NOT NULL GROUP BY 1
"""


def approx_distinct_users_by_day(
    spark: SparkSession, tables_dir: str, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct users per event date from mergeable HLL sketches.

    Each task builds a small sketch per date, so the estimate costs no shuffle of
    user ids.  ``lg_config_k`` = 14 keeps the relative error near 1%; small
    cardinalities are counted exactly by the sketch's coupon lists.
    """
    rows = event_rows(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    return rows.groupBy(day_of("event_time").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users")
    )


# --- Batch volume ------------------------------------------------------------------


def day_over_day_batch_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's rows against the previous batch of its dataset, as a volume alarm.

    The window runs over one row per batch, so its partitions stay tiny.
    """
    per_batch = event_rows(spark, tables_dir).groupBy("dataset", "batch_date").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("dataset").orderBy("batch_date")
    out = per_batch.select(
        "dataset",
        "batch_date",
        "rows",
        F.lag("batch_date").over(w).alias("prev_batch_date"),
        F.lag("rows").over(w).alias("prev_rows"),
    )
    return out.withColumn("change_ratio", F.col("rows") / F.col("prev_rows") - 1)


DAY_OVER_DAY_BATCH_VOLUME_SQL = """
SELECT dataset, batch_date, rows,
       LAG(batch_date) OVER w AS prev_batch_date, LAG(rows) OVER w AS prev_rows,
       rows / LAG(rows) OVER w - 1 AS change_ratio
FROM (SELECT dataset, batch_date, COUNT(*) AS rows FROM event_rows GROUP BY 1, 2)
WINDOW w AS (PARTITION BY dataset ORDER BY batch_date)
"""


def rolling_7day_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date and tier, events of that tier over the seven days ending that date.

    Rows are first counted per (date, tier); the seven-day range window then
    runs over that small daily table, one partition per tier.
    """
    e = _enriched_history(spark, tables_dir).where(F.col("event_date").isNotNull())
    daily = e.groupBy("event_date", "amount_category").agg(F.count(F.lit(1)).alias("_events"))
    day_no = F.unix_date("event_date")
    w = Window.partitionBy("amount_category").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "event_date", "amount_category", F.sum("_events").over(w).alias("events_7d")
    )


ROLLING_7DAY_TIER_COUNTS_SQL = f"""
WITH daily AS (
  SELECT CAST(event_time AS DATE) AS event_date, {TIER_SQL} AS amount_category,
         COUNT(*) AS events
  FROM event_rows WHERE event_type IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT a.event_date, a.amount_category, SUM(b.events) AS events_7d
FROM daily a JOIN daily b
  ON a.amount_category = b.amount_category
 AND b.event_date BETWEEN a.event_date - INTERVAL 6 DAY AND a.event_date
GROUP BY 1, 2
"""


# --- Percentiles -------------------------------------------------------------------

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def amount_percentiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of amounts per exact event type."""
    rows = drop_untyped(event_rows(spark, tables_dir).select("event_type", "amount"))
    return exact_percentiles(rows, ["event_type"], "amount", PERCENTILES)


AMOUNT_PERCENTILES_BY_TYPE_SQL = """
SELECT event_type, COUNT(*) AS n,
       quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90,
       quantile_cont(amount, 0.99) AS p99
FROM event_rows
WHERE event_type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
GROUP BY 1
"""


def approx_amount_percentiles_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per tier.

    ``percentile_approx`` keeps a mergeable sketch per tier in each task; its
    accuracy is chosen so the rank error stays well inside 1% of n.
    """
    e = _enriched_history(spark, tables_dir).where(
        F.col("amount").isNotNull() & ~F.isnan("amount")
    )
    acc = approx_percentile_accuracy(0.01)
    q = F.percentile_approx("amount", list(PERCENTILES.values()), acc)
    agg = e.groupBy("amount_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "amount_category",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(PERCENTILES)],
    )
