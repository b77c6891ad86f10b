"""Data-quality reports over loaded history: deliveries, repeats and spellings."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daily_events.functions.keys import version_digest
from daily_events.functions.tiers import amount_tier
from daily_events.operators.enrich import drop_untyped
from daily_events.sources.landing import batch_of_path
from daily_events.sources.tables import batch_arrivals, dataset_profiles, event_lines, event_rows

DELIVERY = ["dataset", "batch_date", "loaded_at"]
BATCH = ["dataset", "batch_date"]
# The columns that make up one version of an event.
VERSION = ["user_id", "event_type", "amount", "event_time", "channel", "props"]


def batch_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: rows, NULLs per column, NaN amounts, repeated ids, time range.

    One scan.  The first aggregation is keyed by (delivery, event_id), which is
    what counting repeated ids needs; the second folds those partial counts into
    one row per delivery.  Rows without an id form one partial group per
    delivery, combined map-side like any other hot key.
    """
    rows = event_rows(spark, tables_dir)

    def nulls(c: str):
        return F.count(F.when(F.col(c).isNull(), 1))

    per_id = rows.groupBy(*DELIVERY, "event_id").agg(
        F.count(F.lit(1)).alias("_n"),
        nulls("user_id").alias("_nu"),
        nulls("event_type").alias("_nt"),
        nulls("amount").alias("_na"),
        F.count(F.when(F.isnan("amount"), 1)).alias("_nan"),
        nulls("event_time").alias("_ntime"),
        F.min("event_time").alias("_tmin"),
        F.max("event_time").alias("_tmax"),
    )
    no_id = F.col("event_id").isNull()
    return per_id.groupBy(*DELIVERY).agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(no_id, F.col("_n"))), F.lit(0)).alias("null_event_id"),
        F.sum("_nu").alias("null_user_id"),
        F.sum("_nt").alias("null_event_type"),
        F.sum("_na").alias("null_amount"),
        F.sum("_nan").alias("nan_amounts"),
        F.sum("_ntime").alias("null_event_time"),
        F.count(F.when(~no_id & (F.col("_n") > 1), 1)).alias("repeated_ids"),
        F.min("_tmin").alias("min_event_time"),
        F.max("_tmax").alias("max_event_time"),
    )


BATCH_QUALITY_PROFILE_SQL = """
WITH per_id AS (
  SELECT dataset, batch_date, loaded_at, event_id, COUNT(*) AS n FROM event_rows GROUP BY ALL)
SELECT d.dataset, d.batch_date, d.loaded_at, d.rows, d.null_event_id, d.null_user_id,
       d.null_event_type, d.null_amount, d.nan_amounts, d.null_event_time,
       COALESCE(r.repeated_ids, 0) AS repeated_ids, d.min_event_time, d.max_event_time
FROM (
  SELECT dataset, batch_date, loaded_at, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         COUNT(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
         COUNT(*) FILTER (WHERE amount IS NULL) AS null_amount,
         COUNT(*) FILTER (WHERE isnan(amount)) AS nan_amounts,
         COUNT(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
         MIN(event_time) AS min_event_time, MAX(event_time) AS max_event_time
  FROM event_rows GROUP BY ALL) d
LEFT JOIN (
  SELECT dataset, batch_date, loaded_at, COUNT(*) AS repeated_ids FROM per_id
  WHERE event_id IS NOT NULL AND n > 1 GROUP BY ALL) r
USING (dataset, batch_date, loaded_at)
"""


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids in two or more rows: rows, distinct versions, batches, load span.

    Versions are compared by a digest of their columns (NULL equal to NULL, NaN
    equal to NaN), so the shuffle carries 32 bytes per row instead of the full
    version with its long texts.  The first aggregation collapses identical
    (id, version, batch) rows map-side; the distinct counts then run over that
    smaller set.
    """
    rows = event_rows(spark, tables_dir).where(F.col("event_id").isNotNull())
    level1 = rows.groupBy("event_id", version_digest(rows, VERSION).alias("_v"), *BATCH).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    per_id = level1.groupBy("event_id").agg(
        F.sum("_n").alias("occurrences"),
        F.count_distinct("_v").alias("versions"),
        F.count_distinct(F.struct(*BATCH)).alias("batches"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )
    return per_id.where(F.col("occurrences") >= 2)


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, COUNT(*) AS occurrences,
       COUNT(DISTINCT (user_id, event_type, amount, event_time, channel, props)) AS versions,
       COUNT(DISTINCT (dataset, batch_date)) AS batches,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM event_rows WHERE event_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each batch delivered twice or more: ids added, removed, changed, unchanged.

    Compares the first and last delivery.  An id's versions in each delivery
    are compared as sets through aggregation only: each (id, version) records
    whether it occurs in the first and in the last delivery, so no id's rows are
    ever collected into a list.
    """
    rows = event_rows(spark, tables_dir)
    deliveries = rows.groupBy(*BATCH).agg(
        F.count_distinct("loaded_at").alias("_deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("_deliveries") >= 2)
    ends = rows.where(F.col("event_id").isNotNull()).join(deliveries, BATCH).where(
        (F.col("loaded_at") == F.col("first_loaded_at"))
        | (F.col("loaded_at") == F.col("last_loaded_at"))
    )
    in_first = (F.col("loaded_at") == F.col("first_loaded_at")).cast("int")
    in_last = (F.col("loaded_at") == F.col("last_loaded_at")).cast("int")
    per_version = ends.groupBy(*BATCH, "event_id", version_digest(rows, VERSION).alias("_v")).agg(
        F.max(in_first).alias("_f"), F.max(in_last).alias("_l")
    )
    per_id = per_version.groupBy(*BATCH, "event_id").agg(
        F.max("_f").alias("_in_first"),
        F.max("_l").alias("_in_last"),
        F.min(F.col("_f") * F.col("_l")).alias("_all_shared"),
    )
    both = (F.col("_in_first") == 1) & (F.col("_in_last") == 1)
    counts = per_id.groupBy(*BATCH).agg(
        F.count(F.when((F.col("_in_last") == 1) & (F.col("_in_first") == 0), 1)).alias("added"),
        F.count(F.when((F.col("_in_first") == 1) & (F.col("_in_last") == 0), 1)).alias("removed"),
        F.count(F.when(both & (F.col("_all_shared") == 0), 1)).alias("changed"),
        F.count(F.when(both & (F.col("_all_shared") == 1), 1)).alias("unchanged"),
    )
    out = deliveries.join(counts, BATCH, "left")
    return out.select(
        *BATCH,
        "first_loaded_at",
        "last_loaded_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


REDELIVERY_DIFF_SQL = """
WITH d AS (
  SELECT dataset, batch_date, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
  FROM event_rows GROUP BY 1, 2 HAVING COUNT(DISTINCT loaded_at) >= 2),
v AS (
  SELECT DISTINCT r.dataset, r.batch_date, r.event_id,
         CASE WHEN r.loaded_at = d.first_loaded_at THEN 'f' ELSE 'l' END AS side,
         r.user_id, r.event_type, r.amount, r.event_time, r.channel, r.props
  FROM event_rows r JOIN d USING (dataset, batch_date)
  WHERE r.event_id IS NOT NULL AND r.loaded_at IN (d.first_loaded_at, d.last_loaded_at)),
s AS (
  SELECT dataset, batch_date, event_id, side,
         list_sort(list(md5(concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '~'),
              coalesce(event_type, '~'), coalesce(CAST(amount AS VARCHAR), '~'),
              coalesce(CAST(event_time AS VARCHAR), '~'), coalesce(channel, '~'),
              coalesce(props, '~'))))) AS versions
  FROM v GROUP BY ALL),
p AS (
  SELECT coalesce(f.dataset, l.dataset) AS dataset, coalesce(f.batch_date, l.batch_date) AS batch_date,
         f.versions AS fv, l.versions AS lv
  FROM (SELECT * FROM s WHERE side = 'f') f
  FULL JOIN (SELECT * FROM s WHERE side = 'l') l USING (dataset, batch_date, event_id))
SELECT d.dataset, d.batch_date, d.first_loaded_at, d.last_loaded_at,
       COUNT(*) FILTER (WHERE fv IS NULL AND lv IS NOT NULL) AS added,
       COUNT(*) FILTER (WHERE lv IS NULL AND fv IS NOT NULL) AS removed,
       COUNT(*) FILTER (WHERE fv IS NOT NULL AND lv IS NOT NULL AND fv <> lv) AS changed,
       COUNT(*) FILTER (WHERE fv IS NOT NULL AND lv IS NOT NULL AND fv = lv) AS unchanged
FROM d LEFT JOIN p USING (dataset, batch_date)
GROUP BY ALL
"""


def type_normalizer():
    """Arrow-batched UDF: NFKC, then surrounding white space removed, then lower case.

    NFKC folds full-width letters and the no-break space; ``strip`` removes any
    Unicode white space around the value.  The function is built here so that
    it travels to the Python workers by value and needs only the standard
    library there.
    """

    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda s: unicodedata.normalize("NFKC", s).strip().lower())

    return F.pandas_udf(normalize, T.StringType())


def event_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event type spellings that collapse to the same normalised type.

    Rows are first counted per raw spelling; the Unicode normalisation then runs
    as an Arrow-batched UDF over distinct spellings only, never per row.
    """
    types = (
        event_rows(spark, tables_dir)
        .where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("normalized_type", type_normalizer()("event_type"))
    )
    shared = (
        types.groupBy("normalized_type")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )
    return types.join(shared, "normalized_type").select(
        "normalized_type", "event_type", "events", "variants"
    )


def missing_batch_dates(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2026, 1, 1),
    last: dt.date = dt.date(2026, 3, 31),
) -> DataFrame:
    """(dataset, date) pairs of the span with no loaded rows and no landing data.

    The calendar is generated per configured dataset with ``sequence``; present
    pairs come from both the history and landing file paths; an anti join keeps
    the rest.
    """
    datasets = dataset_profiles(spark, tables_dir).select("dataset").distinct()
    calendar = datasets.select(
        "dataset",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(
            "batch_date"
        ),
    )
    loaded = event_rows(spark, tables_dir).select(*BATCH)
    # Paths are made distinct first, so the path pattern runs once per file.
    b = batch_of_path("file_path")
    landed = (
        event_lines(spark, tables_dir)
        .where(F.col("line_no") > 1)
        .select("file_path")
        .distinct()
        .select(b["dataset"].alias("dataset"), b["batch_date"].alias("batch_date"))
    )
    present = loaded.unionByName(landed).distinct()
    return calendar.join(present, BATCH, "left_anti")


MISSING_BATCH_DATES_SQL = """
WITH cal AS (
  SELECT dataset, CAST(d AS DATE) AS batch_date
  FROM (SELECT DISTINCT dataset FROM dataset_profiles),
       generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY) g(d)),
landed AS (
  SELECT regexp_extract(file_path, '([^/]+)_([0-9]{4})_([0-9]{2})_([0-9]{2})\\.csv/[^/]+$', 1) AS dataset,
         CAST(regexp_extract(file_path, '([^/]+)_([0-9]{4})_([0-9]{2})_([0-9]{2})\\.csv/[^/]+$', 2) || '-' ||
              regexp_extract(file_path, '([^/]+)_([0-9]{4})_([0-9]{2})_([0-9]{2})\\.csv/[^/]+$', 3) || '-' ||
              regexp_extract(file_path, '([^/]+)_([0-9]{4})_([0-9]{2})_([0-9]{2})\\.csv/[^/]+$', 4) AS DATE) AS batch_date
  FROM event_lines WHERE line_no > 1)
SELECT * FROM cal
WHERE (dataset, batch_date) NOT IN (SELECT (dataset, batch_date) FROM event_rows)
  AND (dataset, batch_date) NOT IN (SELECT (dataset, batch_date) FROM landed)
"""


def normalized_type_tier_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per normalised event type and amount tier.

    Spellings that differ only in letter case, Unicode width or surrounding
    white space count as one type, so a dashboard shows one row per real type.
    Rows are counted per (raw type, tier) first, so the normalisation UDF runs
    once per distinct pair, never per row.
    """
    rows = drop_untyped(event_rows(spark, tables_dir).select("event_type", "amount"))
    rows = rows.withColumn("amount_category", amount_tier("amount"))
    per_raw = rows.groupBy("event_type", "amount_category").agg(F.count(F.lit(1)).alias("_n"))
    normalized = per_raw.withColumn("normalized_type", type_normalizer()("event_type"))
    return normalized.groupBy("normalized_type", "amount_category").agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("spellings")
    )


def batch_status_by_date(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2026, 1, 1),
    last: dt.date = dt.date(2026, 3, 31),
) -> DataFrame:
    """Where each configured dataset's batch of each date stands.

    Per (dataset, date) of the span: loaded history rows and deliveries,
    landing files and their records, and notified files; ``status`` is
    ``loaded`` if history holds the batch, else ``landed`` if landing files
    hold records for it, else ``notified`` if a file was announced, else
    ``missing``.  Every source is first aggregated to one row per batch, so
    the joins run over tables the size of the calendar.
    """
    datasets = dataset_profiles(spark, tables_dir).select("dataset").distinct()
    calendar = datasets.select(
        "dataset",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("batch_date"),
    )
    history = event_rows(spark, tables_dir).groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("history_rows"), F.count_distinct("loaded_at").alias("deliveries")
    )
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    per_file = event_lines(spark, tables_dir).groupBy("file_path").agg(
        F.count(F.when((F.col("line_no") > 1) & (text != ""), 1)).alias("_records")
    )
    b = batch_of_path("file_path")
    landed = per_file.groupBy(b["dataset"].alias("dataset"), b["batch_date"].alias("batch_date")).agg(
        F.count(F.lit(1)).alias("landing_files"), F.sum("_records").alias("landing_records")
    )
    notified = (
        batch_arrivals(spark, tables_dir)
        .select("file_path")
        .distinct()
        .groupBy(b["dataset"].alias("dataset"), b["batch_date"].alias("batch_date"))
        .agg(F.count(F.lit(1)).alias("notified_files"))
    )
    joined = calendar.join(history, BATCH, "left").join(landed, BATCH, "left").join(notified, BATCH, "left")
    counts = ["history_rows", "deliveries", "landing_files", "landing_records", "notified_files"]
    out = joined.select(*BATCH, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    status = (
        F.when(F.col("history_rows") > 0, "loaded")
        .when(F.col("landing_records") > 0, "landed")
        .when(F.col("notified_files") > 0, "notified")
        .otherwise("missing")
    )
    return out.withColumn("status", status)


BATCH_STATUS_BY_DATE_SQL = """
WITH cal AS (
  SELECT dataset, CAST(d AS DATE) AS batch_date
  FROM (SELECT DISTINCT dataset FROM dataset_profiles),
       generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY) g(d)),
h AS (
  SELECT dataset, batch_date, COUNT(*) AS history_rows, COUNT(DISTINCT loaded_at) AS deliveries
  FROM event_rows GROUP BY 1, 2),
f AS (
  SELECT file_path,
         COUNT(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS records
  FROM event_lines GROUP BY 1),
l AS (
  SELECT regexp_extract(file_path, '([^/]+)_[0-9]{4}_[0-9]{2}_[0-9]{2}\\.csv/[^/]+$', 1) AS dataset,
         CAST(strptime(regexp_extract(file_path, '_([0-9]{4}_[0-9]{2}_[0-9]{2})\\.csv/[^/]+$', 1), '%Y_%m_%d') AS DATE) AS batch_date,
         COUNT(*) AS landing_files, SUM(records) AS landing_records
  FROM f GROUP BY 1, 2),
n AS (
  SELECT regexp_extract(file_path, '([^/]+)_[0-9]{4}_[0-9]{2}_[0-9]{2}\\.csv/[^/]+$', 1) AS dataset,
         CAST(strptime(regexp_extract(file_path, '_([0-9]{4}_[0-9]{2}_[0-9]{2})\\.csv/[^/]+$', 1), '%Y_%m_%d') AS DATE) AS batch_date,
         COUNT(DISTINCT file_path) AS notified_files
  FROM batch_arrivals GROUP BY 1, 2)
SELECT cal.dataset, cal.batch_date,
       COALESCE(history_rows, 0) AS history_rows, COALESCE(deliveries, 0) AS deliveries,
       COALESCE(landing_files, 0) AS landing_files, COALESCE(landing_records, 0) AS landing_records,
       COALESCE(notified_files, 0) AS notified_files,
       CASE WHEN COALESCE(history_rows, 0) > 0 THEN 'loaded'
            WHEN COALESCE(landing_records, 0) > 0 THEN 'landed'
            WHEN COALESCE(notified_files, 0) > 0 THEN 'notified' ELSE 'missing' END AS status
FROM cal LEFT JOIN h USING (dataset, batch_date) LEFT JOIN l USING (dataset, batch_date)
LEFT JOIN n USING (dataset, batch_date)
"""
