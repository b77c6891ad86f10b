"""Checks of the landing area: headers, line shapes, inferred types, manifests.

These read raw landing lines and notifications before anything is loaded, to
tell the sender what to fix and to decide which files are safe to load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_events.functions import csvtext
from daily_events.functions.times import wall_micros
from daily_events.schema import LANDING_COLUMNS, STANDARD_HEADER
from daily_events.session import fresh_dir, settled
from daily_events.sources import landing
from daily_events.sources.batches import resolve_names
from daily_events.sources.tables import batch_arrivals, event_lines


def _array_of(names) -> Column:
    return F.array(*[F.lit(n) for n in names])


def header_drift_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header against the standard one: missing, extra, order, exact."""
    h = landing.headers(event_lines(spark, tables_dir))
    std = _array_of(LANDING_COLUMNS)
    names = F.col("names")
    present_std = F.filter(std, lambda x: F.array_contains(names, x))
    std_in_header = F.filter(names, lambda x: F.array_contains(std, x))
    return h.select(
        "file_path",
        "header",
        present_std.alias("_present"),
        F.filter(std, lambda x: ~F.array_contains(names, x)).alias("missing_columns"),
        F.filter(names, lambda x: ~F.array_contains(std, x)).alias("extra_columns"),
        (std_in_header == present_std).alias("same_order"),
        (F.col("header") == F.lit(STANDARD_HEADER)).alias("exact_match"),
    ).drop("_present")


def malformed_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, short and long lines per file, against the field count of its header.

    Lines are first counted per (file, field count, blank) in each task, so the
    shuffle carries a handful of rows per file; only then is each file's header
    width joined in.
    """
    lines = event_lines(spark, tables_dir)
    text = csvtext.strip_cr(F.col("line"))
    shape = lines.groupBy(
        "file_path",
        (F.col("line_no") == 1).alias("_header"),
        (text == "").alias("_blank"),
        F.size(csvtext.split_fields(text)).alias("_fields"),
    ).agg(F.count(F.lit(1)).alias("_lines"))
    width = shape.where("_header").groupBy("file_path").agg(F.max("_fields").alias("_h"))
    body = shape.where(~F.col("_header")).join(width, "file_path", "left")
    counts = body.groupBy("file_path").agg(
        F.sum("_lines").alias("data_lines"),
        F.sum(F.when(F.col("_blank"), F.col("_lines"))).alias("blank_lines"),
        F.sum(F.when(~F.col("_blank") & (F.col("_fields") < F.col("_h")), F.col("_lines"))).alias(
            "short_lines"
        ),
        F.sum(F.when(F.col("_fields") > F.col("_h"), F.col("_lines"))).alias("long_lines"),
    )
    files = shape.select("file_path").distinct()
    return files.join(counts, "file_path", "left").select(
        "file_path",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("data_lines", "blank_lines", "short_lines", "long_lines")
        ],
    )


def _inferred_type(value: Column) -> list[Column]:
    """Per value, whether it reads as each candidate type (in widening order)."""
    is_int_text = value.rlike(csvtext.INTEGER_PATTERN)
    is_date = value.rlike(csvtext.DATE_PATTERN)
    return [
        (is_int_text & value.try_cast("int").isNotNull()).alias("_int"),
        (is_int_text & value.try_cast("bigint").isNotNull()).alias("_bigint"),
        (value.rlike(csvtext.DECIMAL_PATTERN) | (value == "NaN")).alias("_double"),
        F.lower(value).isin("true", "false").alias("_boolean"),
        is_date.alias("_date"),
        (is_date | value.rlike(csvtext.TIMESTAMP_PATTERN)).alias("_timestamp"),
    ]


def csv_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type each header column of each file would get from all of its values.

    Records are exploded into (file, position, value), and one aggregation per
    (file, position) folds the type tests of the values, combined map-side before
    the shuffle.  It holds flags and a count only, so no text is sorted.  The few
    header names then pick their positions; positions past the header drop out.
    """
    lines = event_lines(spark, tables_dir)
    cells = landing.data_lines(lines).select("file_path", F.posexplode(csvtext.split_fields(F.col("text"))).alias("_pos", "_raw"))
    value = F.col("_v")
    tests = cells.select("file_path", "_pos", csvtext.field_value(F.col("_raw")).alias("_v"))
    tests = tests.select("file_path", "_pos", "_v", *_inferred_type(value))
    names = ("_int", "_bigint", "_double", "_boolean", "_date", "_timestamp")
    folded = tests.groupBy("file_path", "_pos").agg(
        F.count(value).alias("_values"),
        *[F.bool_and(F.when(value.isNotNull(), F.col(c))).alias(c) for c in names],
    )
    named = landing.headers(lines).select("file_path", F.posexplode(F.split("header", ",")).alias("_pos", "column_name"))
    folded = named.join(folded, ["file_path", "_pos"], "left").fillna(0, ["_values"])
    t = (
        F.when(F.col("_values") == 0, "string")
        .when(F.col("_int"), "int")
        .when(F.col("_bigint"), "bigint")
        .when(F.col("_double"), "double")
        .when(F.col("_boolean"), "boolean")
        .when(F.col("_date"), "date")
        .when(F.col("_timestamp"), "timestamp")
        .otherwise("string")
    )
    return folded.select(
        "file_path",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        "column_name",
        t.alias("inferred_type"),
    )


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notified files against the lines present: missing, empty, miscounted, ok."""
    arrivals = batch_arrivals(spark, tables_dir)
    latest = F.max_by(
        F.struct("size_bytes", "declared_rows"), F.struct("arrived_at", "arrival_id")
    )
    notified = arrivals.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.min("arrived_at").alias("first_arrived_at"),
        latest.alias("_latest"),
    )
    text = csvtext.strip_cr(F.col("line"))
    present = (
        event_lines(spark, tables_dir)
        .groupBy("file_path")
        .agg(F.count(F.when((F.col("line_no") > 1) & (text != ""), 1)).alias("_actual"))
    )
    j = notified.join(present, "file_path", "left")
    size, declared = F.col("_latest.size_bytes"), F.col("_latest.declared_rows")
    actual = F.coalesce(F.col("_actual"), F.lit(0))
    status = (
        F.when(size == 0, "empty")
        .when(F.col("_actual").isNull(), "missing")
        .when(declared.isNull(), "unknown")
        .when(declared != actual, "mismatch")
        .otherwise("ok")
    )
    return j.select(
        "file_path",
        "notifications",
        "first_arrived_at",
        size.alias("size_bytes"),
        declared.alias("declared_rows"),
        actual.cast("bigint").alias("actual_rows"),
        status.alias("status"),
    )


MANIFEST_RECONCILIATION_SQL = """
WITH a AS (
  SELECT file_path, COUNT(*) AS notifications, MIN(arrived_at) AS first_arrived_at,
         arg_max(size_bytes, (arrived_at, arrival_id)) AS size_bytes,
         arg_max(declared_rows, (arrived_at, arrival_id)) AS declared_rows
  FROM batch_arrivals GROUP BY 1),
l AS (
  SELECT file_path,
         COUNT(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS actual
  FROM event_lines GROUP BY 1)
SELECT a.file_path, notifications, first_arrived_at, size_bytes, declared_rows,
       COALESCE(l.actual, 0) AS actual_rows,
       CASE WHEN size_bytes = 0 THEN 'empty' WHEN l.actual IS NULL THEN 'missing'
            WHEN declared_rows IS NULL THEN 'unknown'
            WHEN declared_rows <> COALESCE(l.actual, 0) THEN 'mismatch' ELSE 'ok' END AS status
FROM a LEFT JOIN l USING (file_path)
"""


def arrival_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between the end of each file's batch day and its first notification."""
    arrivals = batch_arrivals(spark, tables_dir)
    per_file = arrivals.groupBy("file_path").agg(
        F.min("dataset").alias("dataset"), F.min("arrived_at").alias("first_arrived_at")
    )
    day = landing.batch_of_path("file_path")["batch_date"]
    day_end = F.date_add(day, 1).cast("timestamp_ntz")
    # Wall-clock microseconds, so no session time zone or clock change enters.
    hours = (wall_micros(F.col("first_arrived_at")) - wall_micros(day_end)) / F.lit(3_600_000_000.0)
    return per_file.select(
        "file_path",
        "dataset",
        day.alias("batch_date"),
        "first_arrived_at",
        hours.alias("hours_after_day_end"),
        (hours > 24).alias("late"),
    )


ARRIVAL_LATENCY_SQL = """
SELECT file_path, dataset, batch_date, first_arrived_at,
       epoch_us(first_arrived_at - (batch_date + INTERVAL 1 DAY)) / 3600000000.0 AS hours_after_day_end,
       epoch_us(first_arrived_at - (batch_date + INTERVAL 1 DAY)) / 3600000000.0 > 24 AS late
FROM (
  SELECT file_path, MIN(dataset) AS dataset, MIN(arrived_at) AS first_arrived_at,
         CAST(strptime(regexp_extract(file_path, '_([0-9]{4}_[0-9]{2}_[0-9]{2})\\.csv/[^/]+$', 1),
                       '%Y_%m_%d') AS DATE) AS batch_date
  FROM batch_arrivals GROUP BY 1)
"""


def batch_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each notification's batch key, file name and view names, NULL when invalid."""
    arrivals = batch_arrivals(spark, tables_dir)
    names = resolve_names(F.col("dataset"), F.col("process_date"))
    return arrivals.select("arrival_id", *[c.alias(k) for k, c in names.items()])


BATCH_NAME_RESOLUTION_SQL = """
SELECT arrival_id, valid,
       CASE WHEN valid THEN k END AS batch_key,
       CASE WHEN valid THEN dataset || '_' || k || '.csv' END AS file_name,
       CASE WHEN valid THEN dataset || '_' || k END AS raw_view,
       CASE WHEN valid THEN dataset || '_transformed_' || k END AS transformed_view
FROM (
  SELECT arrival_id, dataset, replace(process_date, '-', '_') AS k,
         COALESCE(regexp_matches(dataset, '^[a-z][a-z0-9_]*$')
           AND (regexp_matches(process_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                OR regexp_matches(process_date, '^[0-9]{4}_[0-9]{2}_[0-9]{2}$'))
           AND try_strptime(replace(process_date, '_', '-'), '%Y-%m-%d') IS NOT NULL, false) AS valid
  FROM batch_arrivals)
"""


def validate_records(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its first failed check, or NULL if valid.

    Checks in order: field count against the header, missing event type, event
    id not an integer, amount present but not a number, event time present but
    not a timestamp.  Values keep their text columns, so clean records can be
    loaded and quarantined ones inspected.  The headers are written as a small
    work table first, so Spark sends them to the lines instead of shuffling all text.
    """
    heads = landing.headers(lines).select(
        "file_path",
        F.size("names").alias("_width"),
        landing.column_positions(F.col("names")).alias("_pos"),
    )
    data = landing.data_lines(lines).join(settled(lines.sparkSession, heads, "headers"), "file_path")
    split = data.select(
        "file_path", "line_no", "text", "_width", "_pos",
        csvtext.split_fields(F.col("text")).alias("_fields"),
    )
    with_fields = split.select(
        "file_path",
        "line_no",
        "text",
        "_width",
        "_pos",
        F.size("_fields").alias("_count"),
        csvtext.field_values(F.col("_fields"), doubled_quotes=True).alias("_all"),
    )
    values = {c: F.get(F.col("_all"), F.col("_pos")[i]) for i, c in enumerate(LANDING_COLUMNS)}
    reason = (
        F.when(F.col("_count") != F.col("_width"), "field_count")
        .when(values["event_type"].isNull(), "missing_event_type")
        .when(~F.coalesce(csvtext.is_integer_text(values["event_id"]), F.lit(False)), "bad_event_id")
        .when(values["amount"].isNotNull() & ~csvtext.is_amount_text(values["amount"]), "bad_amount")
        .when(
            values["event_time"].isNotNull() & ~csvtext.is_timestamp_text(values["event_time"]),
            "bad_event_time",
        )
    )
    return with_fields.select(
        "file_path",
        "line_no",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "text",
        *[v.alias(c) for c, v in values.items()],
    )


def quarantine_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per landing file and validation outcome (reason NULL: valid).

    The daily report a sender gets about its files; counts are combined
    map-side per (file, reason).
    """
    checked = validate_records(event_lines(spark, tables_dir))
    return checked.groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("records"))


def batch_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every landing record, write clean and quarantine tables, report.

    Returns the outcome per record read back from the written tables.
    """
    from daily_events.plans.loads import quarantine_landing

    out = quarantine_landing(spark, event_lines(spark, tables_dir), fresh_dir(spark, "quarantine"))
    return out["checked"].select("file_path", "line_no", "valid", "reason")
