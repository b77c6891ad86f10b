"""The daily batch jobs: extract, transform, both, and the single entry point.

``extract`` finds one dataset's batch for a process date in the directory
configured for a location profile, parses its CSV files and publishes the rows
as the raw view ``<dataset>_<yyyy_mm_dd>``.  ``transform`` reads that view, drops
events without a type, adds the calendar date and the amount tier and publishes
``<dataset>_transformed_<yyyy_mm_dd>``.  ``run_daily_job`` validates its
arguments and runs either job, or both, by name.

The functions named like the jobs take DataFrames and a ``Batch``; the functions
ending in ``_query`` bind them to a tables directory with their usual defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_events.operators.enrich import enrich_events
from daily_events.operators.views import preview, publish, read_view, show_preview
from daily_events.schema import ENRICHED_COLUMNS, HISTORY_COLUMNS, LANDING_COLUMNS, STANDARD_HEADER
from daily_events.sources import landing
from daily_events.sources.batches import (
    Batch,
    Config,
    batch_lines,
    configured_dir,
    default_profile,
    require_files,
)
from daily_events.sources.csvfiles import split_records
from daily_events.sources.tables import dataset_profiles, event_lines, event_rows

JOBS = ("extract", "transform", "extract_transform")


# --- Library jobs ------------------------------------------------------------------


def extract(
    spark: SparkSession,
    lines: DataFrame | None,
    config: Config,
    batch: Batch,
    profile: str | None = None,
    show: bool = True,
) -> DataFrame:
    """Read a batch's landing files, publish them as the raw view and return them.

    The files are read from ``lines``, a table of landing lines, or without one
    from the batch's folder, where Spark splits large files over many tasks.
    ``config`` names each dataset's folder per profile (profiles table, mapping
    or YAML path); an unset ``profile`` comes from ``default_profile``.  Fails
    with ``KeyError`` for an unknown dataset or profile and with
    ``FileNotFoundError`` when the batch has no file.
    """
    root = configured_dir(config, batch.dataset, default_profile(profile))
    if lines is None:
        rows = split_records(spark, [batch.directory(root)]).drop("file_path")
    else:
        files = batch_lines(lines, root, batch)
        require_files(files, batch.directory(root))
        rows = landing.typed_records(files, keep=())
    publish(rows, batch.raw_view)
    if show:
        show_preview(rows)
    return rows


def transform(spark: SparkSession, batch: Batch, lenient: bool = False, show: bool = True) -> DataFrame:
    """Enrich the batch's raw view and publish it as the transformed view.

    The raw view stays as it is.  Without a raw view the error names it and says
    to run extract first.
    """
    raw = read_view(spark, batch.raw_view, hint="run extract for this batch first")
    out = enrich_events(raw, lenient=lenient)
    publish(out, batch.transformed_view)
    if show:
        show_preview(out)
    return out


def extract_transform(
    spark: SparkSession,
    lines: DataFrame | None,
    config: Config,
    batch: Batch,
    profile: str | None = None,
    show: bool = True,
    lenient: bool = False,
) -> DataFrame:
    """Extract then transform one batch in this session; extract errors stop both."""
    extract(spark, lines, config, batch, profile, show)
    return transform(spark, batch, lenient=lenient, show=show)


def run_daily_job(
    spark: SparkSession,
    lines: DataFrame | None,
    config: Config,
    dataset: str,
    process_date: str,
    job: str = "extract_transform",
    profile: str | None = None,
    show: bool = True,
    lenient: bool = False,
) -> DataFrame:
    """Validate the arguments, then run ``extract``, ``transform`` or both by name.

    An unknown job, a malformed dataset or an impossible date is a
    ``ValueError`` raised before anything is read.  ``lenient`` lets the
    transform turn text that is no valid amount or time into NULL.
    """
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; expected one of {', '.join(JOBS)}")
    batch = Batch(dataset, process_date)
    if job == "extract":
        return extract(spark, lines, config, batch, profile, show)
    if job == "transform":
        return transform(spark, batch, lenient=lenient, show=show)
    return extract_transform(spark, lines, config, batch, profile, show, lenient)


def enriched_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The daily job on many batch folders ``<dir>/<dataset>_<yyyy_mm_dd>.csv`` at once.

    Returns their enriched events with the dataset and batch date that each folder
    names.  Folders are read as ``split_records`` reads them, in one Spark job.
    """
    rows = landing.with_batch(split_records(spark, folders))
    return enrich_events(rows, keep=("dataset", "batch_date"))


# --- Landing scans -------------------------------------------------------------


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing record with its values as text, matched to columns by header."""
    return landing.records(event_lines(spark, tables_dir), markers_in_event_id=True)


def csv_scan_tolerant_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``csv_scan``, accepting doubled as well as backslash-escaped quotes."""
    return landing.records(event_lines(spark, tables_dir), doubled_quotes=True)


def dated_batch_scan(
    spark: SparkSession,
    tables_dir: str,
    root: str = "data/raw",
    dataset: str = "events",
    process_date: str = "2026-03-21",
) -> DataFrame:
    """Text records of one batch's files directly under ``root``; no file is an error."""
    batch = Batch(dataset, process_date)
    files = batch_lines(event_lines(spark, tables_dir), root, batch)
    require_files(files, batch.directory(root))
    return landing.records(files, keep=())


def configured_dataset_scan(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "events",
    profile: str = "local",
    process_date: str = "2026-03-21",
) -> DataFrame:
    """Text records of a batch read from the directory configured for the profile."""
    batch = Batch(dataset, process_date)
    root = configured_dir(dataset_profiles(spark, tables_dir), dataset, profile)
    files = batch_lines(event_lines(spark, tables_dir), root, batch)
    require_files(files, batch.directory(root))
    return landing.records(files, keep=())


def declared_header() -> Column:
    """True for a header that names the declared columns in order (case ignored)."""
    return F.lower(F.col("header")) == F.lit(STANDARD_HEADER.lower())


def accepted_headers(lines: DataFrame) -> DataFrame:
    """Files whose header is exactly the declared columns in order (case ignored)."""
    return landing.headers(lines).where(declared_header()).select("file_path")


def rejected_headers(lines: DataFrame) -> DataFrame:
    """Files rejected by the declared schema, with the header they carry."""
    return landing.headers(lines).where(~declared_header()).select("file_path", "header")


def declared_schema_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files the declared schema rejects, with the header they carry."""
    return rejected_headers(event_lines(spark, tables_dir))


DECLARED_SCHEMA_REJECTED_FILES_SQL = """
SELECT file_path, regexp_replace(line, '\\r$', '') AS header
FROM event_lines
WHERE line_no = 1
  AND lower(regexp_replace(line, '\\r$', '')) <> 'event_id,user_id,event_type,amount,event_time,channel,props'
"""


def declared_schema_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the files whose header matches the declared schema.

    Files with any other header are left out whole (see ``rejected_headers``);
    columns are never assigned by position across differing headers.
    """
    lines = event_lines(spark, tables_dir)
    rows = landing.typed_records(lines, header_filter=declared_header())
    return rows.select(*LANDING_COLUMNS, "file_path")


def multi_date_scan(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "events",
    first: dt.date = dt.date(2026, 3, 18),
    last: dt.date = dt.date(2026, 3, 24),
) -> DataFrame:
    """Typed records of a dataset's batches for a date range, tagged with batch date.

    Files are chosen by their directory name in any parent directory, with one
    cheap test on the path that reaches both sides of the header join.
    """
    Batch(dataset, first.isoformat())
    in_range = landing.in_batches(dataset, first.strftime("%Y_%m_%d"), last.strftime("%Y_%m_%d"))
    rows = landing.typed_records(event_lines(spark, tables_dir), files=in_range)
    return landing.with_batch(rows).select(*LANDING_COLUMNS, "batch_date")


def landing_enriched(
    lines: DataFrame,
    keep: tuple[str, ...] = ("dataset", "batch_date"),
    files: landing.FileChoice = None,
    header_filter: Column | None = None,
) -> DataFrame:
    """Enriched landing records tagged with dataset and batch date from their path."""
    rows = landing.typed_records(lines, files=files, header_filter=header_filter)
    return enrich_events(landing.with_batch(rows), keep=keep)


def history_and_landing_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded history and parsed landing files as one enriched set, tagged by source."""
    keep = ("dataset", "batch_date")
    history = enrich_events(event_rows(spark, tables_dir), keep=keep).withColumn(
        "source", F.lit("history")
    )
    landed = landing_enriched(event_lines(spark, tables_dir), keep).withColumn(
        "source", F.lit("landing")
    )
    return history.unionByName(landed)


# --- Job queries -------------------------------------------------------------------


def extract_query(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "events",
    process_date: str = "2026-03-21",
    profile: str = "local",
) -> DataFrame:
    """Run extract on a landing batch and return the raw view read back."""
    batch = Batch(dataset, process_date)
    extract(
        spark,
        event_lines(spark, tables_dir),
        dataset_profiles(spark, tables_dir),
        batch,
        profile,
    )
    return read_view(spark, batch.raw_view)


def extract_transform_query(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "events",
    process_date: str = "2026-03-21",
    profile: str = "local",
) -> DataFrame:
    """Run extract and transform on a landing batch; the transformed view read back."""
    batch = Batch(dataset, process_date)
    extract_transform(
        spark, event_lines(spark, tables_dir), dataset_profiles(spark, tables_dir), batch, profile
    )
    return read_view(spark, batch.transformed_view)


def run_daily_job_query(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "events",
    process_date: str = "2026-03-21",
    job: str = "extract_transform",
    profile: str = "local",
) -> DataFrame:
    """The single entry point on a landing batch with its default job."""
    return run_daily_job(
        spark,
        event_lines(spark, tables_dir),
        dataset_profiles(spark, tables_dir),
        dataset,
        process_date,
        job,
        profile,
    )


def history_batch(spark: SparkSession, tables_dir: str, batch: Batch) -> DataFrame:
    """A loaded batch's history rows, all deliveries; the filter reaches the scan."""
    rows = event_rows(spark, tables_dir)
    return rows.where(
        (F.col("dataset") == batch.dataset) & (F.col("batch_date") == F.lit(batch.day))
    )


def view_scan(
    spark: SparkSession, tables_dir: str, dataset: str = "events", process_date: str = "2026-03-10"
) -> DataFrame:
    """Publish two loaded batches as raw views and read one back by its name."""
    batch = Batch(dataset, process_date)
    other = Batch(dataset, (batch.day - dt.timedelta(days=1)).isoformat())
    publish(history_batch(spark, tables_dir, other), other.raw_view)
    publish(history_batch(spark, tables_dir, batch), batch.raw_view)
    return read_view(spark, batch.raw_view).select(*HISTORY_COLUMNS)


def publish_raw_view(
    spark: SparkSession, tables_dir: str, dataset: str = "events", process_date: str = "2026-03-10"
) -> DataFrame:
    """Publish a decoy under the batch's view name, replace it, read the name back."""
    batch = Batch(dataset, process_date)
    decoy = Batch(dataset, (batch.day - dt.timedelta(days=1)).isoformat())
    publish(history_batch(spark, tables_dir, decoy), batch.raw_view)
    publish(history_batch(spark, tables_dir, batch), batch.raw_view)
    return spark.table(batch.raw_view)


def transform_query(
    spark: SparkSession, tables_dir: str, dataset: str = "events", process_date: str = "2026-03-10"
) -> DataFrame:
    """Publish a loaded batch as its raw view, then run transform alone on it."""
    batch = Batch(dataset, process_date)
    publish(history_batch(spark, tables_dir, batch), batch.raw_view)
    transform(spark, batch)
    return spark.table(batch.transformed_view)


def publish_transformed_view(
    spark: SparkSession, tables_dir: str, dataset: str = "events", process_date: str = "2026-03-10"
) -> DataFrame:
    """Publish the enriched batch as its transformed view; the raw view stays."""
    batch = Batch(dataset, process_date)
    publish(history_batch(spark, tables_dir, batch), batch.raw_view)
    transform(spark, batch, show=False)
    return spark.table(batch.transformed_view).select(*ENRICHED_COLUMNS)


def preview_rows(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "events",
    process_date: str = "2026-03-10",
    n: int = 20,
) -> DataFrame:
    """Up to ``n`` rows of a loaded batch, unaltered; which rows is not defined."""
    batch = Batch(dataset, process_date)
    return preview(history_batch(spark, tables_dir, batch), n)


# SQL stating the view and transform queries over the default loaded batch.
BATCH_ROWS_SQL = """
SELECT * FROM event_rows WHERE dataset = 'events' AND batch_date = DATE '2026-03-10'
"""

BATCH_ENRICHED_SQL = """
SELECT event_id, user_id, event_type, amount, event_time, CAST(event_time AS DATE) AS event_date,
       CASE WHEN amount IS NULL THEN 'LOW' WHEN isnan(amount) OR amount >= 1000 THEN 'HIGH'
            WHEN amount >= 500 THEN 'MEDIUM' ELSE 'LOW' END AS amount_category
FROM event_rows
WHERE dataset = 'events' AND batch_date = DATE '2026-03-10' AND event_type IS NOT NULL
"""
