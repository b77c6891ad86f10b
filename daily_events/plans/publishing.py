"""Publish landing batches once all their notified files have arrived in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_events.operators.partitions import finish_change, read_table, replace_partitions
from daily_events.plans.jobs import landing_enriched
from daily_events.plans.loads import INCREMENTAL_COLUMNS, INCREMENTAL_SCHEMA
from daily_events.session import fresh_dir, path_exists, settled
from daily_events.sources import landing
from daily_events.sources.tables import batch_arrivals, event_lines

BATCH = ("dataset", "batch_date")
PUBLISHED = "dataset string, batch_date date, files bigint, data_lines bigint"


def checked_files(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Every notified or landed file with its batch and what is wrong with it.

    Returns file_path, dataset, batch_date, notified, declared_rows (by the file's latest
    notification), data_lines (lines after the header, null if the file has none at all) and
    fault: ``missing``, ``miscounted`` or null.  A lost file and an empty one look alike.
    """
    latest = F.max_by("declared_rows", F.struct("arrived_at", "arrival_id")).alias("declared_rows")
    notified = arrivals.groupBy("file_path").agg(latest).withColumn("notified", F.lit(True))
    landed = lines.groupBy("file_path").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    files = landing.with_batch(notified.join(landed, "file_path", "full"))
    fault = F.when(F.col("notified") & F.col("data_lines").isNull(), "missing").when(
        F.col("declared_rows") != F.col("data_lines"), "miscounted"
    )
    known = F.coalesce("notified", F.lit(False)).alias("notified")
    return files.where("dataset IS NOT NULL AND batch_date IS NOT NULL").select(
        "file_path", *BATCH, known, "declared_rows", "data_lines", fault.alias("fault")
    )


def publish_complete(spark: SparkSession, arrivals: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Run the daily job on every complete batch, and return the files that hold others back.

    A batch is complete if it has notified files and none of them is at fault; then all its
    files are read and replace its partition of ``table``.  Batches already published from
    the same files stay as they are, and those held back are looked at again in every run.
    The report has a row for each file at fault, and for each file of batches that nobody
    notified, with the fault ``unannounced``.
    """
    finish_change(spark, table)
    files = settled(spark, checked_files(arrivals, lines), "checked-files")
    batches = files.groupBy(*BATCH).agg(
        (F.bool_or("notified") & (F.count("fault") == 0)).alias("complete"),
        F.bool_or("notified").alias("announced"),
        F.count("data_lines").alias("files"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).alias("data_lines"),
    )
    complete = batches.where("complete").select(*BATCH, "files", "data_lines")
    log = f"{table}/_published"
    if path_exists(spark, log):
        complete = complete.join(spark.read.schema(PUBLISHED).parquet(log), complete.columns, "left_anti")
    complete = settled(spark, complete, "complete-batches")
    chosen = files.join(complete.select(*BATCH), list(BATCH), "left_semi").select("file_path")
    rows = landing_enriched(lines, keep=(*BATCH, "file_path"), files=chosen)
    replace_partitions(table, rows.select(*INCREMENTAL_COLUMNS), complete.select(*BATCH))
    complete.write.mode("append").parquet(log)

    held_back = files.join(batches.where("NOT complete").select(*BATCH, "announced"), list(BATCH))
    fault = F.when(F.col("announced"), F.col("fault")).otherwise("unannounced")
    return held_back.withColumn("fault", fault).where("fault IS NOT NULL").select(
        *BATCH, "file_path", "fault", "declared_rows", "data_lines"
    )


def complete_batches_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all complete landing batches into a fresh table; the table read back."""
    table = fresh_dir(spark, "published-batches")
    publish_complete(spark, batch_arrivals(spark, tables_dir), event_lines(spark, tables_dir), table)
    return read_table(spark, table, INCREMENTAL_SCHEMA, INCREMENTAL_COLUMNS)


#: Rows of each published file, without their values.  Blank lines are records of no file.
PUBLISHED_FILES_SQL = r"""
WITH named AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]+_\d{4}_\d{2}_\d{2})\.csv/[^/]+$', 1) AS batch
               FROM (SELECT file_path FROM batch_arrivals UNION ALL SELECT file_path FROM event_lines)),
notified AS (SELECT file_path, arg_max(struct_pack(n := declared_rows), (arrived_at, arrival_id)).n AS declared
             FROM batch_arrivals GROUP BY 1),
landed AS (SELECT file_path, COUNT(*) FILTER (WHERE line_no > 1) AS n FROM event_lines GROUP BY 1),
complete AS (
    SELECT batch FROM named JOIN notified USING (file_path) LEFT JOIN landed USING (file_path)
    WHERE batch <> '' GROUP BY batch HAVING bool_and(n IS NOT NULL AND (declared IS NULL OR declared = n)))
SELECT file_path FROM named JOIN complete USING (batch) JOIN landed USING (file_path) WHERE n > 0
"""
