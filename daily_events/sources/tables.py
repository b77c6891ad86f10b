"""Parquet tables of a tables directory: ``<dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table.  Filters and column choices are pushed into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of loaded batches, one row per received event."""
    return read_table(spark, tables_dir, "event_rows")


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landing files not loaded yet: (file_path, line_no, line)."""
    return read_table(spark, tables_dir, "event_lines")


def batch_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery notifications for landing files."""
    return read_table(spark, tables_dir, "batch_arrivals")


def dataset_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured CSV directory per dataset and location profile."""
    return read_table(spark, tables_dir, "dataset_profiles")


def extract_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When landing batches were extracted, one row per run."""
    return read_table(spark, tables_dir, "extract_runs")
