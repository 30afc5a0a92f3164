"""Readers for the landed tables a pageview deployment keeps as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of one landed dump line: the raw fields plus where and when it landed.
DUMP_LINE_COLUMNS = ("file_path", "domain_code", "page_title", "count_views", "response_size", "landed_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of a landed hourly dump file."""
    return read_table(spark, data_dir, "dump_lines")


def dump_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fetch of a monthly listing page."""
    return read_table(spark, data_dir, "dump_listings")


def silver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals written by earlier runs: year, month, day, page_title, daily_views."""
    return read_table(spark, data_dir, "silver_days")


def report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows handed to the dashboard by outside producers."""
    return read_table(spark, data_dir, "report_feed")
