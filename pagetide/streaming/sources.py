"""Streaming sources of landed dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.bronze import BRONZE_SCHEMA

LANDED_LINE_SCHEMA = ("file_path string, domain_code string, page_title string, count_views string, "
                      "response_size string, landed_at timestamp")


def landed_lines_stream(spark: SparkSession, landing_dir: str, *, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines arriving as Parquet files in ``landing_dir`` (the landed-line
    schema).  Spark's file source picks up new files in modification-time order."""
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def bronze_stream(spark: SparkSession, root: str, *, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly gzip dump files as they land under ``root/year=/month=/day=``; each
    line carries its file path and the file's modification time as ``landed_at``."""
    reader = (spark.readStream.schema(BRONZE_SCHEMA).option("sep", " ").option("quote", "")
              .option("escape", ""))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.csv(root.rstrip("/") + "/year=*/month=*/day=*/*.gz")
    relative = F.regexp_extract(F.col("_metadata.file_path"),
                                r"((?:[^/]+/)?year=[0-9]+/month=[0-9]+/day=[0-9]+/[^/]+)$", 1)
    return lines.select(relative.alias("file_path"), "domain_code", "page_title", "count_views",
                        "response_size", F.col("_metadata.file_modification_time").alias("landed_at"))
