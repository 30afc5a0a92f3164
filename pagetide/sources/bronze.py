"""Reader for landed hourly dump files in their native form.

A dump file is gzip text with one space-separated line per (project, title):
``domain_code page_title count_views response_size``.  Files are stored under
``bronze/year=YYYY/month=MM/day=DD/``, so Spark discovers year, month and day
as partition columns and prunes directories from filters on them.  gzip is not
splittable, so each file is one task; hourly files keep tasks small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType([
    T.StructField("domain_code", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("count_views", T.StringType()),
    T.StructField("response_size", T.StringType()),
])


def read_bronze(spark: SparkSession, root: str, *, year: int | None = None, month: int | None = None,
                day: int | None = None, quote: str = "") -> DataFrame:
    """Landed dump lines under ``root`` (the folder holding ``year=`` directories).

    Returns the landed-line schema: ``file_path`` is the file's path from the
    store folder on (``bronze/year=.../file.gz`` when ``root`` ends in
    ``bronze``) and ``landed_at`` is the file's modification time.  Titles are
    read verbatim: quoting is off unless ``quote`` is given.
    """
    reader = (spark.read.schema(BRONZE_SCHEMA)
              .option("sep", " ").option("quote", quote).option("escape", "")
              .option("mode", "PERMISSIVE").option("basePath", root))
    glob = root.rstrip("/") + "/" + "/".join([
        f"year={year:04d}" if year is not None else "year=*",
        f"month={month:02d}" if month is not None else "month=*",
        f"day={day:02d}" if day is not None else "day=*",
        "*.gz",
    ])
    lines = reader.csv(glob)
    # Keep the store folder's name and everything below it: bronze/year=.../day=../file.gz
    relative = F.regexp_extract(F.col("_metadata.file_path"),
                                r"((?:[^/]+/)?year=[0-9]+/month=[0-9]+/day=[0-9]+/[^/]+)$", 1)
    return lines.select(
        relative.alias("file_path"), "domain_code", "page_title", "count_views", "response_size",
        F.col("_metadata.file_modification_time").alias("landed_at"))


def read_bronze_files(spark: SparkSession, paths: str | list[str], *, quote: str = "") -> DataFrame:
    """Dump files from any paths or globs (for folders that do not encode the date,
    such as ``dayDD/*.gz``).  ``file_path`` is the full file path, so callers give
    the date themselves (see ``operators.rollup.day_totals_for``)."""
    lines = (spark.read.schema(BRONZE_SCHEMA).option("sep", " ").option("quote", quote).option("escape", "")
             .csv(paths))
    return lines.select(F.col("_metadata.file_path").alias("file_path"), "domain_code", "page_title",
                        "count_views", "response_size",
                        F.col("_metadata.file_modification_time").alias("landed_at"))
