"""Bronze to silver: landed dump lines to daily English article totals.

Each job reads the landed-lines table from ``data_dir``, computes daily totals
with a partial + final hash aggregate, writes the silver store (zero-padded
``year=/month=/day=`` directories holding date, page_title, daily_views) into
a fresh run folder below the storage root, and returns the written rows read
back, so callers never recompute the aggregation.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.functions.parsing import date_from_path, parse_views, path_part
from pagetide.operators.rollup import daily_totals, stage_counts as count_stages
from pagetide.operators.selection import LINES_SQL, day_lines, is_kept, month_lines
from pagetide.sources import store, tables

log = logging.getLogger(__name__)

SILVER_OUTPUT = ("date", "page_title", "daily_views")


def month_totals(lines: DataFrame, year: int, month: int) -> DataFrame:
    """Daily totals of one month of landed lines."""
    return daily_totals(month_lines(lines, year, month))


def write_silver_month(spark: SparkSession, lines: DataFrame, silver_root: str,
                       year: int, month: int) -> DataFrame:
    """Replace month Y-M of the silver store at ``silver_root`` and return its rows."""
    store.replace_month(spark, month_totals(lines, year, month), silver_root, year, month)
    return read_silver_month(spark, silver_root, year, month)


def read_silver_month(spark: SparkSession, silver_root: str, year: int, month: int) -> DataFrame:
    return store.read_silver(spark, silver_root, year=year, month=month).select(*SILVER_OUTPUT)


def silver_month(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                 month: int = settings.DEFAULT_MONTH, silver_root: str | None = None) -> DataFrame:
    """Roll one month of landed dump lines into daily English article totals and
    replace that month in the silver store (one file per day)."""
    silver_root = silver_root or store.new_run_dir(spark, "silver_month") + "/silver"
    return write_silver_month(spark, tables.dump_lines(spark, data_dir), silver_root, year, month)


def silver_day_totals(lines: DataFrame, year: int, month: int, day: int) -> DataFrame:
    """(year, month, day, date, page_title, daily_views) of one day's kept lines."""
    d = dt.date(year, month, day)
    return (daily_totals(day_lines(lines, year, month, day))
            .select(F.lit(year).alias("year"), F.lit(month).alias("month"), F.lit(day).alias("day"),
                    F.lit(d).alias("date"), "page_title", "daily_views"))


def silver_day(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
               month: int = settings.DEFAULT_MONTH, day: int = 1, silver_root: str | None = None) -> DataFrame:
    """Roll one day into article totals, replace only that day's partition, and
    log raw, kept and output row counts.

    The counts are observed while the day is written (``DataFrame.observe``), so
    they cost no extra pass over the input.
    """
    silver_root = silver_root or store.new_run_dir(spark, "silver_day") + "/silver"
    lines = day_lines(tables.dump_lines(spark, data_dir), year, month, day)
    seen = Observation("lines")
    lines = lines.observe(seen, F.count(F.lit(1)).alias("raw_lines"),
                          F.count_if(is_kept()).alias("kept_lines"))
    written = Observation("silver")
    totals = daily_totals(lines).observe(written, F.count(F.lit(1)).alias("silver_rows"))
    store.replace_day(spark, totals, silver_root, year, month, day)
    counts = {**seen.get, **written.get}
    log.info("silver_day %04d-%02d-%02d counts: %s", year, month, day, counts)
    store.FileSystem(spark).write_text(
        f"{silver_root}/_counts/{year:04d}-{month:02d}-{day:02d}.txt",
        "\n".join(f"{k}={v}" for k, v in counts.items()))
    rows = store.read_silver(spark, silver_root, year=year, month=month, day=day)
    return rows.select("year", "month", "day", "date", "page_title", "daily_views")


def stage_counts(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                 month: int = settings.DEFAULT_MONTH) -> DataFrame:
    """One row: raw lines, kept lines and daily-total rows of one month."""
    lines = month_lines(tables.dump_lines(spark, data_dir), year, month)
    return count_stages(lines).select(F.lit(year).alias("year"), F.lit(month).alias("month"), "*")


def top_daily_rows(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                   month: int = settings.DEFAULT_MONTH, day: int = 1, n: int = 20) -> DataFrame:
    """The ``n`` busiest article rows of one day's totals, a quick check of a daily run."""
    totals = silver_day_totals(tables.dump_lines(spark, data_dir), year, month, day)
    return (totals.orderBy(F.col("daily_views").desc_nulls_last(), F.col("page_title").asc())
            .limit(n).select("page_title", "daily_views"))


def scan_bronze_month(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                      month: int = settings.DEFAULT_MONTH) -> DataFrame:
    """One month of landed lines as typed rows with their day, before any filtering."""
    lines = month_lines(tables.dump_lines(spark, data_dir), year, month)
    parts = {k: path_part("file_path", k) for k in ("year", "month", "day")}
    return lines.select(parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
                        date_from_path("file_path").alias("date"), "domain_code", "page_title", "count_views",
                        parse_views("count_views").alias("views"))


def latest_landing_lines(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest landing.

    The latest landing per file is a small aggregate (one row per file), joined
    back with a left-semi join that Spark broadcasts when its measured size is
    under the broadcast threshold, and shuffles otherwise.
    """
    latest = lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(latest, ["file_path", "landed_at"], "left_semi")


def silver_latest_landing(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                          month: int = settings.DEFAULT_MONTH) -> DataFrame:
    """Daily totals of a month counting only the latest landing of each file."""
    lines = month_lines(tables.dump_lines(spark, data_dir), year, month)
    return daily_totals(latest_landing_lines(lines))


def merge_month(spark: SparkSession, data_dir: str, silver_root: str, year: int, month: int) -> DataFrame:
    """Replace month Y-M in the store at ``silver_root`` by totals of the landed lines.

    A store that does not exist yet is first made from the stored daily totals.  An
    existing one keeps the files of all other days.
    """
    if not store.FileSystem(spark).exists(silver_root):
        store.create_store(spark, tables.silver_days(spark, data_dir), silver_root)
    store.replace_month(spark, month_totals(tables.dump_lines(spark, data_dir), year, month),
                        silver_root, year, month)
    return store.read_silver(spark, silver_root)


def silver_merge(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                 month: int = settings.DEFAULT_MONTH, silver_root: str | None = None) -> DataFrame:
    """Merge a freshly computed month into the stored daily totals: that month's
    days become exactly the new rows, every other day keeps its stored rows."""
    silver_root = silver_root or store.new_run_dir(spark, "silver_merge") + "/silver"
    return (merge_month(spark, data_dir, silver_root, year, month)
            .select("year", "month", "day", "page_title", "daily_views"))


# Equivalent DuckDB SQL for the jobs above, with their default parameters
# (March 2026; the day jobs use 1 March 2026).
_LINES = f"({LINES_SQL}) AS lines"

MONTH_DAILY_TOTALS_SQL = f"""
SELECT date, page_title, CAST(sum(views) AS BIGINT) AS daily_views
FROM {_LINES} WHERE kept AND year = 2026 AND month = 3
GROUP BY date, page_title
"""

DAY_TOTALS_SQL = f"""
SELECT 2026 AS year, 3 AS month, 1 AS day, DATE '2026-03-01' AS date, page_title,
       CAST(sum(views) AS BIGINT) AS daily_views
FROM {_LINES} WHERE kept AND year = 2026 AND month = 3 AND day = 1
GROUP BY page_title
"""

STAGE_COUNTS_SQL = f"""
SELECT 2026 AS year, 3 AS month, count(*) AS raw_lines, count(*) FILTER (WHERE kept) AS kept_lines,
       count(DISTINCT (date, page_title)) FILTER (WHERE kept) AS silver_rows
FROM {_LINES} WHERE year = 2026 AND month = 3
"""

TOP_DAILY_ROWS_SQL = f"""
SELECT page_title, CAST(sum(views) AS BIGINT) AS daily_views
FROM {_LINES} WHERE kept AND year = 2026 AND month = 3 AND day = 1
GROUP BY page_title
ORDER BY daily_views DESC NULLS LAST, page_title
LIMIT 20
"""

BRONZE_MONTH_SQL = f"""
SELECT year, month, day, date, domain_code, page_title, count_views, views
FROM {_LINES} WHERE year = 2026 AND month = 3
"""

LATEST_LANDING_TOTALS_SQL = f"""
SELECT date, page_title, CAST(sum(views) AS BIGINT) AS daily_views
FROM (SELECT *, max(landed_at) OVER (PARTITION BY file_path) AS latest FROM {_LINES}) AS l
WHERE kept AND year = 2026 AND month = 3 AND landed_at = latest
GROUP BY date, page_title
"""

MERGED_SILVER_SQL = f"""
SELECT year, month, day, page_title, daily_views FROM silver_days
WHERE NOT (year = 2026 AND month = 3)
UNION ALL
SELECT CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), CAST(day(date) AS INTEGER), page_title,
       CAST(sum(views) AS BIGINT)
FROM {_LINES} WHERE kept AND year = 2026 AND month = 3
GROUP BY date, page_title
"""
