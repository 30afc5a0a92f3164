"""Roll-ups of landed lines: daily and hourly totals and stage counts.

Sums run as partial + final hash aggregates, so a hot title (one article can be
a tenth of all lines) is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.functions.parsing import file_hour
from pagetide.operators.selection import LINES_SQL, english_articles, is_kept, with_line_fields


def daily_totals(lines: DataFrame, domains: Sequence[str] = settings.ENGLISH_DOMAINS,
                 prefixes: Sequence[str] = settings.EXCLUDED_PREFIXES) -> DataFrame:
    """(date, page_title, daily_views): summed views of kept lines per day and title.

    NULL views are skipped; a group whose views are all NULL, or exceed 64 bits, sums to NULL.
    Repeated lines and repeated landings all count.
    """
    return (english_articles(lines, domains, prefixes)
            .groupBy("date", "page_title")
            .agg(F.try_sum("views").alias("daily_views")))


def hourly_totals(lines: DataFrame, domains: Sequence[str] = settings.ENGLISH_DOMAINS,
                  prefixes: Sequence[str] = settings.EXCLUDED_PREFIXES) -> DataFrame:
    """(hour, page_title, views): summed views of kept lines per traffic hour and title."""
    return (english_articles(lines, domains, prefixes)
            .withColumn("hour", file_hour("file_path"))
            .groupBy("hour", "page_title")
            .agg(F.try_sum("views").alias("views")))


def merge_repeated_days(silver: DataFrame, *, cluster_by_title: bool = False) -> DataFrame:
    """Stored daily totals with a date, repeated (date, page_title) rows summed
    (NULL only when all are NULL).

    With ``cluster_by_title`` the rows are first hash-partitioned by title, so the
    merge and a following per-title window share one shuffle.  Stored totals are
    nearly unique per key, so nothing is lost by skipping the map-side combine,
    and a title has at most a few rows per day, so no partition runs hot.
    """
    from pagetide.functions.parsing import date_from_parts
    rows = silver.withColumn("date", date_from_parts(F.col("year"), F.col("month"), F.col("day")))
    if cluster_by_title:
        rows = rows.repartition("page_title")
    return rows.groupBy("date", "page_title").agg(F.try_sum("daily_views").alias("daily_views"))


def with_date_parts(daily: DataFrame) -> DataFrame:
    return daily.withColumns({"year": F.year("date"), "month": F.month("date"), "day": F.dayofmonth("date")})


def stage_counts(lines: DataFrame, domains: Sequence[str] = settings.ENGLISH_DOMAINS,
                 prefixes: Sequence[str] = settings.EXCLUDED_PREFIXES) -> DataFrame:
    """One row: raw lines, kept lines and daily-total rows of ``lines``.

    One shuffle: lines are first counted per (date, title, kept), which collapses
    hot titles map-side; the three figures are sums over those groups.
    """
    groups = (with_line_fields(lines)
              .groupBy("date", "page_title", is_kept(domains, prefixes).alias("kept"))
              .agg(F.count(F.lit(1)).alias("n")))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_lines"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n"))), F.lit(0)).cast("long").alias("kept_lines"),
        F.count_if(F.col("kept")).cast("long").alias("silver_rows"))


# Equivalent DuckDB SQL: daily totals of every kept landed line.
DAILY_TOTALS_SQL = f"""
SELECT date, page_title, CAST(sum(views) AS BIGINT) AS daily_views
FROM ({LINES_SQL}) AS lines
WHERE kept
GROUP BY date, page_title
"""


def day_totals_for(lines: DataFrame, year: int, month: int, day: int,
                   domains: Sequence[str] = settings.ENGLISH_DOMAINS,
                   prefixes: Sequence[str] = settings.EXCLUDED_PREFIXES) -> DataFrame:
    """(year, month, day, date, page_title, daily_views) for lines known to belong
    to one day: the date parts are the arguments, not read from paths."""
    import datetime as dt

    from pagetide.functions.parsing import parse_views
    from pagetide.operators.selection import is_kept
    return (lines.where(is_kept(domains, prefixes)).withColumn("views", parse_views("count_views"))
            .groupBy("page_title").agg(F.try_sum("views").alias("daily_views"))
            .select(F.lit(year).alias("year"), F.lit(month).alias("month"), F.lit(day).alias("day"),
                    F.lit(dt.date(year, month, day)).alias("date"), "page_title", "daily_views"))
