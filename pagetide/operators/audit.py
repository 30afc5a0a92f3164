"""Data-quality audits of landed lines and landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.parsing import date_from_path, file_hour, hour_path, parse_views
from pagetide.operators.selection import filter_reason, is_kept


def line_problem() -> F.Column:
    """The first reason a line cannot be parsed, else NULL."""
    title, count = F.col("page_title"), F.col("count_views")
    return (F.when(title.isNull() | (title == ""), F.lit("no_title"))
            .when(count.isNull(), F.lit("no_count"))
            .when(parse_views(count).isNull(), F.lit("bad_count")))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every line failing a parse check, each time it occurs, with its reason."""
    return (lines.withColumn("reason", line_problem()).where(F.col("reason").isNotNull())
            .select("file_path", "domain_code", "page_title", "count_views", "landed_at", "reason"))


def filter_breakdown(lines: DataFrame) -> DataFrame:
    """Per date and filter reason: lines and non-NULL views."""
    return (lines.withColumns({"date": date_from_path("file_path"), "reason": filter_reason(),
                               "views": parse_views("count_views")})
            .groupBy("date", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.try_sum("views").alias("views")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(file, project, title) groups with more than one line."""
    return (lines.groupBy("file_path", "domain_code", "page_title")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("landed_at").alias("landings"),
                 F.try_sum(parse_views("count_views")).alias("views"))
            .where(F.col("lines") > 1))


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per landing (file_path, landed_at): lines, kept lines and distinct projects."""
    return (lines.groupBy("file_path", "landed_at")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_kept()).cast("long").alias("kept_lines"),
                 F.count_distinct("domain_code").alias("projects")))


def landings(lines: DataFrame) -> DataFrame:
    """Distinct (file_path, landed_at) pairs, each one landing."""
    return lines.select("file_path", "landed_at").distinct()


def late_files(lines: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Landings later than ``lateness_hours`` after their hour ended, or repeats of
    an earlier landing of the same file."""
    w = Window.partitionBy("file_path").orderBy("landed_at")
    hour_end = F.unix_micros(F.col("file_hour")) + 3_600_000_000
    delay = F.floor((F.unix_micros(F.col("landed_at")) - hour_end) / 60_000_000).cast("long")
    return (landings(lines).withColumn("file_hour", file_hour("file_path"))
            .withColumns({"delay_minutes": delay, "landing_no": F.row_number().over(w)})
            .where((F.col("delay_minutes") > 60 * lateness_hours) | (F.col("landing_no") > 1))
            .select("file_path", "file_hour", "landed_at", "delay_minutes", "landing_no"))


def missing_hours(lines: DataFrame, prefix: str = "bronze/") -> DataFrame:
    """Whole hours between the first and last landed file hour with no file.

    The calendar of hours is generated from the span (bounded by time, not by
    data) and anti-joined with the hours present.
    """
    present = lines.select(file_hour("file_path").alias("hour")).where(F.col("hour").isNotNull()).distinct()
    span = present.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (calendar.join(present, "hour", "left_anti")
            .select("hour", hour_path(F.col("hour"), prefix).alias("expected_path")))


def monthly_summary(daily: DataFrame) -> DataFrame:
    """(year, month, total_views, articles, days) of daily totals.

    Each title is first reduced to one row a month, with a bit for each of its days, so
    nothing is counted as distinct afterwards."""
    titles = (daily.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "page_title")
              .agg(F.sum(F.col("daily_views").cast("decimal(20,0)")).alias("views"),
                   F.bit_or(F.expr("shiftleft(1, day(date) - 1)")).alias("days")))
    return (titles.groupBy("year", "month")
            .agg(F.coalesce(F.sum("views"), F.lit(0)).try_cast("long").alias("total_views"),
                 F.count("page_title").alias("articles"),
                 F.coalesce(F.bit_count(F.bit_or("days")), F.lit(0)).cast("long").alias("days")))


def project_traffic(lines: DataFrame) -> DataFrame:
    """Per date and project code (compared exactly): lines, distinct titles and
    summed non-NULL views (NULL when none)."""
    return (lines.withColumns({"date": date_from_path("file_path"), "views": parse_views("count_views")})
            .groupBy("date", "domain_code")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("page_title").alias("titles"),
                 F.try_sum("views").alias("views")))


def mobile_share(lines: DataFrame) -> DataFrame:
    """Per date, English article views from mobile (``en.m``) and desktop (``en``)
    and the mobile share of their sum (NULL when the sum is not positive)."""
    from pagetide.operators.selection import english_articles
    kept = english_articles(lines)
    mobile = F.sum(F.when(F.col("domain_code") == "en.m", F.col("views")))
    desktop = F.sum(F.when(F.col("domain_code") == "en", F.col("views")))
    out = kept.groupBy("date").agg(F.coalesce(mobile, F.lit(0)).alias("mobile_views"),
                                   F.coalesce(desktop, F.lit(0)).alias("desktop_views"))
    total = F.col("mobile_views") + F.col("desktop_views")
    return out.withColumn("mobile_share", F.when(total > 0, F.col("mobile_views") / total))
