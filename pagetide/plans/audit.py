"""Audit jobs over landed lines and stored totals: what is dropped, repeated,
late, missing or drifting, so operators can trust the totals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import audit
from pagetide.operators.rollup import DAILY_TOTALS_SQL, daily_totals, merge_repeated_days
from pagetide.operators.selection import LINES_SQL
from pagetide.sources import store, tables

log = logging.getLogger(__name__)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside lines that cannot be parsed, each with its reason.

    Writes the quarantine table and a per-reason count table under ``out_dir``
    and returns the quarantined rows read back.
    """
    out_dir = out_dir or store.new_run_dir(spark, "quarantine_bad_lines")
    bad = store.publish(spark, audit.bad_lines(tables.dump_lines(spark, data_dir)), f"{out_dir}/quarantine")
    counts = store.publish(spark, bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")),
                           f"{out_dir}/quarantine_counts")
    log.info("quarantined lines per reason: %s", {r["reason"]: r["lines"] for r in counts.collect()})
    return bad


def filter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, lines and views each filter drops."""
    return audit.filter_breakdown(tables.dump_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated within one file and project."""
    return audit.repeated_lines(tables.dump_lines(spark, data_dir))


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing, lines brought and lines feeding the article totals."""
    return audit.file_line_counts(tables.dump_lines(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str, lateness_hours: int = 24) -> DataFrame:
    """Landings that arrived late or repeated an earlier landing."""
    return audit.late_files(tables.dump_lines(spark, data_dir), lateness_hours)


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours inside the landed span with no landed file."""
    return audit.missing_hours(tables.dump_lines(spark, data_dir))


def silver_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between stored daily totals and totals recomputed from landed
    lines, on dates both sides cover.  A row that one side lacks is a difference, whatever
    the other's value; where both have it, NULL equals NULL."""
    recomputed = daily_totals(tables.dump_lines(spark, data_dir)).withColumnRenamed("daily_views", "recomputed_views")
    stored = merge_repeated_days(tables.silver_days(spark, data_dir)).withColumnRenamed("daily_views", "stored_views")
    common = (recomputed.select("date").distinct()
              .join(stored.select("date").distinct(), "date", "left_semi"))
    rec = recomputed.join(common, "date", "left_semi").withColumn("in_rec", F.lit(True))
    sto = stored.join(common, "date", "left_semi").withColumn("in_sto", F.lit(True))
    both = sto.join(rec, ["date", "page_title"], "full_outer")
    status = (F.when(F.col("in_sto").isNull(), F.lit("missing_stored"))
              .when(F.col("in_rec").isNull(), F.lit("missing_recomputed"))
              .otherwise(F.lit("changed")))
    return (both.where(F.col("in_sto").isNull() | F.col("in_rec").isNull()
                       | ~F.col("stored_views").eqNullSafe(F.col("recomputed_views")))
            .select("date", "page_title", "stored_views", "recomputed_views", status.alias("status")))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: total article views (NULL beyond 64 bits), distinct articles and days with data."""
    return audit.monthly_summary(daily_totals(tables.dump_lines(spark, data_dir)))


def hourly_article_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly English article views per title."""
    from pagetide.operators.rollup import hourly_totals
    return hourly_totals(tables.dump_lines(spark, data_dir))


# Equivalent DuckDB SQL for the audits above, with their default parameters.
_LINES = f"({LINES_SQL}) AS lines"

BAD_LINES_SQL = f"""
SELECT file_path, domain_code, page_title, count_views, landed_at, reason FROM (
  SELECT *, CASE WHEN page_title IS NULL OR page_title = '' THEN 'no_title'
                 WHEN count_views IS NULL THEN 'no_count'
                 WHEN views IS NULL THEN 'bad_count' END AS reason
  FROM {_LINES}) AS r
WHERE reason IS NOT NULL
"""

FILTER_BREAKDOWN_SQL = f"""
SELECT date, reason, count(*) AS lines, CAST(sum(views) AS BIGINT) AS views FROM (
  SELECT *, CASE WHEN domain_code IS NULL OR domain_code NOT IN ('en', 'en.m') THEN 'other_domain'
                 WHEN page_title IS NULL OR page_title = '' THEN 'no_title'
                 WHEN NOT kept THEN 'excluded_prefix' ELSE 'kept' END AS reason
  FROM {_LINES}) AS r
GROUP BY date, reason
"""

REPEATED_LINES_SQL = f"""
SELECT file_path, domain_code, page_title, count(*) AS lines, count(DISTINCT landed_at) AS landings,
       CAST(sum(views) AS BIGINT) AS views
FROM {_LINES} GROUP BY file_path, domain_code, page_title HAVING count(*) > 1
"""

FILE_LINE_COUNTS_SQL = f"""
SELECT file_path, landed_at, count(*) AS lines, count(*) FILTER (WHERE kept) AS kept_lines,
       count(DISTINCT domain_code) AS projects
FROM {_LINES} GROUP BY file_path, landed_at
"""

LATE_FILES_SQL = f"""
SELECT file_path, file_hour, landed_at, delay_minutes, landing_no FROM (
  SELECT file_path, hour AS file_hour, landed_at,
         CAST(floor((epoch_us(landed_at) - epoch_us(hour) - 3600000000) / 60000000) AS BIGINT) AS delay_minutes,
         CAST(row_number() OVER (PARTITION BY file_path ORDER BY landed_at) AS INTEGER) AS landing_no
  FROM (SELECT DISTINCT file_path, landed_at, hour FROM {_LINES}) AS l) AS d
WHERE delay_minutes > 60 * 24 OR landing_no > 1
"""

MISSING_HOURS_SQL = f"""
WITH present AS (SELECT DISTINCT hour FROM {_LINES} WHERE hour IS NOT NULL),
span AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM present)
SELECT hour, 'bronze/year=' || strftime(hour, '%Y') || '/month=' || strftime(hour, '%m') || '/day='
             || strftime(hour, '%d') || '/pageviews-' || strftime(hour, '%Y%m%d-%H') || '0000.gz' AS expected_path
FROM span WHERE hour NOT IN (SELECT hour FROM present)
"""

DRIFT_SQL = f"""
WITH rec AS ({DAILY_TOTALS_SQL}),
sto AS (SELECT date, page_title, CAST(sum(daily_views) AS BIGINT) AS daily_views
        FROM (SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, page_title, daily_views
              FROM silver_days) AS s GROUP BY date, page_title),
common AS (SELECT DISTINCT date FROM rec INTERSECT SELECT DISTINCT date FROM sto),
j AS (SELECT coalesce(s.date, r.date) AS date, coalesce(s.page_title, r.page_title) AS page_title,
             s.daily_views AS stored_views, r.daily_views AS recomputed_views,
             CASE WHEN s.date IS NULL THEN 'missing_stored' WHEN r.date IS NULL THEN 'missing_recomputed'
                  ELSE 'changed' END AS status
      FROM (SELECT * FROM sto WHERE date IN (SELECT date FROM common)) AS s
      FULL OUTER JOIN (SELECT * FROM rec WHERE date IN (SELECT date FROM common)) AS r
      ON s.date = r.date AND s.page_title = r.page_title)
SELECT * FROM j WHERE status <> 'changed' OR stored_views IS DISTINCT FROM recomputed_views
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(coalesce(sum(daily_views), 0) AS BIGINT) AS total_views, count(DISTINCT page_title) AS articles,
       count(DISTINCT date) AS days
FROM ({DAILY_TOTALS_SQL}) AS d GROUP BY ALL
"""

HOURLY_VIEWS_SQL = f"""
SELECT hour, page_title, CAST(sum(views) AS BIGINT) AS views FROM {_LINES} WHERE kept GROUP BY hour, page_title
"""


def project_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines, titles and views per project code, every project."""
    return audit.project_traffic(tables.dump_lines(spark, data_dir))


def mobile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily English article views split into mobile and desktop, with the mobile share."""
    return audit.mobile_share(tables.dump_lines(spark, data_dir))


PROJECT_TRAFFIC_SQL = f"""
SELECT date, domain_code, count(*) AS lines, count(DISTINCT page_title) AS titles,
       CAST(sum(views) AS BIGINT) AS views
FROM {_LINES} GROUP BY date, domain_code
"""

MOBILE_SHARE_SQL = f"""
SELECT date, CAST(coalesce(sum(views) FILTER (WHERE domain_code = 'en.m'), 0) AS BIGINT) AS mobile_views,
       CAST(coalesce(sum(views) FILTER (WHERE domain_code = 'en'), 0) AS BIGINT) AS desktop_views,
       CASE WHEN coalesce(sum(views) FILTER (WHERE domain_code = 'en.m'), 0)
                 + coalesce(sum(views) FILTER (WHERE domain_code = 'en'), 0) > 0
            THEN coalesce(sum(views) FILTER (WHERE domain_code = 'en.m'), 0)
                 / (coalesce(sum(views) FILTER (WHERE domain_code = 'en.m'), 0)
                    + coalesce(sum(views) FILTER (WHERE domain_code = 'en'), 0)) END AS mobile_share
FROM {_LINES} WHERE kept GROUP BY date
"""
