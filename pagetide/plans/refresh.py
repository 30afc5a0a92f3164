"""Jobs that keep the stored layers fit for reports: a monthly refresh, repairs, and which days are complete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.functions.parsing import date_from_parts, date_from_path
from pagetide.operators import ingest, reports
from pagetide.operators.rollup import DAILY_TOTALS_SQL, daily_totals, merge_repeated_days
from pagetide.operators.selection import LINES_SQL
from pagetide.operators.serving import normalize_serving
from pagetide.plans.gold import score_table
from pagetide.plans.incremental import landed_files, lines_of
from pagetide.plans.ingest import MANIFEST_SQL
from pagetide.plans.silver import MERGED_SILVER_SQL, merge_month
from pagetide.sources import store, tables

FIGURE_COLUMNS = ("report", "position", "date", "page_title", "value")


def report_figures(rows: DataFrame, n: int = settings.REPORT_TOP_N) -> DataFrame:
    """The dashboard's reports over serving rows as one table, a row per report and position.

    ``total`` and ``articles`` have one row, ``traffic`` one per date, and ``top``, ``trending``
    and ``pareto`` up to ``n``.
    """
    def figures(name: str, report: DataFrame, value: str, *order) -> DataFrame:
        # Reports are short: a row per date or n rows at most.
        position = F.row_number().over(Window.orderBy(*order)) if order else F.lit(1)
        columns = {"report": F.lit(name), "position": position, "value": F.col(value).cast("double")}
        for key, kind in (("date", "date"), ("page_title", "string")):
            if key not in report.columns:
                columns[key] = F.lit(None).cast(kind)
        return report.withColumns(columns).select(*FIGURE_COLUMNS)

    title = F.col("page_title").asc()
    trending = reports.top_trending(rows, n)
    parts = [figures("total", reports.total_views(rows), "total_views"),
             figures("articles", reports.unique_articles(rows), "unique_articles"),
             figures("traffic", reports.daily_traffic(rows), "total_views", F.col("date").asc()),
             figures("top", reports.top_articles(rows, n), "daily_views", F.col("daily_views").desc_nulls_last(), title),
             figures("trending", trending, "trend_score", reports.score_key().desc(), title),
             figures("pareto", reports.pareto(rows, n).drop("position").withColumnRenamed("daily_views", "views"),
                     "cumulative_share", F.col("views").desc_nulls_last(), title)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_stored(spark: SparkSession, path: str, start: dt.date | str | None = None,
                  end: dt.date | str | None = None, n: int = settings.REPORT_TOP_N) -> DataFrame:
    """``report_figures`` of any stored Parquet table with a title, views and a date."""
    return report_figures(reports.in_range(normalize_serving(spark.read.parquet(path)), start, end), n)


def monthly_refresh(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                    month: int = settings.DEFAULT_MONTH, n: int = settings.REPORT_TOP_N,
                    root: str | None = None) -> DataFrame:
    """Put a month of landed lines into the daily-totals store, rebuild gold from the store, and
    report on the gold that was written.

    Below ``root`` are ``silver``, ``gold``, ``serving`` (the dashboard's rows by date, busiest
    first) and ``reports``.  A rerun with the same root replaces that month and the later layers.
    """
    root = root or store.new_run_dir(spark, "monthly_refresh")
    stored = merge_month(spark, data_dir, f"{root}/silver", year, month)
    gold = store.publish(spark, score_table(merge_repeated_days(stored, cluster_by_title=True)), f"{root}/gold")
    rows = store.publish(spark, reports.serving_order(normalize_serving(gold)), f"{root}/serving")
    return store.publish(spark, report_figures(rows, n), f"{root}/reports")


def repair_days(spark: SparkSession, lines: DataFrame, silver_root: str) -> dict[str, str]:
    """Rebuild stored days on which a title has several rows from their landed lines.

    Only those days are rewritten.  Returns what became of each damaged day: ``rebuilt``, or
    ``kept`` when no line could replace it.  The same is written to ``_repairs`` in the store.
    """
    days = ["year", "month", "day"]
    repeated = (store.read_silver(spark, silver_root).groupBy(*days, "page_title").count().where("count > 1")
                .select(*days).distinct())
    damaged = {tuple(r) for r in repeated.collect()}  # bounded by the calendar
    files = [f for d, found in (landed_files(lines) if damaged else {}).items()
             if (d.year, d.month, d.day) in damaged for f in found]
    rebuilt = store.write_days(spark, daily_totals(lines_of(lines, files)), silver_root) if files else []
    outcome = {"{:04d}-{:02d}-{:02d}".format(*d): "rebuilt" if d in rebuilt else "kept" for d in sorted(damaged)}
    store.FileSystem(spark).write_text(f"{silver_root}/_repairs", "\n".join(f"{d} {o}" for d, o in outcome.items()))
    return outcome


def silver_repair(spark: SparkSession, data_dir: str, silver_root: str | None = None) -> DataFrame:
    """The stored daily totals after days that were written twice have been rebuilt from landed lines."""
    silver_root = silver_root or store.new_run_dir(spark, "silver_repair") + "/silver"
    if not store.FileSystem(spark).exists(silver_root):
        store.create_store(spark, tables.silver_days(spark, data_dir), silver_root)
    repair_days(spark, tables.dump_lines(spark, data_dir), silver_root)
    return store.read_silver(spark, silver_root).select("year", "month", "day", "page_title", "daily_views")


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the files listed and landed, the titles stored, and whether the day is complete.

    File and title lists are reduced to distinct entries first, so repeated landings and pages count once.
    """
    listed = (ingest.manifest(tables.dump_listings(spark, data_dir)).where(F.col("bronze_key").endswith(".gz"))
              .select(F.col("bronze_key").alias("file_path"), F.lit(1).alias("listed")).distinct())
    landed = (tables.dump_lines(spark, data_dir).groupBy("file_path")
              .agg(F.max("landed_at").alias("landed_at"), F.lit(1).alias("landed")))
    files = (listed.join(landed, "file_path", "full_outer").groupBy(date_from_path("file_path").alias("date"))
             .agg(F.count("listed").alias("listed_files"), F.count("landed").alias("landed_files"),
                  F.count_if(F.col("landed").isNull()).alias("missing_files"),
                  F.max("landed_at").alias("last_landed_at")))
    stored = (tables.silver_days(spark, data_dir)
              .groupBy(date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("date"))
              .agg(F.count_distinct("page_title").alias("stored_titles")))
    counts = ["listed_files", "landed_files", "missing_files", "stored_titles"]
    days = (files.join(stored, "date", "full_outer").where(F.col("date").isNotNull()).fillna(0, counts))
    return days.select("date", *counts[:3], "last_landed_at", "stored_titles",
                       ((F.col("listed_files") > 0) & (F.col("missing_files") == 0) & (F.col("stored_titles") > 0))
                       .alias("ready"))


# Equivalent DuckDB SQL for the jobs above with their defaults (March 2026, N = 20).
REPAIRED_SILVER_SQL = f"""
WITH fresh AS (SELECT year(date) AS year, month(date) AS month, day(date) AS day, page_title, daily_views
               FROM ({DAILY_TOTALS_SQL}) AS t WHERE date IS NOT NULL),
damaged AS (SELECT DISTINCT year, month, day FROM silver_days GROUP BY year, month, day, page_title HAVING count(*) > 1),
rebuilt AS (SELECT * FROM damaged SEMI JOIN fresh USING (year, month, day))
SELECT year, month, day, page_title, daily_views FROM silver_days ANTI JOIN rebuilt USING (year, month, day)
UNION ALL
SELECT year, month, day, page_title, daily_views FROM fresh SEMI JOIN rebuilt USING (year, month, day)
"""

DATA_FRESHNESS_SQL = f"""
WITH path_date AS (SELECT DISTINCT file_path, date FROM ({LINES_SQL}) AS l),
listed AS (SELECT DISTINCT bronze_key AS file_path, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
           FROM ({MANIFEST_SQL}) AS m WHERE bronze_key LIKE '%.gz'),
landed AS (SELECT file_path, max(landed_at) AS landed_at FROM dump_lines GROUP BY file_path),
files AS (
  SELECT date, count(*) AS listed_files, 0 AS landed_files, count(*) FILTER (WHERE file_path NOT IN
         (SELECT file_path FROM landed)) AS missing_files, NULL AS last_landed_at, 0 AS stored_titles
  FROM listed GROUP BY date
  UNION ALL
  SELECT date, 0, count(*), 0, max(landed_at), 0 FROM landed JOIN path_date USING (file_path) GROUP BY date
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE), 0, 0, 0, NULL, count(DISTINCT page_title)
  FROM silver_days GROUP BY ALL)
SELECT date, CAST(sum(listed_files) AS BIGINT) AS listed_files, CAST(sum(landed_files) AS BIGINT) AS landed_files,
       CAST(sum(missing_files) AS BIGINT) AS missing_files, max(last_landed_at) AS last_landed_at,
       CAST(sum(stored_titles) AS BIGINT) AS stored_titles,
       sum(listed_files) > 0 AND sum(missing_files) = 0 AND sum(stored_titles) > 0 AS ready
FROM files WHERE date IS NOT NULL GROUP BY date
"""

REFRESHED_REPORTS_SQL = f"""
WITH s AS (SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, page_title,
                  CAST(sum(daily_views) AS BIGINT) AS stored
           FROM ({MERGED_SILVER_SQL}) AS m GROUP BY ALL),
g AS (SELECT date, page_title, coalesce(stored, 0) AS views,
             lag(stored) OVER (PARTITION BY page_title ORDER BY date) AS before
      FROM s WHERE date IS NOT NULL),
t AS (SELECT page_title, CAST(sum(views) AS DOUBLE) AS views,
             row_number() OVER (ORDER BY sum(views) DESC, page_title) AS position FROM g GROUP BY page_title),
r AS (SELECT date, page_title, (views - before) * ln(1 + views) AS score,
             row_number() OVER (ORDER BY round(score, 6) DESC, page_title) AS position
      FROM g WHERE date = (SELECT max(date) FROM g) AND before IS NOT NULL AND views > -1)
SELECT report, CAST(position AS INTEGER) AS position, date, page_title, value FROM (
  SELECT 'total' AS report, 1 AS position, NULL AS date, NULL AS page_title, CAST(sum(views) AS DOUBLE) AS value FROM g
  UNION ALL SELECT 'articles', 1, NULL, NULL, count(DISTINCT page_title) FROM g
  UNION ALL SELECT 'traffic', row_number() OVER (ORDER BY date), date, NULL, sum(views) FROM g GROUP BY date
  UNION ALL SELECT 'top', position, NULL, page_title, views FROM t WHERE position <= 20
  UNION ALL SELECT 'trending', position, date, page_title, score FROM r WHERE position <= 20
  UNION ALL SELECT 'pareto', position, NULL, page_title,
                   sum(views) OVER (ORDER BY position) / (SELECT sum(views) FROM g) FROM t WHERE position <= 20) AS u
"""
