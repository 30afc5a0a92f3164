"""Exploratory and approximate analytics over landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.functions.parsing import file_hour
from pagetide.operators import seasons, series, sketches
from pagetide.operators.rollup import DAILY_TOTALS_SQL, daily_totals
from pagetide.operators.selection import english_articles, month_lines
from pagetide.sources import tables


def all_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals(tables.dump_lines(spark, data_dir))


def approx_unique_articles(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct English articles per day (HyperLogLog++)."""
    return sketches.approx_distinct_per_day(english_articles(tables.dump_lines(spark, data_dir)), rsd)


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile of article daily views."""
    return sketches.daily_quantiles(all_daily_totals(spark, data_dir))


def approx_top_articles(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                        month: int = settings.DEFAULT_MONTH, share: float = 0.001) -> DataFrame:
    """Articles with at least ``share`` of a month's views, found without a full
    per-title aggregation of the month."""
    lines = english_articles(month_lines(tables.dump_lines(spark, data_dir), year, month))
    weighted = lines.where(F.col("views").isNotNull()).select("page_title", F.col("views").alias("weight"))
    return (sketches.heavy_hitters(weighted, share)
            .select("page_title", F.col("views").cast("double").alias("approx_views")))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line forecast of each article's views for the day after its last day."""
    return series.linear_forecast(all_daily_totals(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, views): all English article views of each hour with lines."""
    lines = tables.dump_lines(spark, data_dir).withColumn("hour", file_hour("file_path"))
    return english_articles(lines).groupBy("hour").agg(F.try_sum("views").alias("views"))


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """English article traffic for each hour of the coming week, and how such forecasts did last week."""
    return seasons.seasonal_forecast(hourly_traffic(spark, data_dir))


def spike_outliers(spark: SparkSession, data_dir: str, window: int = 7, threshold: float = 3.0) -> DataFrame:
    """Article-days far above the article's own recent level."""
    return series.spikes(all_daily_totals(spark, data_dir), window=window, threshold=threshold)


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles grouped by the shape of their daily traffic."""
    return series.traffic_shapes(all_daily_totals(spark, data_dir))


# Equivalent DuckDB SQL for the exact analytics above.
FORECAST_SQL = f"""
WITH d AS (SELECT page_title, date, CAST(daily_views AS DOUBLE) AS y,
                  CAST(date_diff('day', DATE '2026-01-01', date) AS DOUBLE) AS x
           FROM ({DAILY_TOTALS_SQL}) AS t WHERE daily_views IS NOT NULL),
f AS (SELECT page_title, CAST(count(*) AS INTEGER) AS n_days, max(date) AS last_date,
             regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM d GROUP BY page_title)
SELECT page_title, n_days, last_date, slope,
       intercept + slope * (date_diff('day', DATE '2026-01-01', last_date) + 1) AS forecast
FROM f WHERE n_days >= 7
"""

SPIKES_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_TOTALS_SQL}) AS t WHERE daily_views IS NOT NULL),
w AS (SELECT *, count(daily_views) OVER p AS n_prev, avg(daily_views) OVER p AS mean7,
             stddev_samp(daily_views) OVER p AS std7
      FROM d WINDOW p AS (PARTITION BY page_title ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT date, page_title, daily_views, mean7, std7, (daily_views - mean7) / std7 AS z
FROM w WHERE n_prev >= 7 AND std7 > 0 AND (daily_views - mean7) / std7 >= 3
"""

TITLE_SHAPES_SQL = f"""
WITH d AS (SELECT page_title, date, CAST(daily_views AS DOUBLE) AS y, CAST(date_diff('day', DATE '1970-01-01', date)
                  AS DOUBLE) AS x
           FROM ({DAILY_TOTALS_SQL}) AS t WHERE daily_views IS NOT NULL),
s AS (SELECT page_title, count(*) AS days, min(date) AS first_date, max(date) AS last_date, avg(y) AS mean_views,
             max(y) AS max_views, CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope
      FROM d GROUP BY page_title),
f AS (SELECT *, CASE WHEN mean_views > 0 THEN max_views / mean_views END AS peak_ratio,
             CASE WHEN mean_views > 0 THEN slope / mean_views END AS trend FROM s)
SELECT page_title, days, first_date, last_date, mean_views, max_views, peak_ratio, trend,
       CASE WHEN days < 7 THEN 'sparse' WHEN peak_ratio >= 3.0 THEN 'spiking' WHEN trend >= 0.03 THEN 'rising'
            WHEN trend <= -0.03 THEN 'decaying' ELSE 'steady' END AS shape
FROM f
"""


def new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose first kept line falls on each day, with their first-day views."""
    return series.first_appearances(all_daily_totals(spark, data_dir))


FIRST_APPEARANCES_SQL = f"""
SELECT date, page_title, daily_views FROM ({DAILY_TOTALS_SQL}) AS d
QUALIFY row_number() OVER (PARTITION BY page_title ORDER BY date) = 1
"""
