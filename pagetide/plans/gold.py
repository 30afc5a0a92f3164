"""Silver to gold: growth and trend-score rankings.

``gold_growth`` keeps each day's top K by volume or growth within one month;
``gold_score`` scores every row over all history.  Both write gold into a fresh
run folder (replacing earlier output there) and return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.operators.rollup import DAILY_TOTALS_SQL, daily_totals, merge_repeated_days, with_date_parts
from pagetide.operators.selection import LINES_SQL
from pagetide.operators.trends import growth_gold, score_gold
from pagetide.plans.silver import month_totals, read_silver_month
from pagetide.sources import store, tables

GROWTH_COLUMNS = ("year", "month", "day", "page_title", "daily_views", "date", "prev_day_views",
                  "view_delta_pct", "rank_volume", "rank_trending")
SCORE_COLUMNS = ("year", "month", "day", "page_title", "daily_views", "date", "prev_day_views",
                 "abs_change", "trend_score", "rank_volume", "rank_trending")
SCORE_FROM_BRONZE_COLUMNS = ("date", "page_title", "daily_views", "prev_day_views", "abs_change",
                             "trend_score", "rank_volume", "rank_trending")


def stored_month(silver: DataFrame, year: int, month: int) -> DataFrame:
    """Stored daily totals of one month, repeated (date, title) rows merged.

    The month filter is on the partition columns, so a partitioned silver store
    is pruned to that month's directories.
    """
    return merge_repeated_days(silver.where((F.col("year") == year) & (F.col("month") == month)),
                               cluster_by_title=True)


def growth_table(daily: DataFrame, *, threshold: int = settings.GROWTH_THRESHOLD,
                 top_k: int = settings.GOLD_TOP_K, split_days: bool = True) -> DataFrame:
    """Growth gold with date parts.  Ranks are split-safe by default: a month has at
    most 31 dates, so one window task per date would cap the parallelism and make
    a busy day a straggler."""
    gold = growth_gold(daily, threshold=threshold, top_k=top_k, split_days=split_days)
    return with_date_parts(gold).select(*GROWTH_COLUMNS)


def score_table(daily: DataFrame, *, split_days: bool = True) -> DataFrame:
    return with_date_parts(score_gold(daily, split_days=split_days)).select(*SCORE_COLUMNS)


def gold_growth(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                month: int = settings.DEFAULT_MONTH, top_k: int = settings.GOLD_TOP_K,
                threshold: int = settings.GROWTH_THRESHOLD, gold_path: str | None = None) -> DataFrame:
    """Previous views, percent growth and both ranks for one stored month; keeps
    each day's top K by either rank and writes it as a single file."""
    gold_path = gold_path or store.new_run_dir(spark, "gold_growth") + "/gold"
    daily = stored_month(tables.silver_days(spark, data_dir), year, month)
    return store.publish(spark, growth_table(daily, threshold=threshold, top_k=top_k), gold_path,
                         single_file=True)


def gold_score(spark: SparkSession, data_dir: str, gold_path: str | None = None) -> DataFrame:
    """Previous views, signed change, trend score and both ranks for every stored row."""
    gold_path = gold_path or store.new_run_dir(spark, "gold_score") + "/gold"
    daily = merge_repeated_days(tables.silver_days(spark, data_dir), cluster_by_title=True)
    return store.publish(spark, score_table(daily), gold_path)


def bronze_to_gold_month(spark: SparkSession, data_dir: str, year: int = settings.DEFAULT_YEAR,
                         month: int = settings.DEFAULT_MONTH, top_k: int = settings.GOLD_TOP_K,
                         threshold: int = settings.GROWTH_THRESHOLD, root: str | None = None) -> DataFrame:
    """One month end to end: landed lines to silver (written, replacing the month)
    to growth gold (one file), computed from the written silver."""
    root = root or store.new_run_dir(spark, "bronze_to_gold_month")
    silver_root, gold_path = f"{root}/silver", f"{root}/gold"
    store.replace_month(spark, month_totals(tables.dump_lines(spark, data_dir), year, month),
                        silver_root, year, month)
    daily = read_silver_month(spark, silver_root, year, month)
    return store.publish(spark, growth_table(daily, threshold=threshold, top_k=top_k), gold_path,
                         single_file=True)


def gold_score_from_bronze(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every landed day end to end: daily totals written as day partitions, then
    trend scores and ranks over all of them written as gold."""
    root = root or store.new_run_dir(spark, "gold_score_from_bronze")
    silver_root, gold_path = f"{root}/silver", f"{root}/gold"
    store.write_days(spark, daily_totals(tables.dump_lines(spark, data_dir)), silver_root)
    daily = store.read_silver(spark, silver_root).select("date", "page_title", "daily_views")
    return store.publish(spark, score_gold(daily, split_days=True).select(*SCORE_FROM_BRONZE_COLUMNS), gold_path)


# Equivalent DuckDB SQL for the jobs above with their defaults (March 2026, K = 500, T = 500).
_STORED_MONTH = """
SELECT date, page_title, CAST(sum(daily_views) AS BIGINT) AS daily_views
FROM (SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, page_title, daily_views
      FROM silver_days WHERE year = 2026 AND month = 3) AS s
GROUP BY date, page_title
"""
_STORED_ALL = """
SELECT date, page_title, CAST(sum(daily_views) AS BIGINT) AS daily_views
FROM (SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, page_title, daily_views
      FROM silver_days) AS s
GROUP BY date, page_title
"""


def _growth_sql(daily: str) -> str:
    return f"""
WITH d AS ({daily}),
l AS (SELECT *, lag(daily_views) OVER (PARTITION BY page_title ORDER BY date) AS prev_day_views FROM d),
g AS (SELECT *, CASE WHEN prev_day_views >= 500 AND daily_views > 0
                     THEN (daily_views - prev_day_views) / prev_day_views * 100 ELSE 0.0 END AS view_delta_pct
      FROM l),
r AS (SELECT *,
        row_number() OVER (PARTITION BY date ORDER BY daily_views DESC NULLS LAST, page_title) AS rank_volume,
        row_number() OVER (PARTITION BY date ORDER BY view_delta_pct DESC NULLS LAST, page_title) AS rank_trending
      FROM g)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, page_title, daily_views, date, prev_day_views,
       CAST(view_delta_pct AS DOUBLE) AS view_delta_pct,
       CAST(rank_volume AS INTEGER) AS rank_volume, CAST(rank_trending AS INTEGER) AS rank_trending
FROM r WHERE rank_volume <= 500 OR rank_trending <= 500
"""


def _score_sql(daily: str, with_parts: bool) -> str:
    parts = ("CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
             "CAST(day(date) AS INTEGER) AS day, page_title, daily_views, date,"
             if with_parts else "date, page_title, daily_views,")
    return f"""
WITH d AS ({daily}),
l AS (SELECT *, lag(daily_views) OVER (PARTITION BY page_title ORDER BY date) AS prev_day_views FROM d),
s AS (SELECT *, daily_views - prev_day_views AS abs_change,
             CASE WHEN prev_day_views IS NOT NULL AND daily_views + 1 > 0
                  THEN (daily_views - prev_day_views) * ln(1 + daily_views) END AS trend_score
      FROM l),
r AS (SELECT *,
        row_number() OVER (PARTITION BY date ORDER BY daily_views DESC NULLS LAST, page_title) AS rank_volume,
        row_number() OVER (PARTITION BY date ORDER BY round(trend_score, 6) DESC NULLS LAST, page_title) AS rank_trending
      FROM s)
SELECT {parts} prev_day_views, abs_change, CAST(trend_score AS DOUBLE) AS trend_score,
       CAST(rank_volume AS INTEGER) AS rank_volume, CAST(rank_trending AS INTEGER) AS rank_trending
FROM r
"""


GROWTH_GOLD_SQL = _growth_sql(_STORED_MONTH)
SCORE_GOLD_SQL = _score_sql(_STORED_ALL, with_parts=True)
GROWTH_GOLD_FROM_LINES_SQL = _growth_sql(
    f"SELECT date, page_title, CAST(sum(views) AS BIGINT) AS daily_views FROM ({LINES_SQL}) AS lines "
    "WHERE kept AND year = 2026 AND month = 3 GROUP BY date, page_title")
SCORE_GOLD_FROM_LINES_SQL = _score_sql(DAILY_TOTALS_SQL, with_parts=False)
