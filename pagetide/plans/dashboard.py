"""Dashboard jobs: outside feeds and stored totals in the serving form, and the
reports the dashboard shows for a date range.

Every report job takes ``start`` and ``end`` (inclusive; ``None`` means the
earliest or latest date present, i.e. no bound) and reads the serving rows
lazily, so a date filter on a stored serving table reaches its scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.functions.dates import parse_iso_date
from pagetide.operators import reports
from pagetide.operators.serving import normalize_serving
from pagetide.sources import store, tables

DateLike = dt.date | str | None


def feed_rows(spark: SparkSession, data_dir: str, *, ranked: bool = False) -> DataFrame:
    """The outside daily feed in the serving form.

    ``ranked`` is for jobs that return the daily ranks: it spreads each date over several
    tasks.  For the others Spark leaves the ranks out of the plan."""
    return normalize_serving(tables.report_feed(spark, data_dir), split_days=ranked)


def _range(spark: SparkSession, data_dir: str, start: DateLike, end: DateLike, *, ranked: bool = False) -> DataFrame:
    return reports.in_range(feed_rows(spark, data_dir, ranked=ranked), start, end)


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the outside feed into the serving form: typed dates and views,
    previous views, change, trend score and daily ranks; feed and note pass through."""
    return feed_rows(spark, data_dir, ranked=True)


def serve_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily totals in the serving form, so reports show true totals rather
    than a top-K cut.  Repeated (date, title) rows are not merged."""
    return normalize_serving(tables.silver_days(spark, data_dir), tie_columns=[], split_days=True)


def top_articles(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None,
                 n: int = settings.REPORT_TOP_N) -> DataFrame:
    return reports.top_articles(_range(spark, data_dir, start, end), n)


def top_article(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return reports.top_article(_range(spark, data_dir, start, end))


def top_trending(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None,
                 n: int = settings.REPORT_TOP_N) -> DataFrame:
    return reports.top_trending(_range(spark, data_dir, start, end), n)


def daily_top_trending(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None,
                       n: int = settings.REPORT_TOP_N) -> DataFrame:
    return reports.daily_top_trending(_range(spark, data_dir, start, end), n)


def daily_traffic(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return reports.daily_traffic(_range(spark, data_dir, start, end))


def peak_day(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return reports.peak_day(_range(spark, data_dir, start, end))


def total_views(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return reports.total_views(_range(spark, data_dir, start, end))


def unique_articles(spark: SparkSession, data_dir: str, start: DateLike = None,
                    end: DateLike = None) -> DataFrame:
    return reports.unique_articles(_range(spark, data_dir, start, end))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.date_bounds(feed_rows(spark, data_dir))


def detail_rows(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return reports.detail_rows(_range(spark, data_dir, start, end, ranked=True))


def kpi_summary(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return reports.kpi_summary(_range(spark, data_dir, start, end))


def pareto_report(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None,
                  n: int = settings.REPORT_TOP_N) -> DataFrame:
    return reports.pareto(_range(spark, data_dir, start, end), n)


def compact_labels(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None,
                   n: int = settings.REPORT_TOP_N) -> DataFrame:
    return reports.compact_labels(top_articles(spark, data_dir, start, end, n))


def score_labels(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None,
                 n: int = settings.REPORT_TOP_N) -> DataFrame:
    return reports.score_labels(top_trending(spark, data_dir, start, end, n))


def title_history(spark: SparkSession, data_dir: str, title: str | None = None, start: DateLike = None,
                  end: DateLike = None) -> DataFrame:
    """Daily series of one title in the range.  Previous views come from the whole
    feed, so the range is applied after normalisation.  Without a title, the most
    viewed article of the range is shown."""
    rows = _range(spark, data_dir, start, end, ranked=True)
    chosen = title if title is not None else top_article(spark, data_dir, start, end)
    return reports.title_history(rows, chosen)


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer, how many feed rows normalisation drops or coerces."""
    feed = tables.report_feed(spark, data_dir)
    views = F.col("daily_views")
    null_title = F.col("page_title").isNull()
    bad_date = parse_iso_date(F.col("date").cast("string")).isNull()
    finite = views.isNotNull() & ~F.isnan(views) & (F.abs(views) != float("inf"))

    def count(cond):
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")

    return feed.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        count(null_title).alias("null_title"),
        count(bad_date).alias("bad_date"),
        count(null_title | bad_date).alias("dropped"),
        count(views.isNull() | F.isnan(views)).alias("zero_filled"),
        count(finite & (views != F.bround(views, 0))).alias("fractional"),
        count(views < 0).alias("negative"))


def feed_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article-days the feed reports more than once, with their view range."""
    return (feed_rows(spark, data_dir).groupBy("page_title", "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("daily_views").alias("min_views"),
                 F.max("daily_views").alias("max_views"))
            .where(F.col("rows") > 1))


def range_reports(rows: DataFrame, n: int = settings.REPORT_TOP_N) -> dict[str, DataFrame]:
    """Every dashboard report over the serving rows of one range."""
    return {
        "kpi_summary": reports.kpi_summary(rows),
        "daily_traffic": reports.daily_traffic(rows),
        "top_articles": reports.compact_labels(reports.top_articles(rows, n)),
        "top_trending": reports.top_trending(rows, n),
        "pareto": reports.pareto(rows, n),
        "detail_rows": reports.detail_rows(rows),
    }


def range_report(spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None,
                 n: int = settings.REPORT_TOP_N, out_dir: str | None = None) -> DataFrame:
    """Produce every dashboard report for one range and N at once.

    The range's serving rows are computed once and persisted (memory, spilling to
    disk) while the reports are written, one Parquet folder each, under
    ``out_dir``.  Returns one row per report row: the report name and the row as
    JSON, read back from the written reports.
    """
    out_dir = out_dir or store.new_run_dir(spark, "range_report")
    rows = _range(spark, data_dir, start, end, ranked=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in range_reports(rows, n).items():
            df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    finally:
        rows.unpersist()
    parts = [spark.read.parquet(f"{out_dir}/{name}")
             .select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row"))
             for name in ("kpi_summary", "daily_traffic", "top_articles", "top_trending", "pareto", "detail_rows")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent DuckDB SQL for the dashboard jobs with their defaults (whole range, N = 20).
_FEED_ROWS = r"""
WITH f AS (
  SELECT feed, page_title,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$')
              THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date,
         CASE WHEN daily_views IS NULL OR isnan(daily_views) THEN 0.0 ELSE daily_views END AS daily_views,
         note
  FROM report_feed),
k AS (SELECT * FROM f WHERE date IS NOT NULL AND page_title IS NOT NULL),
l AS (SELECT *, lag(daily_views) OVER (PARTITION BY page_title
                                       ORDER BY date, daily_views, feed NULLS LAST, note NULLS LAST) AS prev_day_views
      FROM k),
s AS (SELECT *, daily_views - prev_day_views AS abs_change,
             CASE WHEN prev_day_views IS NOT NULL AND 1 + daily_views > 0
                  THEN (daily_views - prev_day_views) * ln(1 + daily_views) END AS trend_score
      FROM l)
SELECT feed, page_title, date, daily_views, note, prev_day_views, abs_change, trend_score,
       CAST(row_number() OVER (PARTITION BY date ORDER BY daily_views DESC, page_title, feed NULLS LAST,
                               note NULLS LAST, prev_day_views NULLS FIRST, rank_trending) AS INTEGER) AS rank_volume,
       rank_trending
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY round(trend_score, 6) DESC NULLS LAST, daily_views DESC,
                                        page_title, feed NULLS LAST, note NULLS LAST, prev_day_views NULLS FIRST)
                     AS INTEGER) AS rank_trending FROM s) AS t
"""
_ROWS = f"({_FEED_ROWS}) AS rows"

FEED_ROWS_SQL = _FEED_ROWS

SERVED_SILVER_SQL = """
WITH k AS (SELECT year, month, day, page_title, coalesce(daily_views, 0) AS daily_views,
                  TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
           FROM silver_days),
l AS (SELECT *, lag(daily_views) OVER (PARTITION BY page_title ORDER BY date, daily_views) AS prev_day_views
      FROM k WHERE date IS NOT NULL AND page_title IS NOT NULL),
s AS (SELECT *, daily_views - prev_day_views AS abs_change,
             CASE WHEN prev_day_views IS NOT NULL AND 1 + daily_views > 0
                  THEN (daily_views - prev_day_views) * ln(1 + daily_views) END AS trend_score
      FROM l)
SELECT year, month, day, page_title, daily_views, date, prev_day_views, abs_change, trend_score,
       CAST(row_number() OVER (PARTITION BY date ORDER BY daily_views DESC, page_title, prev_day_views NULLS FIRST,
                               rank_trending) AS INTEGER) AS rank_volume,
       rank_trending
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY round(trend_score, 6) DESC NULLS LAST, daily_views DESC,
                                        page_title, prev_day_views NULLS FIRST) AS INTEGER) AS rank_trending
      FROM s) AS t
"""

TOP_ARTICLES_SQL = f"""
SELECT page_title, sum(daily_views) AS daily_views FROM {_ROWS}
GROUP BY page_title ORDER BY daily_views DESC, page_title LIMIT 20
"""

TOP_ARTICLE_SQL = f"""
SELECT page_title, sum(daily_views) AS daily_views FROM {_ROWS}
GROUP BY page_title ORDER BY daily_views DESC, page_title LIMIT 1
"""

DAILY_TRAFFIC_SQL = f"""
SELECT date, sum(daily_views) AS total_views FROM {_ROWS} GROUP BY date ORDER BY date
"""

PEAK_DAY_SQL = f"""
SELECT date, sum(daily_views) AS total_views FROM {_ROWS} GROUP BY date ORDER BY total_views DESC, date LIMIT 1
"""

TOTAL_VIEWS_SQL = f"SELECT coalesce(sum(daily_views), 0.0) AS total_views FROM {_ROWS}"

UNIQUE_ARTICLES_SQL = f"SELECT count(DISTINCT page_title) AS unique_articles FROM {_ROWS}"

DATE_BOUNDS_SQL = f"SELECT min(date) AS first_date, max(date) AS last_date FROM {_ROWS}"

DETAIL_ROWS_SQL = f"SELECT * FROM {_ROWS} ORDER BY date DESC, daily_views DESC, page_title"

TOP_TRENDING_SQL = f"""
SELECT page_title, date, daily_views, prev_day_views, abs_change, trend_score FROM {_ROWS}
WHERE date = (SELECT max(date) FROM {_ROWS}) AND trend_score IS NOT NULL
ORDER BY round(trend_score, 6) DESC, page_title, daily_views DESC LIMIT 20
"""

DAILY_TOP_TRENDING_SQL = f"""
SELECT date, position, page_title, daily_views, trend_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY round(trend_score, 6) DESC, page_title, daily_views DESC)
                 AS INTEGER) AS position
  FROM {_ROWS} WHERE trend_score IS NOT NULL) AS r
WHERE position <= 20
"""

PARETO_SQL = f"""
WITH t AS (SELECT page_title, sum(daily_views) AS daily_views FROM {_ROWS}
           GROUP BY page_title ORDER BY daily_views DESC, page_title LIMIT 20),
p AS (SELECT CAST(row_number() OVER (ORDER BY daily_views DESC, page_title) AS INTEGER) AS position,
             page_title, daily_views,
             sum(daily_views) OVER (ORDER BY daily_views DESC, page_title
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_views
      FROM t),
total AS (SELECT sum(daily_views) AS v FROM {_ROWS})
SELECT position, page_title, daily_views, cumulative_views,
       CASE WHEN total.v > 0 THEN cumulative_views / total.v ELSE 0.0 END AS cumulative_share
FROM p, total
"""

SCORE_LABELS_SQL = f"""
SELECT page_title, date, trend_score, CAST(CAST(round_even(trend_score, 0) AS BIGINT) AS VARCHAR) AS label
FROM ({TOP_TRENDING_SQL}) AS t
"""

FEED_QUALITY_SQL = r"""
SELECT feed, count(*) AS rows,
       count(*) FILTER (WHERE page_title IS NULL) AS null_title,
       count(*) FILTER (WHERE bad_date) AS bad_date,
       count(*) FILTER (WHERE page_title IS NULL OR bad_date) AS dropped,
       count(*) FILTER (WHERE daily_views IS NULL OR isnan(daily_views)) AS zero_filled,
       count(*) FILTER (WHERE NOT isnan(daily_views) AND isfinite(daily_views)
                        AND daily_views <> round(daily_views)) AS fractional,
       count(*) FILTER (WHERE daily_views < 0) AS negative
FROM (SELECT *, NOT coalesce(regexp_matches(date,
        '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$')
        AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL, false) AS bad_date
      FROM report_feed) AS f
GROUP BY feed
"""

FEED_DUPLICATE_KEYS_SQL = f"""
SELECT page_title, date, count(*) AS rows, min(daily_views) AS min_views, max(daily_views) AS max_views
FROM {_ROWS} GROUP BY page_title, date HAVING count(*) > 1
"""

TITLE_HISTORY_SQL = f"""
SELECT date, feed, daily_views, prev_day_views, abs_change, trend_score, rank_volume, rank_trending
FROM {_ROWS}
WHERE page_title = (SELECT page_title FROM {_ROWS} GROUP BY page_title
                    ORDER BY sum(daily_views) DESC, page_title LIMIT 1)
"""


def _compact_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'N/A' WHEN abs({x}) >= 1000000 THEN format('{{:.1f}}', {x} / 1000000) || 'M' "
            f"WHEN abs({x}) >= 1000 THEN format('{{:.1f}}', {x} / 1000) || 'K' ELSE format('{{:,.0f}}', {x}) END")


COMPACT_LABELS_SQL = f"""
SELECT page_title, daily_views, {_compact_sql("daily_views")} AS label FROM ({TOP_ARTICLES_SQL}) AS t
"""

KPI_SUMMARY_SQL = f"""
WITH r AS ({_FEED_ROWS}),
d AS (SELECT date, sum(daily_views) AS t FROM r GROUP BY date),
a AS (SELECT page_title, sum(daily_views) AS t FROM r GROUP BY page_title),
k AS (SELECT (SELECT coalesce(sum(daily_views), 0.0) FROM r) AS total_views,
             (SELECT count(DISTINCT page_title) FROM r) AS unique_articles,
             (SELECT date FROM d ORDER BY t DESC, date LIMIT 1) AS peak_date,
             (SELECT t FROM d ORDER BY t DESC, date LIMIT 1) AS peak_views,
             (SELECT page_title FROM a ORDER BY t DESC, page_title LIMIT 1) AS top_article,
             (SELECT t FROM a ORDER BY t DESC, page_title LIMIT 1) AS top_views)
SELECT *, {_compact_sql("total_views")} AS total_label, format('{{:,}}', unique_articles) AS unique_label,
       CASE WHEN peak_date IS NULL OR peak_views IS NULL THEN 'N/A'
            ELSE strftime(peak_date, '%Y-%m-%d') || ' (' || {_compact_sql("peak_views")} || ')' END AS peak_label,
       CASE WHEN top_article IS NULL OR top_views IS NULL THEN 'N/A'
            ELSE top_article || ' (' || {_compact_sql("top_views")} || ')' END AS top_label
FROM k
"""
