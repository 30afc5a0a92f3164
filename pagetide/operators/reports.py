"""Dashboard reports over serving rows (see ``operators.serving``).

All reports take the serving rows of a date range.  Top-N lists become
``TakeOrderedAndProject`` (each task keeps its N best, one small merge);
single-value figures are global aggregates, which always return one row; a
scalar needed by another report is a scalar subquery, never a collect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.operators.trends import score_key
from pagetide.functions.labels import compact_number, thousands, value_with_compact, whole_number_label


def in_range(rows: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Rows with ``start <= date <= end``; a missing end is open.  The default
    range (earliest to latest date present) is therefore every row."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(str(end)).cast("date"))
    return rows.where(cond)


def article_totals(rows: DataFrame) -> DataFrame:
    """(page_title, daily_views): views per title summed over the rows."""
    return rows.groupBy("page_title").agg(F.try_sum("daily_views").alias("daily_views"))


def top_articles(rows: DataFrame, n: int = settings.REPORT_TOP_N) -> DataFrame:
    """The ``n`` titles with the most summed views, ties by title."""
    return (article_totals(rows)
            .orderBy(F.col("daily_views").desc_nulls_last(), F.col("page_title").asc())
            .limit(n))


def top_article(rows: DataFrame) -> DataFrame:
    return top_articles(rows, 1)


def daily_traffic(rows: DataFrame) -> DataFrame:
    """(date, total_views) ascending; days without rows are not filled."""
    return rows.groupBy("date").agg(F.try_sum("daily_views").alias("total_views")).orderBy("date")


def peak_day(rows: DataFrame) -> DataFrame:
    """The busiest date and its total, the earliest on ties; no row when empty."""
    return (rows.groupBy("date").agg(F.try_sum("daily_views").alias("total_views"))
            .orderBy(F.col("total_views").desc_nulls_last(), F.col("date").asc()).limit(1))


def total_views(rows: DataFrame) -> DataFrame:
    """One row: the grand total, 0 when there are no rows."""
    return rows.agg(F.coalesce(F.sum("daily_views"), F.lit(0).cast(rows.schema["daily_views"].dataType))
                    .alias("total_views"))


def unique_articles(rows: DataFrame) -> DataFrame:
    """One row: exact count of distinct titles, compared verbatim."""
    return rows.agg(F.count_distinct("page_title").alias("unique_articles"))


def date_bounds(rows: DataFrame) -> DataFrame:
    """One row: first and last date (NULL when empty)."""
    return rows.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def latest_day(rows: DataFrame) -> DataFrame:
    """Rows of the latest date present, found with a scalar subquery."""
    return rows.where(F.col("date") == rows.agg(F.max("date")).scalar())


def _trending_order():
    return score_key().desc(), F.col("page_title").asc(), F.col("daily_views").desc()


def top_trending(rows: DataFrame, n: int = settings.REPORT_TOP_N) -> DataFrame:
    """The ``n`` best scored rows of the latest date; empty when that date has no score."""
    return (latest_day(rows).where(F.col("trend_score").isNotNull())
            .orderBy(*_trending_order()).limit(n)
            .select("page_title", "date", "daily_views", "prev_day_views", "abs_change", "trend_score"))


def daily_top_trending(rows: DataFrame, n: int = settings.REPORT_TOP_N) -> DataFrame:
    """For every date, its ``n`` best scored rows with their position.

    The ``position <= n`` filter over ``row_number`` becomes a per-partition
    group limit, so only ``n`` rows per date survive before the final sort.
    """
    w = Window.partitionBy("date").orderBy(*_trending_order())
    return (rows.where(F.col("trend_score").isNotNull())
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("date", "position", "page_title", "daily_views", "trend_score"))


def serving_order(rows: DataFrame) -> DataFrame:
    """Serving rows date ascending, then busiest first; apply only at output."""
    return rows.orderBy(F.col("date").asc(), F.col("daily_views").desc(), F.col("page_title").asc())


def detail_rows(rows: DataFrame) -> DataFrame:
    """Every row, newest and busiest first."""
    return rows.orderBy(F.col("date").desc(), F.col("daily_views").desc(), F.col("page_title").asc())


def pareto(rows: DataFrame, n: int = settings.REPORT_TOP_N) -> DataFrame:
    """Top ``n`` titles with the running share of all views in ``rows``.

    The denominator is the total of every row, so the last share may be below 1;
    it is 0.0 when the total is not positive.  The running sum is over at most
    ``n`` rows.
    """
    total = rows.agg(F.sum("daily_views")).scalar()
    top = top_articles(rows, n)
    w = Window.orderBy(F.col("daily_views").desc_nulls_last(), F.col("page_title").asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (top.withColumn("position", F.row_number().over(w))
            .withColumn("cumulative_views", F.sum("daily_views").over(running))
            .withColumn("cumulative_share",
                        F.when(total > 0, F.col("cumulative_views") / total).otherwise(F.lit(0.0)).cast("double"))
            .select("position", "page_title", "daily_views", "cumulative_views", "cumulative_share"))


def kpi_summary(rows: DataFrame) -> DataFrame:
    """Exactly one row of headline figures, even for no rows.

    The per-date and per-title totals are unioned and reduced by one global
    aggregate: busiest day is ``min(struct(-total, date))`` (earliest on ties),
    top article ``min(struct(-total, title))``; no join and no sort.
    """
    views_type = rows.schema["daily_views"].dataType
    by_date = rows.groupBy("date").agg(F.try_sum("daily_views").alias("t")).select(
        F.lit("d").alias("kind"), "date", F.lit(None).cast("string").alias("page_title"), "t")
    by_title = rows.groupBy("page_title").agg(F.try_sum("daily_views").alias("t")).select(
        F.lit("t").alias("kind"), F.lit(None).cast("date").alias("date"), "page_title", "t")
    both = by_date.unionByName(by_title)
    is_d, is_t = F.col("kind") == "d", F.col("kind") == "t"
    agg = both.agg(
        F.coalesce(F.sum(F.when(is_d, F.col("t"))), F.lit(0).cast(views_type)).alias("total_views"),
        F.count(F.when(is_t, F.lit(1))).alias("unique_articles"),
        F.min(F.when(is_d, F.struct((-F.col("t")).alias("neg"), F.col("date").alias("v")))).alias("peak"),
        F.min(F.when(is_t, F.struct((-F.col("t")).alias("neg"), F.col("page_title").alias("v")))).alias("top"))
    out = agg.select(
        "total_views", "unique_articles",
        F.col("peak.v").alias("peak_date"), (-F.col("peak.neg")).alias("peak_views"),
        F.col("top.v").alias("top_article"), (-F.col("top.neg")).alias("top_views"))
    return out.withColumns({
        "total_label": compact_number(F.col("total_views")),
        "unique_label": thousands(F.col("unique_articles")),
        "peak_label": value_with_compact(F.date_format("peak_date", "yyyy-MM-dd"), F.col("peak_views")),
        "top_label": value_with_compact(F.col("top_article"), F.col("top_views")),
    })


def compact_labels(top: DataFrame) -> DataFrame:
    """Top-articles rows with a compact label of their views."""
    return top.withColumn("label", compact_number(F.col("daily_views")))


def score_labels(trending: DataFrame) -> DataFrame:
    """Trending rows with a whole-number label of their score."""
    return trending.select("page_title", "date", "trend_score",
                           whole_number_label(F.col("trend_score")).alias("label"))


def title_history(rows: DataFrame, title) -> DataFrame:
    """Serving rows of one title, date ascending.  ``title`` is a string or a
    one-row DataFrame with a ``page_title`` column."""
    if isinstance(title, DataFrame):
        rows = rows.join(title.select("page_title"), "page_title", "left_semi")
    else:
        rows = rows.where(F.col("page_title") == F.lit(title))
    return (rows.orderBy("date", "daily_views")
            .select("date", "feed", "daily_views", "prev_day_views", "abs_change", "trend_score",
                    "rank_volume", "rank_trending"))
