"""Reports on single articles over all landed lines: spellings, platforms, top lists and
their revisions, traffic events and automated traffic.

Lines without a date in their path belong to no day and stay out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.functions.parsing import file_hour
from pagetide.functions.titles import canonical_title
from pagetide.operators import misspellings
from pagetide.operators.rollup import DAILY_TOTALS_SQL, daily_totals
from pagetide.operators.selection import (LINES_SQL, english_articles, has_excluded_prefix, has_title, is_english,
                                          with_line_fields)
from pagetide.sources import tables

# A sum of sums must not overflow where one sum would not.
_WIDE = "decimal(20, 0)"


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("date").isNotNull())


def _busiest_first(views: str = "daily_views") -> list[Column]:
    return [F.col(views).desc_nulls_last(), F.col("page_title").asc()]


def canonical_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views of each English article with all spellings of its title counted together.

    Lines are summed per verbatim title first, so each spelling is rewritten once a day, not once a line.
    """
    lines = tables.dump_lines(spark, data_dir).where(is_english() & F.col("page_title").isNotNull())
    spelled = (_dated(with_line_fields(lines)).groupBy("date", "page_title")
               .agg(F.sum(F.col("views").cast(_WIDE)).alias("views"))
               .withColumn("article", canonical_title(F.col("page_title"))))
    kept = spelled.where((F.col("article") != "") & ~has_excluded_prefix(column="article"))
    return kept.groupBy("date", "article").agg(F.sum("views").try_cast("long").alias("daily_views"),
                                               F.count(F.lit(1)).alias("spellings"))


def misspelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarely viewed English titles that look like misspellings of a popular one, with the views they divert."""
    lines = english_articles(tables.dump_lines(spark, data_dir))
    totals = lines.groupBy("page_title").agg(F.try_sum("views").alias("total_views"))
    return misspellings.misspelled_titles(totals)


def project_of(domain: str = "domain_code") -> Column:
    """The project of a domain code: ``m``, which marks the mobile site, is left out after the first part."""
    return F.regexp_replace(domain, r"\.m(?=\.|\z)", "")


def project_top_articles(spark: SparkSession, data_dir: str, n: int = settings.REPORT_TOP_N) -> DataFrame:
    """The ``n`` most viewed titles of every project and day, with their share of the project's views."""
    lines = with_line_fields(tables.dump_lines(spark, data_dir).where(has_title() & ~has_excluded_prefix()))
    totals = (_dated(lines).withColumn("project", project_of()).groupBy("date", "project", "page_title")
              .agg(F.try_sum("views").alias("daily_views")))
    whole = totals.groupBy("date", "project").agg(F.sum(F.col("daily_views").cast(_WIDE)).alias("whole"))
    ranks = Window.partitionBy("date", "project").orderBy(*_busiest_first())
    top = totals.withColumn("position", F.row_number().over(ranks)).where(F.col("position") <= n)
    share = F.when(F.col("whole") > 0, F.col("daily_views").cast("double") / F.col("whole").cast("double"))
    return top.join(whole, ["date", "project"]).select("date", "project", "position", "page_title", "daily_views",
                                                       share.alias("share"))


def top_list_revisions(spark: SparkSession, data_dir: str, n: int = settings.REPORT_TOP_N,
                       hours: int = 6) -> DataFrame:
    """Titles whose place in a day's top ``n`` changed through lines that landed more than ``hours``
    after the day's end (midnight UTC), with places and views then and now."""
    lines = _dated(english_articles(tables.dump_lines(spark, data_dir)))
    published_at = F.timestamp_seconds((F.unix_date("date") + 1) * F.lit(86400).cast("long") + hours * 3600)
    in_time = F.col("landed_at") <= published_at
    totals = lines.groupBy("date", "page_title").agg(
        F.try_sum("views").alias("final_views"),
        F.try_sum(F.when(in_time, F.col("views"))).alias("published_views"),
        F.max(in_time).alias("published"))

    def top(rows: DataFrame, kind: str) -> DataFrame:
        ranks = Window.partitionBy("date").orderBy(*_busiest_first(f"{kind}_views"))
        return (rows.withColumn("position", F.row_number().over(ranks)).where(F.col("position") <= n)
                .select("date", "page_title", F.lit(kind).alias("list"), "position", "published_views", "final_views"))

    both = top(totals.where("published"), "published").unionByName(top(totals, "final"))
    places = both.groupBy("date", "page_title").agg(
        F.max(F.when(F.col("list") == "published", F.col("position"))).alias("published_position"),
        F.max(F.when(F.col("list") == "final", F.col("position"))).alias("final_position"),
        F.max("published_views").alias("published_views"), F.max("final_views").alias("final_views"))
    return places.where(~F.col("published_position").eqNullSafe(F.col("final_position")))


def traffic_events(spark: SparkSession, data_dir: str, factor: float = 3, threshold: int = settings.GROWTH_THRESHOLD,
                   least_days: int = 7) -> DataFrame:
    """Runs of days on which an article had ``threshold`` views or more and ``factor`` times its median.

    Articles with fewer than ``least_days`` days have no usual level and no events.
    """
    title = Window.partitionBy("page_title")
    days = (_dated(daily_totals(tables.dump_lines(spark, data_dir))).where(F.col("daily_views").isNotNull())
            .withColumns({"usual_views": F.median("daily_views").over(title), "seen": F.count(F.lit(1)).over(title)}))
    high = days.where((F.col("seen") >= least_days) & (F.col("daily_views") >= threshold)
                      & (F.col("daily_views") >= factor * F.col("usual_views")))
    # Consecutive dates differ from their row number by the same amount.
    run = F.unix_date("date") - F.row_number().over(title.orderBy("date"))
    peak = F.max(F.struct("daily_views", (-F.unix_date("date")).alias("back")))
    return (high.withColumn("run", run).groupBy("page_title", "run", "usual_views")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), peak.alias("peak"),
                 F.sum(F.col("daily_views") - F.col("usual_views")).alias("extra_views"))
            .select("page_title", "start_date", "end_date", "days",
                    F.date_from_unix_date(-F.col("peak.back")).alias("peak_date"),
                    F.col("peak.daily_views").alias("peak_views"), "usual_views", "extra_views"))


def _mobile(views: str) -> Column:
    return F.try_sum(F.when(F.col("domain_code") == "en.m", F.col(views)))


def mobile_share_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and article, English views, those from the mobile site, and their share."""
    return (_dated(english_articles(tables.dump_lines(spark, data_dir))).groupBy("date", "page_title")
            .agg(F.try_sum("views").alias("daily_views"), F.coalesce(_mobile("views"), F.lit(0)).alias("mobile_views"))
            .withColumn("mobile_share", F.when(F.col("daily_views") > 0, F.col("mobile_views") / F.col("daily_views"))))


def automated_traffic(spark: SparkSession, data_dir: str, least_views: int = settings.GROWTH_THRESHOLD,
                      one_site: float = 0.9, one_hour: float = 0.8, even_hours: float = 1.5) -> DataFrame:
    """Busy article-days, each with the marks of traffic that no readers make.

    Readers come from the mobile and the desktop site, and more by day than by night.  A day is
    marked automated when one site has more than ``one_site`` of its views and, besides, one hour has
    ``one_hour`` of them or 20 hours or more are so even that the busiest has at most ``even_hours``
    times the mean.  Days below ``least_views`` are too thin to judge and left out.
    """
    hours = (_dated(english_articles(tables.dump_lines(spark, data_dir)))
             .groupBy("date", "page_title", file_hour("file_path").alias("hour"))
             .agg(F.try_sum("views").alias("views"), _mobile("views").alias("mobile")))
    days = (hours.where(F.col("views") > 0).groupBy("date", "page_title")
            .agg(F.try_sum("views").alias("daily_views"), F.count(F.lit(1)).cast("int").alias("hours"),
                 F.max("views").alias("peak"), F.coalesce(F.try_sum("mobile"), F.lit(0)).alias("mobile"))
            .where(F.col("daily_views") >= least_views)
            .withColumns({"mobile_share": F.col("mobile") / F.col("daily_views"),
                          "peak_hour_share": F.col("peak") / F.col("daily_views")}))
    single_site = F.greatest("mobile_share", 1 - F.col("mobile_share")) > one_site
    burst = F.col("peak_hour_share") >= one_hour
    even = (F.col("hours") >= 20) & (F.col("peak_hour_share") * F.col("hours") <= even_hours)
    return days.select("date", "page_title", "daily_views", "mobile_share", "hours", "peak_hour_share",
                       (single_site & (burst | even)).alias("automated"))


# Equivalent DuckDB SQL for the jobs above with their defaults.
_LINES = f"({LINES_SQL}) AS lines"

MOBILE_SHARE_BY_TITLE_SQL = f"""
SELECT *, CASE WHEN daily_views > 0 THEN mobile_views / daily_views END AS mobile_share
FROM (SELECT date, page_title, CAST(sum(views) AS BIGINT) AS daily_views,
             CAST(coalesce(sum(views) FILTER (WHERE domain_code = 'en.m'), 0) AS BIGINT) AS mobile_views
      FROM {_LINES} WHERE kept AND date IS NOT NULL GROUP BY date, page_title) AS t
"""

PROJECT_TOP_ARTICLES_SQL = f"""
WITH t AS (
  SELECT date, array_to_string(list_filter(string_split(domain_code, '.'), lambda part, i: i = 1 OR part <> 'm'), '.')
         AS project, page_title, CAST(sum(views) AS BIGINT) AS daily_views
  FROM {_LINES} WHERE has_article_title AND date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(daily_views) OVER (PARTITION BY date, project) AS whole,
             row_number() OVER (PARTITION BY date, project ORDER BY daily_views DESC NULLS LAST, page_title) AS position
      FROM t)
SELECT date, project, CAST(position AS INTEGER) AS position, page_title, daily_views,
       CASE WHEN whole > 0 THEN daily_views / whole END AS share
FROM r WHERE position <= 20
"""

TOP_LIST_REVISIONS_SQL = f"""
WITH l AS (SELECT *, landed_at <= CAST(date AS TIMESTAMP) + INTERVAL 30 HOUR AS in_time
           FROM {_LINES} WHERE kept AND date IS NOT NULL),
f AS (SELECT date, page_title, CAST(sum(views) AS BIGINT) AS views,
             row_number() OVER (PARTITION BY date ORDER BY sum(views) DESC NULLS LAST, page_title) AS position
      FROM l GROUP BY date, page_title),
p AS (SELECT date, page_title, CAST(sum(views) AS BIGINT) AS views,
             row_number() OVER (PARTITION BY date ORDER BY sum(views) DESC NULLS LAST, page_title) AS position
      FROM l WHERE in_time GROUP BY date, page_title)
SELECT date, page_title, CAST(CASE WHEN p.position <= 20 THEN p.position END AS INTEGER) AS published_position,
       CAST(CASE WHEN f.position <= 20 THEN f.position END AS INTEGER) AS final_position,
       p.views AS published_views, f.views AS final_views
FROM f LEFT JOIN p USING (date, page_title)
WHERE published_position IS DISTINCT FROM final_position
"""

TRAFFIC_EVENTS_SQL = f"""
WITH t AS (SELECT *, median(daily_views) OVER (PARTITION BY page_title) AS usual_views,
                  count(*) OVER (PARTITION BY page_title) AS seen
           FROM ({DAILY_TOTALS_SQL}) AS d WHERE daily_views IS NOT NULL AND date IS NOT NULL),
h AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY page_title ORDER BY date) AS INTEGER) AS run
      FROM t WHERE seen >= 7 AND daily_views >= 500 AND daily_views >= 3 * usual_views)
SELECT page_title, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       first(date ORDER BY daily_views DESC, date) AS peak_date, max(daily_views) AS peak_views,
       any_value(usual_views) AS usual_views, sum(daily_views - usual_views) AS extra_views
FROM h GROUP BY page_title, run
"""
