"""Per-title time-series analytics over daily totals: forecasts, spikes and shapes.

Each title's series is one window partition or one group, so work spreads over
titles; a hot title contributes one row per day, never one row per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def linear_forecast(daily: DataFrame, *, min_days: int = 7, origin: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Ordinary least-squares line per title through (days since ``origin``, views),
    and its value on the day after the title's last observed day."""
    rows = daily.where(F.col("daily_views").isNotNull()).withColumns({
        "x": F.date_diff(F.col("date"), F.lit(origin)).cast("double"),
        "y": F.col("daily_views").cast("double")})
    fit = rows.groupBy("page_title").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max("date").alias("last_date"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"))
    next_x = F.date_diff(F.col("last_date"), F.lit(origin)) + 1
    return (fit.where(F.col("n_days") >= min_days)
            .select("page_title", "n_days", "last_date", "slope",
                    (F.col("intercept") + F.col("slope") * next_x).alias("forecast")))


def spikes(daily: DataFrame, *, window: int = 7, threshold: float = 3.0) -> DataFrame:
    """Rows whose views are ``threshold`` sample standard deviations above the mean
    of the title's ``window`` previous observed rows."""
    rows = daily.where(F.col("daily_views").isNotNull())
    w = Window.partitionBy("page_title").orderBy("date").rowsBetween(-window, -1)
    v = F.col("daily_views")
    out = rows.withColumns({"n_prev": F.count(v).over(w), "mean7": F.avg(v).over(w),
                            "std7": F.stddev_samp(v).over(w)})
    out = out.withColumn("z", (v - F.col("mean7")) / F.col("std7"))
    return (out.where((F.col("n_prev") >= window) & (F.col("std7") > 0) & (F.col("z") >= threshold))
            .select("date", "page_title", "daily_views", "mean7", "std7", "z"))


def traffic_shapes(daily: DataFrame, *, min_days: int = 7, spike_ratio: float = 3.0,
                   trend_share: float = 0.03) -> DataFrame:
    """Classify each title's daily series as ``spiking``, ``rising``, ``decaying`` or
    ``steady`` from per-title aggregates.

    ``peak_ratio`` is max / mean; ``trend`` is the least-squares slope relative to
    the mean (change per day as a share of the average day).  Titles with fewer
    than ``min_days`` observed days are ``sparse``.
    """
    rows = daily.where(F.col("daily_views").isNotNull()).withColumns({
        "x": F.unix_date("date").cast("double"), "y": F.col("daily_views").cast("double")})
    stats = rows.groupBy("page_title").agg(
        F.count(F.lit(1)).alias("days"), F.avg("y").alias("mean_views"), F.max("y").alias("max_views"),
        F.stddev_samp("y").alias("std_views"), F.regr_slope("y", "x").alias("slope"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    mean = F.col("mean_views")
    peak_ratio = F.when(mean > 0, F.col("max_views") / mean)
    trend = F.when(mean > 0, F.col("slope") / mean)
    shape = (F.when(F.col("days") < min_days, F.lit("sparse"))
             .when(peak_ratio >= spike_ratio, F.lit("spiking"))
             .when(trend >= trend_share, F.lit("rising"))
             .when(trend <= -trend_share, F.lit("decaying"))
             .otherwise(F.lit("steady")))
    return stats.select("page_title", "days", "first_date", "last_date", "mean_views", "max_views",
                        peak_ratio.alias("peak_ratio"), trend.alias("trend"), shape.alias("shape"))


def first_appearances(daily: DataFrame) -> DataFrame:
    """(date, page_title, daily_views): each title on its first day with a row.

    One aggregate per title, ``min(struct(date, views))``, with a map-side partial
    step: no join and no window.
    """
    first = daily.groupBy("page_title").agg(F.min(F.struct("date", "daily_views")).alias("f"))
    return first.select(F.col("f.date").alias("date"), "page_title", F.col("f.daily_views").alias("daily_views"))
