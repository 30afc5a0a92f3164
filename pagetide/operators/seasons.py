"""Forecasts of hourly traffic from its daily and weekly rhythm."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.workers import ship_package_code

DAY, WEEK = 24, 168
TRIALS = 4  # earlier weeks on which the gains are tried
# How fast level, daily and weekly rhythm follow the latest hours.  (0, 0, 1) repeats the week before.
GAINS = np.array([(0.0, 0.0, 1.0), *itertools.product((0.0, 0.003, 0.02), (0.0, 0.1), (0.1, 0.3, 0.6))]).T


def coming_week(hours: np.ndarray, views: np.ndarray, start: int) -> np.ndarray:
    """Forecasts for the 168 hours from ``start`` on, from known (hour, views) in order of hours.

    This is exponential smoothing with two seasons.  Hours are counted since 1970 in UTC.  All
    gains run side by side, and the one whose forecasts of earlier weeks were best is taken.  An
    hour of the week that was never known gets the mean of its hour of the day, or of all hours."""
    before = hours < start
    hours, views = hours[before], views[before].astype(float)
    if not len(hours):
        return np.zeros(WEEK)
    level_gain, day_gain, week_gain = GAINS
    level, days, weeks = np.zeros(len(level_gain)), np.zeros((DAY, len(level_gain))), np.zeros((WEEK, len(level_gain)))
    seen_days, seen_weeks = np.zeros(DAY), np.zeros(WEEK)
    ahead = lambda first: np.maximum(level + days[np.arange(first, first + WEEK) % DAY] + weeks[np.arange(first, first + WEEK) % WEEK], 0)
    error = np.zeros(len(level_gain))
    trials = [t for t in range(start - TRIALS * WEEK, start, WEEK) if t >= hours[0] + WEEK]
    for hour, value in zip(hours.tolist(), views.tolist()):
        while trials and hour >= trials[0]:
            first = trials.pop(0)
            inside = (hours >= first) & (hours < first + WEEK) & (seen_weeks[hours % WEEK] > 0)
            error += np.abs(ahead(first)[hours[inside] - first] - views[inside, None]).sum(0)
        day, week = hour % DAY, hour % WEEK
        rest = value - level - days[day] - weeks[week]
        # The first values of a season are averaged, so that it needn't grow from zero.
        for state, gain in ((level, level_gain), (days[day], np.where(day_gain > 0, np.maximum(day_gain, 1 / (1 + seen_days[day])), 0)),
                            (weeks[week], np.maximum(week_gain, 1 / (1 + seen_weeks[week])))):
            state += gain * rest
            rest = rest * (1 - gain)
        seen_days[day] += 1
        seen_weeks[week] += 1
    wanted = np.arange(start, start + WEEK)
    by_day = np.array([views[hours % DAY == h].mean() if seen_days[h] else views.mean() for h in range(DAY)])
    return np.maximum(np.where(seen_weeks[wanted % WEEK] > 0, ahead(start)[:, error.argmin()], by_day[wanted % DAY]), 0)


def seasonal_forecast(hourly: DataFrame, *keys: str) -> DataFrame:
    """(keys, hour, kind, forecast, actual) from (keys, hour, views): for each series, the 168 hours after its
    latest known one (``future``), and the 168 up to it (``test``), forecast from the hours before them.

    An hour without a row or with NULL views is unknown, not 0; ``actual`` is then NULL.  A series without
    known hours has no rows, and one without hours before the test has test forecasts of 0.  Rows of the
    same hour are added up.  Each series is one task's work; it has 8,766 hours a year, however busy they are."""
    ship_package_code()
    known = (hourly.withColumn("at", F.floor(F.unix_seconds("hour") / 3600)).where("at is not null and views is not null")
             .groupBy(*keys, "at").agg(F.sum("views").alias("views")))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        hours, views = rows["at"].to_numpy(np.int64), rows["views"].to_numpy(np.int64)
        end = int(hours[-1]) + 1
        at = np.arange(end - WEEK, end + WEEK)
        out = pd.DataFrame({"at": at, "kind": np.where(at < end, "test", "future"),
                            "forecast": np.concatenate([coming_week(hours, views, end - WEEK), coming_week(hours, views, end)]),
                            "actual": pd.Series(views, hours, "Int64").reindex(at).array})
        return out.assign(**{k: [rows[k].iloc[0]] * len(out) for k in keys})[[*keys, *out.columns]]

    columns = ", ".join([*(f"`{k}` {known.schema[k].dataType.simpleString()}" for k in keys), "at long, kind string, forecast double, actual long"])
    grouped = known.groupBy(*keys) if keys else known.withColumn("all", F.lit(0)).groupBy("all")
    return (grouped.applyInPandas(forecast, columns)
            .select(*keys, F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "kind", "forecast", "actual"))
